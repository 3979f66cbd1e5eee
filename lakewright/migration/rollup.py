"""Score a directory of externally supplied reports, with one JSON document per notebook and report type.

Files are named ``NAME.change.json``, ``NAME.run.json`` and ``NAME.parity.json``, so the documents do not need to
identify their notebook. Other files, subdirectories and extra fields are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.documents import parse_json_strictly
from lakewright.functions.logic import any_of
from lakewright.migration.scorecards import scorecard_summary, with_verdicts
from lakewright.operators.expectations import enforce_report
from lakewright.plans.workspace import materialize_with_metrics
from lakewright.sources.files import store_json, write_json
from lakewright.sources.trees import scan_texts

# Read schema for each document type, limited to the fields used for scoring.
DOCUMENT_SCHEMAS = {
    "change": "struct<overall: struct<coverage: double>>",
    "run": "struct<runs: boolean, execution_coverage: double, error: string, first_failing_cell: int>",
    "parity": "struct<parity: string>",
}
_REPORT_FILE_PATTERN = rf"\A([^/]*)\.({'|'.join(DOCUMENT_SCHEMAS)})\.json\z"


def read_report_documents(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the reports into one row per ``name``, with ``change``, ``run`` and ``parity`` documents (null if missing).

    Raises ``CheckFailed`` with the file name if a document is unreadable, is not valid JSON or has a value of the wrong
    type, so that it is not mistaken for a missing report. Raises ``FileNotFoundError`` if there are no reports.
    """
    name, report_type = (
        F.regexp_extract("path", _REPORT_FILE_PATTERN, group) for group in (1, 2)
    )
    document_columns = {
        doc_type: F.when(
            report_type == doc_type, parse_json_strictly(F.col("text"), schema)
        )
        for doc_type, schema in DOCUMENT_SCHEMAS.items()
    }
    files = scan_texts(
        spark, [report_dir], F.col("path").rlike(_REPORT_FILE_PATTERN)
    ).withColumns({"name": name, **document_columns})
    is_valid = any_of(map(F.isnotnull, document_columns))
    parsed, counts = materialize_with_metrics(
        files.drop("root", "text"), all=F.count("*"), sound=F.count_if(is_valid)
    )
    if not counts["all"]:
        raise FileNotFoundError(f"There are no reports in {report_dir}")
    if counts["sound"] < counts["all"]:
        enforce_report(
            parsed.filter(~is_valid).select("path", "error"),
            "path",
            "Damaged reports",
            F.lit(False),
        )
    return parsed.groupBy("name").agg(
        *(F.max(doc_type).alias(doc_type) for doc_type in document_columns)
    )


def document_scorecards(documents: DataFrame, gate: float = 1.0) -> DataFrame:
    """Build a scorecard for each row of :func:`read_report_documents`, including any failing cell and run error."""
    metrics = documents.select(
        "name",
        F.col("change.overall.coverage").alias("change_coverage"),
        "run.execution_coverage",
        F.col("run.runs").alias("ran"),
        "run.first_failing_cell",
        F.col("run.error").alias("error_text"),
        "parity.parity",
    )
    return with_verdicts(metrics, gate)


def roll_up_reports(
    spark: SparkSession, report_dir: str, output_dir: str, gate: float = 1.0
) -> DataFrame:
    """Score the documents in ``report_dir`` and return the scorecards.

    Writes ``scorecards`` (failures first, then sorted by name) and ``summary`` under the new directory ``output_dir``.
    """
    scorecards = document_scorecards(read_report_documents(spark, report_dir), gate)
    stored_scorecards = store_json(
        scorecards.orderBy("passed", "name"), f"{output_dir}/scorecards"
    )
    write_json(scorecard_summary(stored_scorecards, gate), f"{output_dir}/summary")
    return stored_scorecards
