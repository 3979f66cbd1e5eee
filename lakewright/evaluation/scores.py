"""Parse grader replies and summarize their scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.documents import parse_json_strictly
from lakewright.functions.logic import first_match

# Scores range from 1 to 10. A score of 7 passes but falls in the 'medium' band.
MIN_PASSING_SCORE = 7
HIGH_BAND_MIN_SCORE = 8
LOW_BAND_MAX_SCORE = 5


def parse_grade(reply: Column) -> Column:
    """Parse a grader reply into ``(score, reasoning)``. Prose, truncated JSON and quoted scores yield a null score."""
    return parse_json_strictly(reply, "struct<score: double, reasoning: string>")


def add_score_bands(results: DataFrame) -> DataFrame:
    """Add ``band`` and ``passed`` columns derived from ``score``; both are null if the score is null."""
    score = F.col("score")
    band = first_match(
        [
            (score >= HIGH_BAND_MIN_SCORE, "high"),
            (score > LOW_BAND_MAX_SCORE, "medium"),
            (score <= LOW_BAND_MAX_SCORE, "low"),
        ]
    )
    return results.withColumns({"band": band, "passed": score >= MIN_PASSING_SCORE})


def summarize_scores(results: DataFrame, group_col: str = "task_id") -> DataFrame:
    """Return scored and error case counts, mean score and pass percentage per ``group_col`` and overall.

    The overall row has a null key and is present even for empty input. The mean score and pass percentage are 0
    when no cases were scored.
    """
    aggregations = {
        "scored_cases": F.count("score"),
        "error_cases": F.count_if(F.isnull("score")),
        "points": F.sum("score"),
        "passes": F.count_if(F.col("score") >= MIN_PASSING_SCORE),
    }
    group_totals = results.groupBy(group_col).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    grand_total = group_totals.agg(*(F.sum(name).alias(name) for name in aggregations))
    summary = group_totals.unionByName(grand_total, allowMissingColumns=True).select(
        group_col,
        "scored_cases",
        "error_cases",
        F.try_divide("points", "scored_cases").alias("avg_score"),
        F.try_divide(F.col("passes") * 100, "scored_cases").alias("pass_rate"),
    )
    return summary.fillna(0, summary.columns[1:])
