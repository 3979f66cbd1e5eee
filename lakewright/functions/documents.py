"""Strict JSON parsing with no partial results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.logic import let

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strictly(text: Column, schema: str) -> Column:
    """Parse ``text`` as ``schema``, returning null unless it is exactly one JSON value matching that schema.

    On its own, ``from_json`` returns partial results for malformed documents and ignores content after the first
    value. Wrapping the input in an envelope that must close correctly detects both cases. Crafted input could close
    the envelope itself, but extra keys are detected and it cannot forge the final sentinel key, which is its own hash.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.from_json(
        F.concat(
            F.lit('{"envelope":{"documents":['),
            text,
            F.lit('],"'),
            sentinel,
            F.lit('":[]}}'),
        ),
        f"envelope map<string, array<{schema}>>, damage string",
        STRICT_JSON_OPTIONS,
    )

    def extract_document(parse_result: Column) -> Column:
        parsed = parse_result["parsed"]
        documents = parsed["envelope"]["documents"]
        has_expected_keys = F.map_keys(parsed["envelope"]) == F.array(
            F.lit("documents"), parse_result["seal"]
        )
        return F.when(
            has_expected_keys & parsed["damage"].isNull() & (F.size(documents) == 1),
            documents[0],
        )

    return let(
        F.struct(envelope.alias("parsed"), sentinel.alias("seal")), extract_document
    )
