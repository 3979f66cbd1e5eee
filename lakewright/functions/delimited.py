"""Split CSV lines into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a fully quoted field (inner quotes escaped by doubling) or the text up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a line into an array that starts with its first ``num_fields`` fields, or all of them if it has fewer.

    Double quotes enclosing a field are stripped, and commas inside them are not delimiters. Any other quote is
    treated as a literal character. Malformed input never raises an error.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.endswith('"') & (field != '"'), unescaped
        ).otherwise(field)

    fields = F.slice(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)),
        1,
        num_fields,
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",", num_fields + 1)
    )
