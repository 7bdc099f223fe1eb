"""Strict CSV line parsing. Spark's CSV reader silently repairs malformed quoting, which audits need to detect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemart.functions.values import column

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^,"]*+)'


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    line = column(line)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )


def unquote(field: Column | str) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_fields`` and unescape its inner quotes."""
    field = column(field)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
