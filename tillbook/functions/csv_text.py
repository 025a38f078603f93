"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting, pads short lines and parses numbers leniently. Loads
that must report a rejection reason for each line need the stricter rules below.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field either has no double quotes or is fully quoted with inner quotes doubled. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required format for each data type.
_TYPE_PATTERNS = {
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "int": r"\A-?[0-9]++\z",
    "bigint": r"\A-?[0-9]++\z",
    "decimal": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as `data_type`, returning null if it is malformed or out of range.

    Amounts are rounded to the nearest cent, with ties rounded away from zero.
    """
    if data_type == "string":
        return text
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return F.when(text.rlike(pattern), text.try_cast(data_type))
