"""Strict parsing of CSV lines and field values.

Spark's CSV parser repairs malformed quotes and its casts accept ``1,204.50``, ``2024-1-5`` or `` 7 ``. Such
lenient parsing could record an incorrect amount, so line structure and value formats are validated first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, when

from tillmart.schema import MONEY_TYPE, to_ddl

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
FIELD_PATTERN = r'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^",\r\n]*+)'

# Required format for each data type. The cast then rejects out-of-range values and invalid dates.
VALUE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?",
    MONEY_TYPE: r"[+-]?[0-9]+(\.[0-9]{1,2}0*)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line is correctly quoted and has exactly ``count`` fields."""
    return line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{count - 1}}}\z")


def split_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a line into a struct of unquoted fields, or null if it is malformed. Empty fields become null."""
    fields = from_csv(
        line, to_ddl(dict.fromkeys(field_names, "string")), {"escape": '"'}
    )
    return when(has_field_count(line, len(field_names)), fields)


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to a number or date, returning null if it is empty or invalid."""
    return when(
        text.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
