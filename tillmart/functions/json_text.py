"""Strict parsing of JSON documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_replace,
    when,
    xxhash64,
    zip_with,
)

# Spark's parser allows these by default; a browser does not.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the first character after any JSON whitespace is ``bracket``."""
    return text.rlike(rf"\A[ \t\r\n]*\{bracket}")


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value; false for null.

    The parser stops after the first value and ignores trailing content. To detect it, the text is parsed as the
    first element of an array, followed by a sentinel. The sentinel is the text's own hash, so the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def records(text: Column) -> Column:
    """Parse a JSON array into maps of field name to string value. Non-object elements become null.

    The parser strips the quotes from string elements, which can make them look like objects. Objects are therefore
    detected in a masked copy of the text where all string literals are empty.
    """
    return zip_with(
        from_json(text, "array<string>", STRICT_JSON_OPTIONS),
        from_json(
            regexp_replace(text, STRING_PATTERN, '""'),
            "array<string>",
            STRICT_JSON_OPTIONS,
        ),
        lambda element, masked: when(
            masked.startswith("{"),
            from_json(element, "map<string,string>", STRICT_JSON_OPTIONS),
        ),
    )
