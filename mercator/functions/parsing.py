"""Lenient parsers for the text fields of decoded trade records.

Bad input becomes null and the row stays; nothing here raises on dirty data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally followed by a time of day (``T`` or a space,
# then hh:mm, optional seconds and fraction, optional zone).
DATE_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)

# Decimal text: optional sign, digits with an optional point (or a leading
# point), optional exponent. Thousands separators are not accepted.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Integer text: optional sign and digits, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(pattern)


def parse_date_text(text: Column) -> Column:
    """``YYYY-MM-DD`` (optionally with a time) as a date; anything else is null."""
    return F.when(
        _matches(text, DATE_TEXT),
        F.substring(text, 1, 10).try_cast("date"),
    )


def parse_decimal_text(text: Column, precision: int = 20, scale: int = 2) -> Column:
    """Signed decimal text (point and exponent allowed) as a decimal, else null."""
    return F.when(
        _matches(text, NUMBER_TEXT), text.try_cast(f"decimal({precision},{scale})")
    )


def parse_double_text(text: Column) -> Column:
    """Signed decimal text (point and exponent allowed) as a double, else null."""
    return F.when(_matches(text, NUMBER_TEXT), text.try_cast("double"))


def parse_int_text(text: Column) -> Column:
    """Integer text as an int, else null (out-of-range values are null too)."""
    return F.when(_matches(text, INTEGER_TEXT), text.try_cast("int"))
