"""Strict parsers for numbers, dates and timestamps. Malformed input returns null instead of raising.

Spark's casts accept signs, whitespace and missing digits, so each cast is guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "[0-9]{1,18}"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_long(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long. The length limit prevents 64-bit overflow."""
    return F.when(_is_full_match(text, DIGITS), text.try_cast("long"))


def parse_date(timestamp_text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date before a timestamp's ``T``, even if the time part is malformed."""
    date_text = F.substring_index(timestamp_text, "T", 1)
    return F.when(_is_full_match(date_text, _DATE), date_text.try_cast("date"))


def parse_timestamp(timestamp_text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string as ``timestamp_ntz``."""
    timestamp = F.substring_index(timestamp_text, "Z", 1).try_cast("timestamp_ntz")
    return F.when(_is_full_match(timestamp_text, f"{_DATE}T{_TIME}Z"), timestamp)


def parse_boolean(text: Column) -> Column:
    """Parse ``1`` as true and ``0`` as false."""
    return F.when(text == "1", True).when(text == "0", False)
