"""Parsers for semicolon-delimited external rankings and revscope's saved ``(name,count)`` reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.parsing import DIGITS, parse_long

# Zero-based indexes of the name and count fields in a ranking line.
# Articles: rank;title;space;watchers;count    Editors: rank;editor;count
NAME_FIELD = 1
COUNT_FIELD = {"article": 4, "editor": 2}

_SAVED_COUNT_PATTERN = rf"(?s)\A\((.*),({DIGITS})\)\z"


def read_lines(spark: SparkSession, path: str, newline: str = "\n") -> DataFrame:
    """Read text files into a single ``line_text`` column."""
    return spark.read.text(path, lineSep=newline).select(
        F.col("value").alias("line_text")
    )


def _fields() -> Column:
    return F.split(F.rtrim("line_text", F.lit(";")), ";")


def _is_valid_line(kind: str) -> Column:
    return F.get(_fields(), COUNT_FIELD[kind]).isNotNull()


def parse_ranking(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the lines of an ``article`` or ``editor`` ranking into ``(name, external_count)``.

    The format has no quoting or header convention. The count is kept as a string because publishers
    use values such as ``1,234`` and ``12+``. Lines with too few fields are dropped.
    """
    return lines.where(_is_valid_line(kind)).select(
        F.get(_fields(), NAME_FIELD).alias("name"),
        F.get(_fields(), COUNT_FIELD[kind]).alias("external_count"),
    )


def filter_invalid_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Return the lines that ``parse_ranking`` drops because they are null or have too few fields."""
    return lines.where(~_is_valid_line(kind))


def parse_external_count() -> Column:
    """Parse ``external_count`` as a long, ignoring spaces and commas. Invalid values become null."""
    return parse_long(F.translate("external_count", " ,", ""))


def parse_saved_counts(lines: DataFrame) -> DataFrame:
    """Parse ``(name,count)`` lines into ``(name, n_edits)``, dropping malformed lines.

    Each line is split at its last comma, so names may contain commas and parentheses.
    """
    return lines.where(F.col("line_text").rlike(_SAVED_COUNT_PATTERN)).select(
        F.regexp_extract("line_text", _SAVED_COUNT_PATTERN, 1).alias("name"),
        F.regexp_extract("line_text", _SAVED_COUNT_PATTERN, 2)
        .try_cast("long")
        .alias("n_edits"),
    )
