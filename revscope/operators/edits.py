"""Parse raw records into edits. An edit is a valid record; duplicate deliveries are counted separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import is_anonymous, is_registered
from revscope.functions.records import (
    FIELDS,
    header_tokens,
    is_valid_header,
    is_valid_record,
)
from revscope.operators.frames import stack_kinds

# An edit is classified as political if its category line contains this substring.
POLITICS_KEYWORD = "politic"

# The fields on the first two lines of a record. The reports use only these.
CORE_FIELDS = (
    "article_id",
    "revision_id",
    "title",
    "ts_text",
    "day",
    "editor",
    "editor_id",
    "is_anonymous",
    "category_line",
    "categories",
)


def valid_records(records: DataFrame) -> DataFrame:
    """Return the records whose header has enough tokens to include an editor."""
    return records.where(is_valid_record())


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return exactly the records that ``valid_records`` excludes."""
    return records.where(~is_valid_record())


def with_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Add ``is_valid`` and the requested fields. Field values are meaningful only for valid records.

    The text is split once, and only up to the last required line. For example, a report on titles
    never parses the twelve lines after the header.
    """
    fields = {name: FIELDS[name] for name in field_names}
    last_line = max((field.line for field in fields.values()), default=0)
    lines = F.split("record_text", "\n", last_line + 2) if last_line else F.lit(None)
    # With a plain projection, Spark would inline the split into every downstream filter on a field.
    tokenized = records.select(
        "*", F.stack(F.lit(1), header_tokens(), lines).alias("_header", "_lines")
    )
    field_columns = [
        field.read(
            F.get("_lines", field.line) if field.line else F.col("_header")
        ).alias(name)
        for name, field in fields.items()
    ]
    return tokenized.select(
        *records.columns,
        is_valid_header(F.col("_header")).alias("is_valid"),
        *field_columns
    )


def parse_edits(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per valid record. Each requested column is a record field or an input column."""
    parsed = with_fields(records, *(name for name in columns if name in FIELDS))
    return parsed.where("is_valid").select(*columns)


def registered_edits(edits: DataFrame) -> DataFrame:
    """Return the edits made by registered editors."""
    return edits.where(is_registered())


def anonymous_edits(edits: DataFrame) -> DataFrame:
    """Return the edits made by anonymous editors."""
    return edits.where(is_anonymous())


def matches_topic(keyword: str = POLITICS_KEYWORD) -> Column:
    """Check whether the category line contains ``keyword`` as a literal, case-sensitive substring."""
    return F.col("category_line").contains(keyword)


def topic_edits(edits: DataFrame, keyword: str = POLITICS_KEYWORD) -> DataFrame:
    """Return the edits whose category line contains ``keyword``."""
    return edits.where(matches_topic(keyword))


def explode_edits_by_kind(edits: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Explode each edit into a ``(kind, name)`` row for its article and, if registered, one for its editor."""
    kind_and_name = stack_kinds(
        article=F.col("title"), editor=F.when(is_registered(), F.col("editor"))
    )
    return edits.select(kind_and_name, *keep_columns).where(F.col("name").isNotNull())
