"""Text sinks for tuple lines, delimited rows and logs. Each write overwrites its output directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from revscope.session import session_settings
from revscope.sources.report_text import read_delimited, read_tuples

NULL_TEXT = "null"

# Keeping one file open per output partition avoids a sort. Beyond this limit, Spark sorts the remaining records.
_MAX_OPEN_FILES = 64


def tuple_text(value: Column, data_type: DataType) -> Column:
    """Format a value as tuple text: ``(a,b)`` for a struct, ``((a,b),(c,d))`` for nested structs."""
    if not isinstance(data_type, StructType):
        return F.coalesce(value.cast("string"), F.lit(NULL_TEXT))
    fields = [tuple_text(value[field.name], field.dataType) for field in data_type]
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))


def write_tuples(rows: DataFrame, path: str) -> None:
    """Write one ``(a,b)`` line per row."""
    rows.select(tuple_text(F.struct("*"), rows.schema)).write.mode("overwrite").text(
        path
    )


def write_delimited(
    rows: DataFrame,
    path: str,
    *,
    separator: str = ";",
    newline: str = "\n",
    header: bool = False
) -> None:
    """Write delimited rows. Fields are quoted as needed and never trimmed; nulls become empty fields."""
    rows.write.mode("overwrite").csv(
        path,
        sep=separator,
        lineSep=newline,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_records(
    records: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``record_text`` as a log, with one blank line after each record.

    An empty line inside a record would be read as a record delimiter, so it is written as a single
    space, which parses to the same fields. Null and empty records are skipped.
    """
    # Two passes are needed because the matches for an empty first and second line start at the same offset.
    text = F.regexp_replace(
        F.regexp_replace("record_text", r"\A\n", " \n"), r"\n(?=\n|\z)", "\n "
    )
    padded = records.where(F.col("record_text") != "").select(
        *partition_by, text.alias("record_text")
    )
    writer = padded.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with session_settings(
        records.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
    ):
        writer.partitionBy(*partition_by).text(path, lineSep="\n\n")


def publish_tuples(rows: DataFrame, path: str) -> DataFrame:
    """Write a report as tuple lines and read it back."""
    write_tuples(rows, path)
    return read_tuples(rows.sparkSession, path, rows.schema)


def publish_delimited(rows: DataFrame, path: str, *, header: bool = False) -> DataFrame:
    """Write a report as semicolon-delimited rows and read it back."""
    write_delimited(rows, path, header=header)
    return read_delimited(rows.sparkSession, path, rows.schema, header=header)
