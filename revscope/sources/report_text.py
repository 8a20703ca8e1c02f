"""Read saved text reports into typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# The CSV reader parses a quoted empty string as null unless nullValue is set to something else.
_NULL_SENTINEL = "\0null\0"


def read_tuples(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read flat ``(a,b)`` tuple lines with the given schema.

    The format has no quoting, so commas are ambiguous if the schema has more than one string field.
    """
    string_mask = [isinstance(field.dataType, StringType) for field in schema]
    if sum(string_mask) > 1:
        raise ValueError("tuple text with more than one text field is ambiguous")
    pattern = (
        r"(?s)\A\("
        + ",".join("(.*)" if is_string else "([^,]*)" for is_string in string_mask)
        + r"\)\z"
    )
    fields = [
        F.regexp_extract("value", pattern, group)
        .try_cast(field.dataType)
        .alias(field.name)
        for group, field in enumerate(schema, start=1)
    ]
    return spark.read.text(path, lineSep="\n").select(fields)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    separator: str = ";",
    newline: str = "\n",
    header: bool = False,
) -> DataFrame:
    """Read delimited text, distinguishing empty strings from nulls."""
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        lineSep=newline,
        header=header,
        escape='"',
        nullValue=_NULL_SENTINEL,
    )
