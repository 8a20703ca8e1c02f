"""Helpers for unioning DataFrames and reshaping columns into rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_kinds(**dfs_by_kind: DataFrame) -> DataFrame:
    """Union the DataFrames, adding a leading ``kind`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in dfs_by_kind.items()
    )


def stack_kinds(**names_by_kind: Column) -> Column:
    """Unpivot the arguments into one ``(kind, name)`` row each, so several kinds can be counted in one pass."""
    entries = [
        F.struct(F.lit(kind).alias("kind"), name.alias("name"))
        for kind, name in names_by_kind.items()
    ]
    return F.inline(F.array(*entries))


def explode_names(
    df: DataFrame, names: Column | str, alias: str, *keep_columns: Column | str
) -> DataFrame:
    """Explode an array of names alongside ``keep_columns``, keeping duplicates and dropping null or empty names."""
    # With a non-outer explode, Spark would re-evaluate a computed array just to check whether it is empty.
    return df.select(*keep_columns, F.explode_outer(names).alias(alias)).where(
        F.col(alias) != ""
    )
