"""Survival rates of the content that each editor added to articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import distinct_names
from revscope.functions.records import LIST_FIELDS
from revscope.operators.frames import explode_names
from revscope.operators.joins import join_summary
from revscope.operators.revisions import HISTORY_ORDER, filter_timestamped
from revscope.operators.sequences import Sequences
from revscope.workspace import materialize


def content_survival(revisions: DataFrame) -> DataFrame:
    """Return ``(editor, kind, n_items, n_current, n_chances, n_kept, survival)`` per editor and list field.

    An item is a name in one of a title's list fields, attributed to the editor who first added it.
    ``n_chances`` counts the title's later revisions, and ``n_kept`` counts those that contain the item,
    even after a gap. ``n_current`` counts items present in the latest revision. Revisions with a null
    list are ignored for that field.
    """
    versions = materialize(_add_version_numbers(revisions))
    list_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"n_{name}").alias("position"),
            F.col(name).alias("names"),
        )
        for kind, name in enumerate(LIST_FIELDS)
    ]
    non_empty_lists = versions.select(
        "title", "version", F.inline(F.array(*list_structs))
    ).where(F.size("names") > 0)
    # Track the editor by version number: aggregating a string would force Spark to sort all exploded rows.
    items = (
        explode_names(
            non_empty_lists,
            distinct_names("names"),
            "name",
            "title",
            "kind",
            "version",
            "position",
        )
        .groupBy("title", "kind", "name")
        .agg(
            F.min("version").alias("version"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            (F.count("*") - 1).alias("n_kept"),
        )
    )
    lengths = versions.groupBy("title").agg(
        F.array(*[F.max(f"n_{name}") for name in LIST_FIELDS]).alias("lengths")
    )
    latest_position = F.col("lengths")[F.col("kind")]
    measures = {
        "n_items": F.count("*"),
        "n_current": F.count_if(F.col("last") == latest_position),
        "n_chances": F.sum(latest_position - F.col("first")),
        "n_kept": F.sum("n_kept"),
    }
    additions = (
        join_summary(items, lengths, "title")
        .groupBy("title", "version", "kind")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return (
        additions.join(
            versions.select("title", "version", "editor"), ["title", "version"]
        )
        .groupBy("editor", F.lit(list(LIST_FIELDS))[F.col("kind")].alias("kind"))
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("survival", F.try_divide("n_kept", "n_chances"))
    )


def _add_version_numbers(revisions: DataFrame) -> DataFrame:
    """Deduplicate timestamped revisions and add a per-title ``version`` number.

    Each ``n_<list>`` column is a running count of the versions in which that list is not null.
    """
    # The colon prefix lets a null title map to a non-null key that is distinct from the empty title's key.
    title_key = F.concat_ws(":", F.lit(""), "title").alias("title")
    rows = filter_timestamped(revisions).select(
        title_key, *HISTORY_ORDER, "editor", *LIST_FIELDS
    )
    sequences = Sequences(rows, "title", HISTORY_ORDER)
    increments = {"version": F.lit(1)} | {
        f"n_{name}": F.col(name).isNotNull().cast("int") for name in LIST_FIELDS
    }
    numbered = sequences.with_running_totals(
        sequences.without_copies(sequences.presorted(rows)), increments
    )
    return numbered.select("title", "editor", *increments, *LIST_FIELDS)
