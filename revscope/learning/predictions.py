"""Binary classifiers for accounts and edits."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import is_anonymous
from revscope.functions.times import day_of, interval, seconds_between
from revscope.learning import TRAINING_END, is_before
from revscope.learning.scoring import (
    feature_array,
    has_comment,
    smoothed_share,
    with_probability,
)
from revscope.operators.edits import registered_edits
from revscope.operators.joins import join_summary
from revscope.operators.revisions import build_history_sequences, timestamped_revisions
from revscope.workspace import checkpoint

LABELS_TRAINING_END = date(2015, 1, 1)
FIRST_WEEK = timedelta(days=7)
RETURN_HORIZON = timedelta(days=90)


def predict_bot_scores(
    revisions: DataFrame, labels: DataFrame, training_end: date = LABELS_TRAINING_END
) -> DataFrame:
    """Predict each account's bot probability from its edit rate, timing and behaviour, ignoring its name.

    Labels reviewed before ``training_end`` form the ``train`` split and later ones the ``test`` split.
    """
    split = (
        F.when(F.col("is_bot").isNull(), "unlabelled")
        .when(F.col("reviewed_on") < training_end, "train")
        .otherwise("test")
    )
    accounts = checkpoint(
        _build_editor_features(revisions)
        .join(labels, "editor", "left")
        .withColumn("split", split)
    )
    scored = with_probability(
        accounts, "bot_score", accounts.where("split = 'train'"), "is_bot"
    )
    return scored.select("editor", "n_edits", "split", "bot_score")


def _build_editor_features(revisions: DataFrame) -> DataFrame:
    first_word = F.nullif(F.substring_index("comment_text", " ", 1), F.lit("")).alias(
        "opening_word"
    )
    sequences, edits = build_history_sequences(
        registered_edits(revisions),
        "editor",
        "title",
        "is_minor",
        has_comment(),
        first_word,
    )
    edits = sequences.with_neighbours(
        edits, {"last": F.lag(F.struct("edited_at", "title", "opening_word"))}
    )
    gap_seconds = seconds_between("last.edited_at", "edited_at")
    hour_angle = F.hour("edited_at") * (math.pi / 12)
    features = [
        F.log(F.count("*")),
        smoothed_share(F.col("is_minor")),
        smoothed_share(F.col("has_comment")),
        smoothed_share(F.col("opening_word") == F.col("last.opening_word")),
        smoothed_share(F.col("title") == F.col("last.title")),
        smoothed_share(day_of() == day_of("last.edited_at")),
        smoothed_share(gap_seconds < 60),
        smoothed_share(gap_seconds.between(60, 1800)),
        # Mean resultant length: near 1 if edits cluster at one time of day, near 0 if evenly spread.
        F.hypot(F.avg(F.sin(hour_angle)), F.avg(F.cos(hour_angle))),
    ]
    return edits.groupBy("editor").agg(
        F.count("*").alias("n_edits"), feature_array(features)
    )


def predict_revert_risk(
    revisions: DataFrame, training_end: str = TRAINING_END
) -> DataFrame:
    """Return the predicted revert risk and actual outcome for edits on or after ``training_end``.

    An edit counts as reverted if it changed the text size and the next edit, by a different editor,
    restored it. To avoid leakage, only the label looks ahead; features use the edit and the two before it.
    """
    sized = revisions.where(F.col("text_size").isNotNull())
    n_categories = F.array_size("categories").alias("n_categories")
    sequences, edits = build_history_sequences(
        sized, "title", "editor", "text_size", "is_minor", has_comment(), n_categories
    )
    neighbours = {
        "before": F.lag(F.struct("editor", "text_size", "edited_at", "n_categories")),
        "size_two_before": F.lag("text_size", 2),
        "after": F.lead(F.struct("editor", "text_size")),
    }
    size = F.col("text_size")
    prev_size = F.col("before.text_size")
    size_changed = size != prev_size
    was_reverted = (
        size_changed
        & (F.col("after.text_size") == prev_size)
        & (F.col("after.editor") != F.col("editor"))
    )
    features = [
        is_anonymous(),
        F.col("is_minor"),
        F.col("has_comment"),
        size_changed,
        F.log1p(F.greatest(size - prev_size, F.lit(0))),
        F.log1p(F.greatest(prev_size - size, F.lit(0))),
        F.abs(F.log1p(size) - F.log1p(prev_size)),
        F.col("n_categories") < F.col("before.n_categories"),
        F.col("editor") == F.col("before.editor"),
        size_changed & (size == F.col("size_two_before")),
        F.log1p(seconds_between("before.edited_at", "edited_at")),
    ]
    examples = checkpoint(
        sequences.with_neighbours(edits, neighbours, reach=2)
        .dropna(subset=["before", "after"])
        .select(
            "revision_id",
            "edited_at",
            was_reverted.alias("was_reverted"),
            feature_array(features),
        )
    )
    is_train = is_before("edited_at", training_end)
    scored = with_probability(
        examples.where(~is_train), "risk", examples.where(is_train), "was_reverted"
    )
    return scored.select("revision_id", "was_reverted", "risk")


def predict_newcomer_retention(
    revisions: DataFrame, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict retention from first-week activity for accounts first seen on or after ``training_end``.

    An account is retained if it edits again after its first week and within 90 days of its first
    edit. Accounts without a full 90-day observation window are excluded.
    """
    history_end = revisions.agg(F.max("edited_at")).scalar()
    edits = registered_edits(revisions)
    began_at = F.col("began_at")
    edited_at = F.col("edited_at")
    first_edits = edits.groupBy("editor").agg(F.min("edited_at").alias("began_at"))
    newcomers = first_edits.where(began_at + interval(RETURN_HORIZON) <= history_end)
    in_first_week = edited_at < began_at + interval(FIRST_WEEK)
    n_first_week = F.count_if(in_first_week)
    features = [
        F.log(n_first_week),
        F.log1p(F.max(F.when(in_first_week, seconds_between("began_at", "edited_at")))),
        F.bool_or(in_first_week & (day_of() > day_of("began_at"))),
        F.count_if(in_first_week & F.col("is_minor")) / n_first_week,
        F.count_if(in_first_week & F.col("has_comment")) / n_first_week,
    ]
    examples = checkpoint(
        join_summary(
            timestamped_revisions(
                edits, "editor", "edited_at", "is_minor", has_comment()
            ),
            newcomers,
            "editor",
        )
        .where(edited_at < began_at + interval(RETURN_HORIZON))
        .groupBy("editor", "began_at")
        .agg(
            n_first_week.alias("n_first_week"),
            F.bool_or(~in_first_week).alias("came_back"),
            feature_array(features),
        )
    )
    is_train = is_before("began_at", training_end)
    scored = with_probability(
        examples.where(~is_train), "score", examples.where(is_train), "came_back"
    )
    return scored.select("editor", "n_first_week", "came_back", "score")
