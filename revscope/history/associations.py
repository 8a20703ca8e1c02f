"""Category co-occurrence by article and association rules by editor, computed from all stored rows."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.joins import join_summary, tiled_self_join
from revscope.operators.revisions import category_pairs
from revscope.workspace import checkpoint


def category_cooccurrence(revisions: DataFrame) -> DataFrame:
    """Return category pairs shared by at least two titles, with the count and Jaccard similarity."""
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_articles")
    return count_category_overlaps(
        checkpoint(category_pairs(revisions, "title"))
    ).select(
        "category_a",
        "category_b",
        "n_articles",
        (F.col("n_articles") / union_size).alias("jaccard"),
    )


def count_category_overlaps(memberships: DataFrame) -> DataFrame:
    """Return ``(category_a, category_b, n_articles, n_a, n_b)`` where the overlap ``n_articles`` is at least 2.

    ``memberships`` holds distinct ``(title, category)`` rows. A full self-join would be quadratic in
    the number of categories per title, and most pairs would occur only once. Prefix filtering reduces
    this by excluding each category's largest title (by category count) from the self-join. Two
    categories that share two titles still match on the smaller one, and the one excluded title they
    may share is looked up afterwards. As a result, the largest title overall generates no pairs, and
    the second largest generates pairs only for categories it shares with the largest.
    """
    title_sizes = memberships.groupBy("title").agg(F.count("*").alias("size"))
    category_stats = checkpoint(
        join_summary(memberships, title_sizes, "title")
        .groupBy("category")
        .agg(F.count("*").alias("n"), F.max(F.struct("size", "title")).alias("largest"))
        .where("n >= 2")
    )
    prefixes = memberships.join(category_stats, "category").where(
        F.col("title") != F.col("largest.title")
    )
    candidate_pairs = (
        tiled_self_join(prefixes.select("title", "category"), "title")
        .where(F.col("a.category") < F.col("b.category"))
        .groupBy(
            F.col("a.category").alias("category_a"),
            F.col("b.category").alias("category_b"),
        )
        .agg(F.count("*").alias("n_met"))
        .join(category_stats.toDF("category_a", "n_a", "largest_a"), "category_a")
        .join(category_stats.toDF("category_b", "n_b", "largest_b"), "category_b")
    )
    # Only the smaller excluded title can be shared: the larger sorts after every title in the other category.
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")
    lookups = candidate_pairs.withColumns(
        {
            "title": F.least("largest_a", "largest_b").getField("title"),
            "category": F.when(a_is_smaller, F.col("category_b")).otherwise(
                F.col("category_a")
            ),
        }
    )
    return (
        lookups.join(
            memberships.withColumn("n_found", F.lit(1)), ["title", "category"], "left"
        )
        .withColumn("n_articles", F.col("n_met") + F.zeroifnull("n_found"))
        .where("n_articles >= 2")
        .select("category_a", "category_b", "n_articles", "n_a", "n_b")
    )


def association_rules(
    revisions: DataFrame,
    min_editors: int = 10,
    min_percent: int = 2,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules from editors' categories, with confidence and lift.

    Each rule has one or two antecedent categories and one consequent. Its support must be at least
    ``min_editors`` and at least ``min_percent`` percent of all editors who have a category.
    """
    pairs = checkpoint(category_pairs(revisions, "editor"))
    n_baskets = pairs.select("editor").distinct().count()
    itemsets = _find_frequent_itemsets(
        pairs, max(min_editors, -(-n_baskets * min_percent // 100))
    )
    antecedents = itemsets.toDF("conditions", "n_conditions")
    consequents = itemsets.where(F.size("items") == 1).select(
        F.get("items", 0), "n_editors"
    )
    confidence = F.col("n_editors") / F.col("n_conditions")
    return (
        itemsets.withColumn("then_category", F.explode("items"))
        .withColumn("conditions", F.array_remove("items", F.col("then_category")))
        .join(antecedents, "conditions")
        .where(confidence >= min_confidence)
        .join(consequents.toDF("then_category", "n_then"), "then_category")
        .select(
            F.get("conditions", 0).alias("if_first"),
            F.get("conditions", 1).alias("if_second"),
            "then_category",
            "n_editors",
            confidence.alias("confidence"),
            (confidence / (F.col("n_then") / n_baskets)).alias("lift"),
        )
    )


def _find_frequent_itemsets(pairs: DataFrame, min_count: int) -> DataFrame:
    """Return ``(items, n_editors)`` for sorted sets of up to three categories with at least ``min_count`` editors.

    Baskets contain only frequent categories. The number of these is at most the mean basket size
    divided by the minimum support, which bounds basket size even for bots. Baskets are mined as
    single-itemset sequences with PrefixSpan because, unlike FP-growth, it can cap patterns at three items.
    """
    frequent_categories = (
        pairs.groupBy("category").count().where(F.col("count") >= min_count)
    )
    baskets = checkpoint(
        join_summary(pairs, frequent_categories, "category", "left_semi")
        .groupBy("editor")
        .agg(F.array(F.collect_list("category")).alias("sequence"))
        .drop("editor")
    )
    # Subtract 0.5 so that the support threshold rounds up to exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        maxPatternLength=3,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(baskets)
    return checkpoint(
        patterns.select(F.sort_array(F.flatten("sequence")), "freq").toDF(
            "items", "n_editors"
        )
    )
