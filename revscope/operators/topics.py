"""Assign topics to rows by matching keywords (the ``needle`` column) against their categories."""

import operator
from collections import defaultdict
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from revscope.operators.sizing import MAX_INLINE_TERMS, limit

_PREFIX_LENGTH = 6


def filter_valid_terms(topic_terms: DataFrame) -> DataFrame:
    """Return the ``(topic, needle)`` rows with a non-null topic and a non-empty keyword."""
    return topic_terms.where(
        F.col("topic").isNotNull() & (F.col("needle") != "")
    ).select("topic", "needle")


def with_topics(
    df: DataFrame, topic_terms: DataFrame, *, text: str, row_id: str
) -> DataFrame:
    """Return each row once per ``topic`` with a keyword in its ``text`` column (a string or array of strings).

    Keywords match as literal, case-sensitive substrings. A short term list is inlined into the scan and
    needs no shuffle. A long list is joined, in which case ``row_id`` must uniquely identify each row.
    """
    terms = filter_valid_terms(topic_terms)
    max_terms = limit(df.sparkSession, MAX_INLINE_TERMS)
    is_array = isinstance(df.schema[text].dataType, ArrayType)
    first_terms = terms.take(max_terms + 1)
    if len(first_terms) <= max_terms:
        return _match_inline(df, first_terms, text, is_array)
    return _match_by_join(df, terms, F.col(text) if is_array else F.array(text), row_id)


def _match_inline(
    df: DataFrame, terms: list[Row], text: str, is_array: bool
) -> DataFrame:
    keywords_by_topic = defaultdict(set)
    for topic, keyword in terms:
        keywords_by_topic[topic].add(keyword)

    search_text = F.col(text)
    if is_array:
        # Concatenate the array with a separator that no keyword contains, so matches cannot span elements.
        keyword_chars = {char for _, keyword in terms for char in keyword}
        search_text = F.concat_ws(
            next(sep for sep in map(chr, count()) if sep not in keyword_chars),
            search_text,
        )

    def has_keyword(topic: str) -> Column:
        return reduce(
            operator.or_,
            (
                F.col("_text").contains(keyword)
                for keyword in sorted(keywords_by_topic[topic])
            ),
        )

    topics = F.array(
        *[F.when(has_keyword(topic), topic) for topic in sorted(keywords_by_topic)]
    ).cast("array<string>")
    matched = df.withColumn("_text", search_text).select(
        *df.columns, topics.alias("_topics")
    )
    return matched.select(
        *df.columns, F.explode_outer("_topics").alias("topic")
    ).dropna(subset=["topic"])


def _match_by_join(
    df: DataFrame, terms: DataFrame, texts: Column, row_id: str
) -> DataFrame:
    """Join keyword prefixes to each text's character n-grams, then verify the full keyword."""
    prefixed_terms = terms.distinct().withColumn(
        "_anchor", F.substring("needle", 1, _PREFIX_LENGTH)
    )
    prefix_lengths = [
        length
        for (length,) in prefixed_terms.select(F.length("_anchor")).distinct().collect()
    ]
    # A lookahead is zero-width, so it extracts the overlapping n-grams of each length.
    ngrams = [
        F.regexp_extract_all("_text", F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in prefix_lengths
    ]
    return (
        df.withColumn("_text", F.explode(texts))
        .withColumn("_anchor", F.explode(F.array_distinct(F.concat(*ngrams))))
        .join(prefixed_terms, "_anchor")
        .where(F.col("_text").contains(F.col("needle")))
        .select(*df.columns, "topic")
        .dropDuplicates([row_id, "topic"])
    )
