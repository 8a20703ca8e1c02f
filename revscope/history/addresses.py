"""Aggregate anonymous edits by CIDR block."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.names import ANONYMOUS_PREFIX, is_anonymous
from revscope.operators.edits import POLITICS_KEYWORD
from revscope.operators.frames import stack_kinds
from revscope.operators.ranking import most_frequent
from revscope.operators.revisions import timestamped_revisions

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = "[0-9a-fA-F]{1,4}"
_OPTIONAL_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"


def get_cidr_blocks(address: Column) -> Column:
    """Return the /16 and /24 blocks for IPv4, /48 and /64 for IPv6, or ``["unreadable"]`` if invalid."""
    ipv4_blocks = [
        F.concat(F.substring_index(address, ".", n), F.lit(f"/{8 * n}")) for n in (2, 3)
    ]

    head, tail = (
        F.array_remove(F.split(F.substring_index(address, "::", side), ":"), "")
        for side in (1, -1)
    )
    n_omitted = 8 - F.size(head) - F.size(tail)
    is_full = address.rlike(rf"\A{_HEXTET}(?::{_HEXTET}){{7}}\z")
    is_compressed = address.rlike(rf"\A{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}\z") & (
        n_omitted > 0
    )
    expanded = F.concat(head, F.array_repeat(F.lit("0"), n_omitted), tail)
    hextets = F.transform(expanded, lambda hextet: F.lower(F.conv(hextet, 16, 16)))
    ipv6_blocks = [
        F.concat(F.array_join(F.slice(hextets, 1, n), ":"), F.lit(f"/{16 * n}"))
        for n in (3, 4)
    ]
    return (
        F.when(
            address.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"), F.array(*ipv4_blocks)
        )
        .when(is_full | is_compressed, F.array(*ipv6_blocks))
        .otherwise(F.array(F.lit("unreadable")))
    )


def address_blocks(revisions: DataFrame, keyword: str = POLITICS_KEYWORD) -> DataFrame:
    """Return ``(block, n_edits, n_editors, n_articles, n_political, top_title)`` for timestamped anonymous edits.

    A revision is political if any of its categories contains ``keyword``. ``top_title`` is the block's
    most-edited title, with ties broken by ascending title.
    """
    is_political = F.exists("categories", lambda name: name.contains(keyword)).alias(
        "is_political"
    )
    edits = timestamped_revisions(
        revisions.where(is_anonymous()), "editor", "title", is_political
    )
    address = F.substr("editor", F.lit(len(ANONYMOUS_PREFIX) + 1))
    is_title = F.col("kind") == "title"
    return (
        edits.withColumn("block", F.explode_outer(get_cidr_blocks(address)))
        .select(
            "block",
            "is_political",
            stack_kinds(editor=F.col("editor"), title=F.col("title")),
        )
        .groupBy("block", "kind", "name")
        .agg(F.count("*").alias("n"), F.count_if("is_political").alias("n_political"))
        .groupBy("block")
        .agg(
            F.sum(F.when(is_title, F.col("n"))).alias("n_edits"),
            F.count_if(~is_title).alias("n_editors"),
            F.count_if(is_title).alias("n_articles"),
            F.sum(F.when(is_title, F.col("n_political"))).alias("n_political"),
            most_frequent(F.when(is_title, F.col("name")), "n").alias("top_title"),
        )
    )
