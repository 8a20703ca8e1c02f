"""Near-duplicate document detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each shingle set gets a small number of half keys, each built from a few minhashes, and every pair of half
keys forms the key of one hash table. 96 minhashes thus fill 276 tables with 8 minhashes per key, where standard
banding would need 2,208. Two sets collide only if both halves match, so half keys unique to one set are skipped.

Documents with identical sets are collapsed into one node. Each node is first compared with the most central
node in its bucket, which connects large near-duplicate clusters in linear time. Nodes still in different
components are then joined on their rarest shingles. This exact prefix filter avoids comparing a near miss with
every member of a cluster. Every similar pair that shares a bucket therefore ends up in the same cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.blocks import Columns, map_blocks
from revscope.llm.documents import (
    KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    with_results,
)
from revscope.llm.jaccard import (
    JaccardThreshold,
    bitmap_distance,
    parity_bitmaps,
    verify_pairs,
)
from revscope.llm.ragged import RaggedArray
from revscope.llm.words import tokenize_lowercase, mix_bits, shingles
from revscope.operators.components import connected_components, relabel_edges
from revscope.operators.joins import join_summary, tiled_join
from revscope.workspace import IntermediateTables

_BITMAP_LONGS = 8


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: the number of half keys per set and of minhashes per half key."""

    n_halves: int = 24
    half_size: int = 4

    def __post_init__(self):
        if self.n_halves < 2 or self.half_size < 1:
            raise ValueError("a table key needs two half keys of at least one minhash")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity share no bucket (6e-5 at 0.8 with the defaults)."""
        p_match = similarity**self.half_size
        return (1 - p_match) ** self.n_halves + self.n_halves * p_match * (
            1 - p_match
        ) ** (self.n_halves - 1)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    Text is split on ASCII whitespace with A-Z lowercased. Each document is treated as a set of
    shingles, and one with fewer than ``shingle_words`` words forms a single shingle. Documents are
    linked if the Jaccard similarity of their full sets is at least ``similarity``. ``component_id``
    is the smallest id in the connected component, and the document with that id is kept.

    Text that is null or has no words matches nothing. Duplicate rows get the same result. Rows with
    a null id are clustered but never marked as kept. Texts are never truncated, empty input produces
    empty output, and other columns are ignored.
    """
    clusters = _cluster_duplicates(
        docs, shingle_words, JaccardThreshold(similarity), banding
    )
    is_kept = F.coalesce(F.col("doc_id") == F.col("first.doc_id"), F.lit(False))
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, even if that row is duplicated or has a null id."""
    clusters = _cluster_duplicates(
        docs, shingle_words, JaccardThreshold(similarity), banding
    )
    representatives = (
        clusters.where(F.col("key") == F.col("first.key")).groupBy("key").count()
    )
    deduplicated = with_results(docs, representatives.where("count = 1"), "left_semi")
    duplicate_keys = representatives.where("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            with_results(docs, duplicate_keys, "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _cluster_duplicates(
    docs: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
    banding: BandingConfig,
) -> DataFrame:
    """Return ``(key, doc_id, n_shingles, first)`` per row, where ``first`` is the cluster representative's key and id."""
    texts = select_keyed_texts(docs)
    with IntermediateTables(docs.sparkSession, "minhash-dedup") as tables:
        sketches = tables.store(_compute_sketches(texts, shingle_words, banding))
        nodes = tables.store(_deduplicate_sketches(sketches))
        star_edges = tables.store(
            _build_star_edges(tables.store(_find_shared_half_keys(nodes)))
        )
        pairs = tables.store(
            star_edges.select("node", "centre").toDF("source", "target").distinct()
        )
        paired_nodes = pairs.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        candidates = tables.store(nodes.drop("halves").join(paired_nodes, "node"))
        shingle_sets = tables.store(
            _build_node_shingle_sets(texts, candidates, shingle_words)
        )

        components = tables.store(
            connected_components(
                candidates, tables.store(verify_pairs(pairs, shingle_sets, threshold))
            )
        )
        neighbours = tables.store(_find_unmerged_neighbours(star_edges, components))
        if not neighbours.isEmpty():
            cross_edges = tables.store(
                verify_pairs(
                    _find_cross_group_candidates(
                        neighbours, shingle_sets, threshold, tables
                    ),
                    shingle_sets,
                    threshold,
                )
            )
            components = tables.store(_merge_groups(components, cross_edges))
        return tables.keep(_assign_representatives(sketches, nodes, components))


def _to_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return shingles(tokenize_lowercase(texts), shingle_words).sorted_sets()


def compute_half_keys(shingle_sets: RaggedArray, banding: BandingConfig) -> np.ndarray:
    """Compute a row of half keys for each set of random 64-bit elements. Each column uses its own hash functions."""
    # The elements are already random, so multiplying by an odd number permutes them well enough.
    multipliers = (
        mix_bits(np.arange(banding.n_halves * banding.half_size)) | 1
    ).astype(np.uint32)
    elements = (shingle_sets.values >> 32).astype(np.uint32) | 1
    minhashes = np.column_stack(
        [
            shingle_sets.reduce(np.minimum, elements * multiplier)
            for multiplier in multipliers
        ]
    )
    half_keys = mix_bits(np.arange(banding.n_halves))
    for chunk in np.hsplit(minhashes, banding.half_size):
        half_keys = mix_bits(half_keys + chunk)
    return half_keys


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: BandingConfig
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = _to_shingle_sets(batch["text"], shingle_words)
        return {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "fingerprint": np.column_stack(
                [
                    sets.reduce(np.add, sets.values),
                    sets.reduce(np.add, mix_bits(sets.values)),
                ]
            ),
            "halves": compute_half_keys(sets, banding),
            "bitmap": parity_bitmaps(sets, _BITMAP_LONGS),
        }

    array_fields = (
        "fingerprint array<bigint>, halves array<bigint>, bitmap array<bigint>"
    )
    return map_blocks(
        texts,
        sketch_batch,
        f"{KEY_SCHEMA}, doc_id bigint, n_shingles bigint, {array_fields}",
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [F.first(name).alias(name) for name in ("halves", "bitmap")]
    return (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min(F.struct("key", "doc_id")).alias("first"), *sketch_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return ``(node, halves, centrality)``: the half keys shared with other nodes, and their total frequency."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().where("count > 1")
    tie_break = F.pmod(F.xxhash64("node"), F.lit(2**20)) / 2**20
    return (
        join_summary(half_keys, shared_keys, "half")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            (F.sum("count") + tie_break).alias("centrality"),
        )
        .where(F.size("halves") > 1)
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, centre)`` edges linking each LSH bucket's most central node to its other nodes."""
    subsequent_halves = F.slice("halves", F.col("pos") + 2, F.size("halves"))
    entries = (
        nodes.select("*", F.posexplode("halves"))
        .select(
            "node", "centrality", "col", F.explode(subsequent_halves).alias("second")
        )
        .select("node", "centrality", F.xxhash64("col", "second").alias("bucket"))
    )
    centres = entries.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("centre"), F.count("*").alias("n")
    )
    with_centres = join_summary(entries, centres.where("n > 1"), "bucket")
    return with_centres.where("node != centre").select("bucket", "node", "centre")


def _build_node_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "node": batch["node"],
            "shingles": _to_shingle_sets(batch["text"], shingle_words).to_arrow(),
        }

    node_texts = (
        join_results(texts, nodes.select("first.key", "node"))
        .select("node", "text")
        .distinct()
    )
    return map_blocks(node_texts, shingle_batch, "node bigint, shingles array<bigint>")


def _find_unmerged_neighbours(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the non-centre nodes of buckets in which those nodes still span multiple components.

    Each node appears once per ``main_group``, the component of the bucket's centre. This collapses
    the hundreds of buckets that near-duplicates share into one neighbourhood.
    """
    node_groups = components.select("node", "group")
    bucket_flags = (
        star_edges.join(node_groups, "node")
        .groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("is_mixed"))
    )
    unresolved = (
        join_summary(star_edges, bucket_flags.where("is_mixed"), "bucket")
        .select("node", "centre")
        .distinct()
    )
    neighbours = (
        join_summary(unresolved, node_groups.toDF("centre", "main_group"), "centre")
        .drop("centre")
        .distinct()
    )
    return neighbours.join(
        components.select("node", "group", "n_shingles", "bitmap"), "node"
    )


def _build_prefix_index(
    nodes: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``(node, shingle, n_left)`` for each shingle that could be the rarest one shared with a similar node.

    Only shingles found in multiple components are considered. ``n_left`` counts the node's such shingles
    from this one onward, in ascending frequency order. It is an upper bound on the overlap, and must be
    large enough to meet the threshold against at least the smallest set containing the shingle.
    """
    node_shingles = nodes.join(shingle_sets, "node").select(
        "node", "group", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.min("n_shingles").alias("smallest"),
        (F.min("group") < F.max("group")).alias("spans"),
    )
    n_left = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
        .cast("bigint")
    )
    ranked = join_summary(
        node_shingles, shingle_stats.where("spans"), "shingle"
    ).withColumn("n_left", n_left)
    can_meet_threshold = threshold.is_reached(
        F.col("n_left"), F.col("n_shingles"), F.greatest("smallest", "n_left")
    )
    return ranked.where(can_meet_threshold).select("node", "shingle", "n_left")


def _find_cross_group_candidates(
    neighbours: DataFrame,
    shingle_sets: DataFrame,
    threshold: JaccardThreshold,
    tables: IntermediateTables,
) -> DataFrame:
    """Return pairs of neighbours in different components that pass the prefix and bitmap filters.

    Every such pair has at least one node outside ``main_group``, so only those nodes probe the index.
    """
    prefixes = _build_prefix_index(
        neighbours.select("node", "group", "n_shingles").distinct(),
        shingle_sets,
        threshold,
    )
    join_key = F.xxhash64("main_group", "shingle")
    is_outside = F.col("group") != F.col("main_group")
    entries = neighbours.join(prefixes, "node").withColumns(
        {"token": join_key, "is_outside": is_outside}
    )
    entries = tables.store(entries.drop("main_group", "shingle"))
    a, b = F.col("a"), F.col("b")
    sizes = a["n_shingles"], b["n_shingles"]
    return (
        tiled_join(entries.where("is_outside"), entries, "token")
        .where(a["group"] != b["group"])
        .where(threshold.is_reached(F.least(a["n_left"], b["n_left"]), *sizes))
        .where(
            threshold.tolerates(
                bitmap_distance(a["bitmap"], b["bitmap"], _BITMAP_LONGS), *sizes
            )
        )
        .select(
            F.least(a["node"], b["node"]).alias("source"),
            F.greatest(a["node"], b["node"]).alias("target"),
        )
        .distinct()
    )


def _merge_groups(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return ``(fingerprint, first, group)``."""
    component_edges = relabel_edges(edges, components.select("node", "group"))
    component_nodes = components.select(
        "fingerprint", "first", F.col("group").alias("node")
    )
    return connected_components(component_nodes, component_edges).drop("node")


def _assign_representatives(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each row its component's first document, falling back to the first with the same shingle set, then itself."""
    group_representatives = components.groupBy("group").agg(
        F.min("first").alias("of_group")
    )
    clustered = join_summary(components, group_representatives, "group").select(
        "fingerprint", "of_group"
    )
    node_representatives = nodes.select("fingerprint", "first").join(
        clustered, "fingerprint", "left"
    )
    representative = F.coalesce("of_group", "first", F.struct("key", "doc_id")).alias(
        "first"
    )
    return join_summary(sketches, node_representatives, "fingerprint", "left").select(
        "key", "doc_id", "n_shingles", representative
    )
