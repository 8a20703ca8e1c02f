"""Exact near-duplicate search over embeddings, using tiled comparisons along their principal axes.

Unit vectors are rotated so that the leading dimensions carry the most variance. The remainder of a
partial dot product is bounded by the product of the two residual norms, so most pairs are pruned
early. Vectors are partitioned into tiles along the first axis, and distant tiles are never compared.

There are no false negatives. The trade-off is that no tile pairs can be pruned when the vectors have no
dominant direction, so the work, although evenly distributed, is quadratic in the number of vectors.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.blocks import Columns, map_blocks
from revscope.llm.ragged import RaggedArray
from revscope.operators.components import connected_components
from revscope.operators.joins import join_summary
from revscope.workspace import IntermediateTables

# Higher-dimensional vectors are not rotated, which caps the broadcast rotation matrix at 128 MB.
_MAX_ROTATED_LENGTH = 4096
_BIN_WIDTH = 1 / 2048
_N_STAGES = 4
_STRIP_ROWS = 64

# Floating-point tolerance for the pruning bounds. The final similarity check uses the unrotated vectors.
_TOLERANCE = 1e-9


def find_duplicate_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, tile_rows: int = 4096
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Vectors of equal dimension are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and the vector with that id is kept.

    Vectors that are null, empty, all zeros or contain a null or non-finite element are never linked.
    Duplicate rows count as separate vectors linked to each other. A row with a null id can be linked
    but is never kept. Empty input produces empty output, and extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold lies above 0 and at most at 1, not at {threshold}")
    spark = embeddings.sparkSession
    fingerprinted = embeddings.select(
        "vec_id", "embedding", _fingerprint(F.col("embedding")).alias("fingerprint")
    )
    with IntermediateTables(spark, "embedding-dedup") as tables:
        vectors = tables.store(
            fingerprinted.where(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(F.first("embedding"), F.count("*"), F.min("vec_id"))
            .toDF("fingerprint", "vector", "n_copies", "first_id")
            .withColumn("node", F.monotonically_increasing_id())
        )
        axes = spark.sparkContext.broadcast(_compute_principal_axes(vectors))
        tile_pairs = _generate_tile_pairs(
            tables.store(_assign_bins(vectors, axes)), threshold, tile_rows
        )
        links = tables.store(_compare_tile_pairs(tile_pairs, axes, threshold))
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
        edges = links.select("node", "root").toDF("source", "target")
        members = tables.store(
            connected_components(
                vectors.drop("vector").join(degrees, "node", "left"), edges
            )
        )
        component_ids = members.groupBy("group").agg(
            F.min("first_id").alias("component_id")
        )
        n_links = F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0))
        results = tables.keep(
            join_summary(members, component_ids, "group").select(
                "fingerprint", n_links.alias("n_links"), "component_id"
            )
        )
    component_id = F.coalesce("component_id", "vec_id")
    return fingerprinted.join(results, "fingerprint", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash that identifies the vector, or null if the vector cannot be normalized."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    hashes = F.struct(
        *[F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")]
    )
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), hashes)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors as doubles, scaled by powers of two to avoid overflow or underflow when squared."""
    matrix = (
        RaggedArray.from_arrow(vectors)
        .values.astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_and_rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalize each row, then project it onto the principal axes if the dimensions match."""
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    )


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes for the most common dimension, as columns sorted by descending second moment.

    The vectors are not mean-centred, because only a rotation about the origin preserves cosine similarity.
    """
    most_common = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None or most_common.length > _MAX_ROTATED_LENGTH:
        return np.eye(1)
    dim = most_common.length

    def compute_moments(block: pa.RecordBatch) -> Columns:
        unit_vectors = _l2_normalize(_to_scaled_matrix(block["vector"]))
        return {
            "cell": np.arange(dim**2, dtype=np.int32),
            "moment": (unit_vectors.T @ unit_vectors).ravel(),
        }

    same_dim_vectors = vectors.where(F.size("vector") == dim).select("vector")
    partial_moments = map_blocks(
        same_dim_vectors, compute_moments, "cell int, moment double", block_bytes=2**24
    )
    moments = (
        partial_moments.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(moments["moment"].to_numpy().reshape(dim, dim))[1][
        :, ::-1
    ].copy()


def _assign_bins(vectors: DataFrame, axes: Broadcast) -> DataFrame:
    """Bin each vector by its coordinate on the first axis, returning ``(length, bin, member)``."""

    def compute_bins(block: pa.RecordBatch) -> Columns:
        block_vectors = block["member"].field("vector")
        dims = block_vectors.value_lengths().to_numpy()
        bins = np.empty(len(block_vectors), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            bins[rows] = (
                _normalize_and_rotate(
                    _to_scaled_matrix(block_vectors.take(rows)), axes.value[:, :1]
                )[:, 0]
                // _BIN_WIDTH
            )
        return {"length": dims, "bin": bins, "member": block["member"]}

    members = vectors.select(F.struct("node", "n_copies", "vector").alias("member"))
    return map_blocks(
        members, compute_bins, f"length int, bin bigint, member {members.dtypes[0][1]}"
    )


def _generate_tile_pairs(
    binned_vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Partition vectors into tiles along the first axis, and pair each tile with itself and later tiles in range.

    Cumulative bin counts avoid sorting the vectors. Skewed bins are hash-partitioned across several tiles.
    """
    max_bin_distance = math.floor(math.sqrt(2 - 2 * threshold) / _BIN_WIDTH) + 2
    bin_window = Window.partitionBy("length").orderBy("bin")
    range_end_rank = F.sum("count").over(
        bin_window.rangeBetween(Window.unboundedPreceding, max_bin_distance)
    )
    bins = (
        binned_vectors.groupBy("length", "bin")
        .count()
        .withColumns(
            {
                "n_before": F.sum("count").over(bin_window) - F.col("count"),
                "last": F.floor((range_end_rank - 1) / tile_rows),
            }
        )
    )
    rank = F.col("n_before") + F.pmod(F.xxhash64("member.node"), F.col("count"))
    tiles = (
        join_summary(binned_vectors, bins, ["length", "bin"])
        .groupBy("length", F.floor(rank / tile_rows).alias("tile"))
        .agg(F.collect_list("member").alias("right"), F.max("last").alias("last"))
    )
    left_tiles = tiles.select(
        "length",
        F.col("right").alias("left"),
        F.posexplode(F.sequence("tile", "last")).alias("step", "tile"),
    )
    return join_summary(left_tiles, tiles.hint("merge"), ["length", "tile"]).select(
        "step", "left", "right"
    )


class _Tile:
    """A tile's unrotated vectors, plus its rotated unit vectors split into stages with their residual norms."""

    def __init__(self, members: pa.StructArray, axes: np.ndarray):
        self.nodes = members.field("node").to_numpy()
        self.n_copies = members.field("n_copies").to_numpy()
        self.vectors = _to_scaled_matrix(members.field("vector"))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        rotated = _normalize_and_rotate(self.vectors, axes)
        boundaries = np.linspace(0, rotated.shape[1], _N_STAGES + 1).astype(int)
        self.stages = [
            (rotated[:, start:end].copy(), np.linalg.norm(rotated[:, end:], axis=1))
            for start, end in pairwise(boundaries)
        ]


def _compare_tile_pairs(
    tile_pairs: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Return ``(node, root, n_links)`` per tile pair: link counts and a spanning forest instead of the full edge list."""

    def compare_block(block: pa.RecordBatch) -> Columns:
        results = [
            _link_tiles(
                _Tile(left.values, axes.value),
                _Tile(right.values, axes.value),
                tile_offset == 0,
                threshold,
            )
            for tile_offset, left, right in zip(
                block["step"].to_numpy(), block["left"], block["right"]
            )
        ]
        return dict(
            zip(("node", "root", "n_links"), map(np.concatenate, zip(*results)))
        )

    return map_blocks(
        tile_pairs, compare_block, "node bigint, root bigint, n_links bigint"
    )


def _link_tiles(
    left: _Tile, right: _Tile, is_same_tile: bool, threshold: float
) -> tuple[np.ndarray, ...]:
    nodes = np.append(left.nodes, right.nodes)
    n_copies = np.append(left.n_copies, right.n_copies)
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start in range(0, len(left.nodes), _STRIP_ROWS):
        src, dst = _find_similar_pairs(
            left,
            right,
            np.arange(start, min(start + _STRIP_ROWS, len(left.nodes))),
            threshold,
        )
        dst += len(left.nodes)
        if is_same_tile:
            # Deduplicate pairs by node id, since the two copies of a tile may order their members differently.
            src, dst = np.compress(nodes[src] < nodes[dst], [src, dst], axis=1)
        np.add.at(n_links, src, n_copies[dst])
        np.add.at(n_links, dst, n_copies[src])
        roots = _union_components(roots, src, dst)
    has_links = n_links > 0
    return nodes[has_links], nodes[roots[has_links]], n_links[has_links]


def _find_similar_pairs(
    left: _Tile, right: _Tile, rows: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Match the given rows of ``left`` against ``right``, pruning rows and columns that cannot reach the threshold."""
    columns = np.arange(len(right.nodes))
    dot_products = 0.0
    for (left_slice, left_residual), (right_slice, right_residual) in zip(
        left.stages, right.stages
    ):
        dot_products = (
            left_slice[rows] @ right_slice.take(columns, axis=0).T + dot_products
        )
        is_candidate = (
            np.outer(left_residual[rows], right_residual[columns]) + dot_products
            >= threshold - _TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        dot_products = dot_products[np.ix_(row_mask, column_mask)]
        if not len(rows):
            break
    similarities = (
        left.vectors[rows]
        @ right.vectors[columns].T
        / np.outer(left.norms[rows], right.norms[columns])
    )
    row_indices, column_indices = np.nonzero(similarities >= threshold)
    return rows[row_indices], columns[column_indices]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the given edges, using union-find with full path compression."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
