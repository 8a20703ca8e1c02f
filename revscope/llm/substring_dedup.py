"""Substring deduplication using a prefix-partitioned suffix tree (Mansour et al., 2011).

1. Prune suffixes that provably diverge from all others within the window length. Insert duplicate
   strings only once, and flag their leaves as duplicates.
2. Extend the partition prefixes until each subtree fits in memory.
3. Partition the subtrees into groups, and build each as a suffix array and a longest common prefix (LCP) array.
4. Merge the leaves under internal nodes at the window depth into maximal duplicate spans.

The tree is truncated at the window depth, because deeper nodes cover no additional words. Each symbol
is one byte of a word's hash, and each path ends with a 64-bit hash of the whole window to distinguish
different windows whose symbols collide.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.blocks import (
    PACKED_SCHEMA,
    Columns,
    compute_num_groups,
    map_blocks,
    map_groups,
    pack_records,
)
from revscope.llm.documents import (
    KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    evaluate_once,
)
from revscope.llm.ragged import RaggedArray, isin_sorted, runs
from revscope.llm.words import tokenize_exact, mix_bits, sequence_hashes, window_starts
from revscope.operators.joins import join_summary
from revscope.workspace import IntermediateTables

# Limits the broadcast size: the maximum number of 8-byte prefix hashes per prefix length.
_MAX_SPLIT_PREFIXES = 2**22

# Each 8-byte word expands to a suffix record of about 60 bytes, so these blocks are smaller than usual.
_STRING_BLOCK_BYTES = 2**20


def remove_duplicate_substrings(
    docs_df: DataFrame, window: int = 35, group_suffixes: int = 200_000
) -> DataFrame:
    """Remove duplicate spans, mapping each ``(doc_id, text)`` row to ``(doc_id, n_words, n_removed, repeats, text)``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it belongs to a
    sequence of ``window`` words that also occurs at another position, in the same or any other document.
    All occurrences are removed, including the first. ``repeats`` lists the maximal removed spans as
    ``(first_word, n_words)`` with zero-based offsets, and ``text`` is the remaining words joined by single spaces.

    Null text is treated as empty, and texts shorter than the window keep all their words. Duplicate rows
    count as separate occurrences, and ids may be null. Texts are read in full, empty input produces empty
    output, and other columns are ignored. ``group_suffixes`` controls memory per task and never affects results.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    texts_df = select_keyed_texts(docs_df)
    with IntermediateTables(docs_df.sparkSession, "substring-dedup") as intermediates:
        candidates_df = intermediates.store(
            _find_candidate_windows(
                intermediates.store(_compute_anchors(texts_df, window))
            )
        )
        spans_df = intermediates.store(
            _extract_candidate_spans(join_results(texts_df, candidates_df), window)
        )
        strings_df = intermediates.store(_deduplicate_spans(spans_df))
        leaves_df = intermediates.store(
            _find_repeated_suffixes(
                strings_df.select("string", "is_double", "words"),
                window,
                group_suffixes,
            )
        )
        repeats_df = intermediates.keep(
            _locate_duplicate_spans(leaves_df, strings_df, spans_df, window)
        )
    return _remove_spans(join_results(texts_df, repeats_df, "left"))


def _compute_anchors(texts_df: DataFrame, window: int) -> DataFrame:
    """Group consecutive windows by anchor, their minimum-hash n-gram (winnowing; Schleimer et al., 2003).

    Equal windows have equal anchors, so a window can only be a duplicate if its anchor occurs at least twice.
    """
    ngram_size = math.ceil(window / 3)

    def winnow(batch: pa.RecordBatch) -> Columns:
        words = tokenize_exact(batch["text"])
        ngram_hashes = sequence_hashes(words.values, range(ngram_size))
        starts = window_starts(words, window)
        row_indices = starts.owners()
        anchor_indices = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[
            starts.values
        ]
        run_starts, run_lengths = runs(ngram_hashes[anchor_indices], row_indices)
        return {
            "anchor": ngram_hashes[anchor_indices[run_starts]],
            "n_places": 1
            + (
                anchor_indices[run_starts]
                != anchor_indices[run_starts + run_lengths - 1]
            ),
            "key": batch["key"].take(row_indices[run_starts]),
            "first": (
                starts.values[run_starts] - words.offsets[row_indices[run_starts]]
            ).astype(np.int32),
            "n_windows": run_lengths.astype(np.int32),
        }

    schema = f"anchor bigint, n_places bigint, {KEY_SCHEMA}, first int, n_windows int"
    return map_blocks(texts_df.select("key", "text"), winnow, schema)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the high 32 bits. Ties go to the lowest index."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _find_candidate_windows(anchors_df: DataFrame) -> DataFrame:
    repeated_anchors_df = (
        anchors_df.groupBy("anchor")
        .agg(F.sum("n_places").alias("n"))
        .where("n > 1")
        .select("anchor")
    )
    candidates = F.sort_array(F.collect_set(F.struct("first", "n_windows")))
    return (
        join_summary(anchors_df, repeated_anchors_df, "anchor", "left_semi")
        .groupBy("key")
        .agg(candidates.alias("candidates"))
    )


def _extract_candidate_spans(texts_df: DataFrame, window: int) -> DataFrame:
    """Return ``(key, first, words, digest)`` for each contiguous sequence of candidate windows."""

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        words = tokenize_exact(batch["text"])
        candidates = batch["candidates"].flatten()
        row_indices = batch["candidates"].value_parent_indices().to_numpy()
        starts, n_windows = (
            candidates.field(name).to_numpy() for name in ("first", "n_windows")
        )
        # The number of skipped windows is constant across contiguous runs (gaps and islands).
        run_starts, run_lengths = runs(
            row_indices, starts - (np.cumsum(n_windows) - n_windows)
        )
        span_lengths = (
            RaggedArray.of_sizes(n_windows, run_lengths).reduce(np.add, n_windows)
            + window
            - 1
        )
        return {
            "key": batch["key"].take(row_indices[run_starts]),
            "first": starts[run_starts],
            "words": words.slices(
                words.offsets[row_indices[run_starts]] + starts[run_starts],
                span_lengths,
            ).to_arrow(),
        }

    spans_df = map_blocks(
        texts_df.select("key", "text", "candidates"),
        extract_spans,
        f"{KEY_SCHEMA}, first int, words array<bigint>",
    )
    return spans_df.withColumn(
        "digest", F.array(*[F.xxhash64(F.lit(seed), "words") for seed in (0, 1)])
    )


def _deduplicate_spans(spans_df: DataFrame) -> DataFrame:
    distinct_df = spans_df.groupBy("digest", "words").agg(
        (F.count("*") > 1).alias("is_double")
    )
    return distinct_df.withColumn("string", F.monotonically_increasing_id())


def _suffix_dtype(window: int) -> np.dtype:
    return np.dtype(
        [
            ("string", "<i8"),
            ("start", "<i4"),
            ("is_double", "?"),
            ("path", "u1", window + 8),
        ]
    )


def _build_suffixes(batch: pa.RecordBatch, window: int) -> np.ndarray:
    words = RaggedArray.from_arrow(batch["words"])
    starts = window_starts(words, window)
    suffixes = np.empty(len(starts.values), _suffix_dtype(window))
    for name in ("string", "is_double"):
        suffixes[name] = np.repeat(
            batch[name].to_numpy(zero_copy_only=False), starts.sizes
        )
    suffixes["start"] = starts.positions()
    symbols = np.lib.stride_tricks.sliding_window_view(
        words.values.astype(np.uint8), window
    )
    window_hashes = mix_bits(
        sequence_hashes(mix_bits(words.values), range(window))[starts.values]
    )
    suffixes["path"] = np.hstack(
        [symbols[starts.values], window_hashes[:, None].view(np.uint8)]
    )
    return suffixes


def _hash_partition_prefixes(
    paths: np.ndarray, skewed_prefixes: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each path's shortest non-skewed prefix, and the indices of paths skewed at every level.

    Prefix lengths are 1, 2, 4, ... symbols. For each length, ``skewed_prefixes`` holds those with oversized subtrees.
    """
    hashes = mix_bits(paths[:, 0])
    skewed_indices = np.arange(len(paths))
    for level, level_prefixes in enumerate(skewed_prefixes):
        skewed_indices = skewed_indices[
            isin_sorted(hashes[skewed_indices], level_prefixes)
        ]
        for symbols in paths[skewed_indices, 2**level : 2 ** (level + 1)].T:
            hashes[skewed_indices] = mix_bits(hashes[skewed_indices] + symbols)
    return hashes, skewed_indices


def _n_prefix_lengths(window: int) -> int:
    return math.ceil(math.log2(window + 8)) + 1


def _find_skewed_prefixes(
    strings_df: DataFrame, window: int, max_leaves: int, n_suffixes: int
) -> list[np.ndarray]:
    """Return, for each prefix length, the sorted hashes of prefixes shared by more than ``max_leaves`` suffixes.

    Counts are approximate, so detection is only guaranteed for prefixes with over ``1.5 * max_leaves`` suffixes.
    """
    skewed_prefixes: list[np.ndarray] = []
    while len(skewed_prefixes) < _n_prefix_lengths(window) and n_suffixes > max_leaves:
        counts_df = _count_prefixes(
            strings_df, window, skewed_prefixes, min_share=max_leaves / 2 / n_suffixes
        )
        level_prefixes = (
            counts_df.where(F.col("n") > max_leaves).toArrow()["prefix"].to_numpy()
        )
        if not len(level_prefixes):
            break
        skewed_prefixes = [*skewed_prefixes, np.sort(level_prefixes.view(np.uint64))]
    return skewed_prefixes


def _count_prefixes(
    strings_df: DataFrame,
    window: int,
    skewed_prefixes: list[np.ndarray],
    min_share: float,
) -> DataFrame:
    """Return ``(prefix, n)`` for the next prefix length. Batches drop small counts, so ``n`` may be slightly low."""
    prefixes_broadcast = strings_df.sparkSession.sparkContext.broadcast(skewed_prefixes)

    def count_batch_prefixes(batch: pa.RecordBatch) -> Columns:
        hashes, skewed_indices = _hash_partition_prefixes(
            _build_suffixes(batch, window)["path"], prefixes_broadcast.value
        )
        prefixes, counts = np.unique(hashes[skewed_indices], return_counts=True)
        is_frequent = counts > min_share * len(hashes)
        return {"prefix": prefixes[is_frequent], "n": counts[is_frequent]}

    counts_df = map_blocks(
        strings_df, count_batch_prefixes, "prefix bigint, n bigint", _STRING_BLOCK_BYTES
    )
    return counts_df.groupBy("prefix").agg(F.sum("n").alias("n"))


def _find_repeated_suffixes(
    strings_df: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return ``(string, starts)`` for the suffixes whose first ``window`` words occur more than once."""
    spark = strings_df.sparkSession
    n_suffixes = strings_df.agg(F.sum(F.size("words") - window + 1)).first()[0] or 0
    n_groups = compute_num_groups(spark, n_suffixes, group_suffixes)
    max_leaves = max(
        math.ceil(n_suffixes / min(n_groups, _MAX_SPLIT_PREFIXES)),
        group_suffixes // 16,
        1,
    )
    prefixes_broadcast = spark.sparkContext.broadcast(
        _find_skewed_prefixes(strings_df, window, max_leaves, n_suffixes)
    )

    def get_hot_key_indices(skewed_indices: np.ndarray) -> np.ndarray:
        # A path that is still skewed at full length is a known duplicate, so its suffixes need not be co-located.
        return (
            skewed_indices
            if len(prefixes_broadcast.value) == _n_prefix_lengths(window)
            else skewed_indices[:0]
        )

    def partition_suffixes(batch: pa.RecordBatch) -> Columns:
        suffixes = _build_suffixes(batch, window)
        hashes, skewed_indices = _hash_partition_prefixes(
            suffixes["path"], prefixes_broadcast.value
        )
        hot_indices = get_hot_key_indices(skewed_indices)
        hashes[hot_indices] = mix_bits(suffixes["string"][hot_indices]) + (
            hot_indices // window
        ).astype(np.uint64)
        return pack_records(suffixes, hashes % n_groups)

    def find_group_duplicates(suffixes: np.ndarray) -> Columns:
        suffix_array, lcp = _build_suffix_and_lcp_arrays(suffixes["path"])
        matches_next = lcp == suffixes["path"].shape[1]
        is_duplicate = suffixes["is_double"].copy()
        is_duplicate[suffix_array[:-1][matches_next]] = is_duplicate[
            suffix_array[1:][matches_next]
        ] = True
        is_duplicate[
            get_hot_key_indices(
                _hash_partition_prefixes(suffixes["path"], prefixes_broadcast.value)[1]
            )
        ] = True
        leaf_indices = np.flatnonzero(is_duplicate)
        leaf_indices = leaf_indices[np.argsort(suffixes["string"][leaf_indices])]
        run_starts, run_lengths = runs(string_ids := suffixes["string"][leaf_indices])
        return {
            "string": string_ids[run_starts],
            "starts": RaggedArray.of_sizes(
                suffixes["start"][leaf_indices], run_lengths
            ).to_arrow(),
        }

    groups_df = map_blocks(
        strings_df, partition_suffixes, PACKED_SCHEMA, _STRING_BLOCK_BYTES
    )
    return map_groups(
        groups_df,
        _suffix_dtype(window),
        find_group_duplicates,
        "string bigint, starts array<int>",
    )


def _build_suffix_and_lcp_arrays(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each pair of adjacent suffixes.

    An internal node of depth ``d`` corresponds to a maximal run of suffixes with LCP of at least ``d``.
    """
    paths = np.ascontiguousarray(paths)
    suffix_array = np.argsort(paths.view(f"S{paths.shape[1]}").ravel())
    sorted_paths = paths[suffix_array]
    mismatches = sorted_paths[1:] != sorted_paths[:-1]
    return suffix_array, np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), paths.shape[1]
    )


def _locate_duplicate_spans(
    leaves_df: DataFrame, strings_df: DataFrame, spans_df: DataFrame, window: int
) -> DataFrame:
    """Map each string's duplicate windows to document offsets and merge them, returning ``(key, repeats)``."""
    by_string_df = leaves_df.groupBy("string").agg(
        F.flatten(F.collect_list("starts")).alias("starts")
    )
    by_digest_df = by_string_df.join(strings_df.select("string", "digest"), "string")
    occurrences_df = join_summary(spans_df.drop("words"), by_digest_df, "digest")
    starts = F.sort_array(
        F.flatten(
            F.collect_set(F.transform("starts", lambda start: start + F.col("first")))
        )
    )
    return occurrences_df.groupBy("key").agg(
        _merge_overlapping_windows(starts, window).alias("repeats")
    )


def _merge_overlapping_windows(sorted_starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into maximal spans."""

    def build_span(first_start: Column, last_start: Column) -> Column:
        return F.struct(
            first_start.alias("first_word"),
            (last_start - first_start + window).alias("n_words"),
        )

    def merge_windows(starts: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            return F.filter(
                starts,
                lambda start, i: ~(
                    F.abs(F.get(starts, i + direction) - start) <= window
                ).eqNullSafe(True),
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    return evaluate_once(sorted_starts, merge_windows)


def _remove_spans(texts_df: DataFrame) -> DataFrame:
    tokenized_df = texts_df.select(
        "doc_id",
        F.array_remove(
            F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]"), ""
        ).alias("words"),
        F.coalesce("repeats", F.array()).alias("repeats"),
    )
    gap_starts = F.array_prepend(
        F.transform("repeats", lambda span: span.first_word + span.n_words), 0
    )
    gap_ends = F.array_append(F.col("repeats.first_word"), F.size("words"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice("words", start + 1, end - start),
    )
    return tokenized_df.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.aggregate(
            "repeats.n_words", F.lit(0).cast("bigint"), lambda total, n: total + n
        ).alias("n_removed"),
        "repeats",
        F.array_join(F.flatten(gaps), " ").alias("text"),
    )
