"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

Each line's words are sorted by ascending frequency. Candidate pairs must share a word in their
prefixes (prefix filter), have similar sizes (length filter), and have enough words left after the first
shared one (positional filter). Pairs that also pass a parity bitmap filter are verified on their word sets.

A single earlier match is enough to remove a line, so each line is first checked against its best candidate.
This resolves large near-duplicate clusters in linear time. Only unresolved lines check all their candidates.
"""

import string
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    KEY_FIELDS,
    KEY_TYPE,
    join_results,
    select_keyed_texts,
    extract_keys,
    allocate_records,
    evaluate_once,
    with_results,
)
from revscope.llm.jaccard import (
    Numeric,
    JaccardThreshold,
    bitmap_distance,
    parity_bitmaps,
    verify_pairs,
)
from revscope.llm.ragged import RaggedArray, flag_run_starts, runs
from revscope.llm.words import tokenize_lowercase, mix_bits
from revscope.operators.joins import tiled_join
from revscope.workspace import IntermediateTables

# Counting words in 2**24 hash slots caps the broadcast table at 16 MB. Results are exact for any word ordering.
_SLOT_BITS, _PAGE_BITS = 24, 16
_BITMAP_LONGS = 2

# Tokens that produce more candidates than this for a single line are deferred to the tiled join.
_MAX_LOCAL_CANDIDATES = 256
_N_PROBES = 4

_LINE_TYPE = f"struct<key: {KEY_TYPE}, number: int>"

# One record per word in a line's prefix. The high byte of a token is the word's frequency bucket.
_ENTRY_DTYPE = np.dtype(
    [
        *KEY_FIELDS,
        ("number", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("token", "<u8"),
        ("fingerprint", "<u8"),
        ("bitmap", "<u8", _BITMAP_LONGS),
    ]
)


def remove_similar_lines(
    docs: DataFrame, similarity: float = 0.8, group_entries: int = 200_000
) -> DataFrame:
    """Return ``(doc_id, n_lines, n_removed, removed_lines, text)`` for each ``(doc_id, text)`` row.

    Lines are split on line feeds and numbered from 0. Each line is treated as a set of words, split
    on ASCII whitespace with A-Z lowercased. A line is removed if its Jaccard similarity to any earlier
    line in the input is at least ``similarity``. Lines are ordered by ``doc_id``, then line number.

    Lines without words are kept. Null text stays null and has zero lines. Null ids sort last, and
    different texts with the same id are ordered by text hash. Duplicate rows count as one document and
    get the same result. Texts are never truncated, empty input produces empty output, and other columns
    are ignored. ``group_entries`` controls per-task memory use and does not affect results.
    """
    joined = join_results(
        select_keyed_texts(docs),
        _find_duplicate_lines(docs, JaccardThreshold(similarity), group_entries),
        "left",
    )
    text = F.col("text")
    removed = F.coalesce("removed", F.array())
    n_line_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return joined.select(
        "doc_id",
        F.coalesce(n_line_feeds + 1, F.lit(0)).cast("bigint").alias("n_lines"),
        F.size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed_lines"),
        _remove_lines(text, F.col("removed")).alias("text"),
    )


def drop_similar_lines(
    docs: DataFrame, similarity: float = 0.8, group_entries: int = 200_000
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, preserving all columns. Drop documents that lose all their words."""
    joined = with_results(
        docs,
        _find_duplicate_lines(docs, JaccardThreshold(similarity), group_entries),
        "left",
    )
    row = F.col("row").withField(
        "text", _remove_lines(F.col("row.text"), F.col("removed"))
    )
    # The explode blocks predicate pushdown, so the filter does not rebuild the text a second time.
    deduplicated = joined.select("removed", F.explode(F.array(row)).alias("row"))
    return deduplicated.where(
        F.col("removed").isNull() | F.col("row.text").rlike(r"[^\x20\x09-\x0D]")
    ).select("row.*")


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    return F.when(removed.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )


def _find_duplicate_lines(
    docs: DataFrame, threshold: JaccardThreshold, group_entries: int
) -> DataFrame:
    """Return ``(key, removed)`` with the sorted numbers of each document's lines that match an earlier line."""
    texts = select_keyed_texts(docs).drop("doc_id")
    with IntermediateTables(docs.sparkSession, "line-dedup") as tables:
        candidates = tables.store(
            _build_candidate_entries(
                texts, _count_repeated_words(texts), threshold, group_entries
            )
        )
        entries = candidates.where("NOT is_copy")
        best_candidates = tables.store(
            entries.groupBy("line").agg(
                F.min_by("guess", "guess_distance").alias("guess")
            )
        )
        word_sets = tables.store(
            _build_word_sets(texts, _group_lines_by_document(best_candidates))
        )

        resolved = tables.store(
            verify_pairs(best_candidates.toDF("source", "target"), word_sets, threshold)
            .select("source")
            .toDF("line")
        )
        entries = entries.select("token", "line", "size", "position", "bitmap")
        unresolved = tables.store(entries.join(resolved, "line", "left_anti"))
        matched = verify_pairs(
            _find_earlier_candidates(unresolved, entries, threshold),
            word_sets,
            threshold,
        ).select("source")

        duplicates = (
            candidates.where("is_copy").select("line").union(resolved).union(matched)
        )
        return tables.keep(_group_lines_by_document(duplicates).toDF("key", "removed"))


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    return (
        lines.select("line.*")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )


def _count_repeated_words(texts: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> Columns:
        slots = (tokenize_lowercase(batch["text"]).values >> (64 - _SLOT_BITS)).astype(
            np.int32
        )
        return dict(zip(("slot", "n"), np.unique(slots, return_counts=True)))

    counts = map_blocks(texts.select("text"), count_words, "slot int, n bigint")
    return counts.groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")


def _frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale buckets: 0 for a single occurrence, plus 5 per doubling, capped at 255."""
    return np.minimum(np.ceil(5 * np.log2(counts)), 255).astype(np.uint8)


class _FrequencyTable:
    """Maps hash slots to frequency buckets. Built on executors as compressed pages and only decompressed there."""

    def __init__(self, counts: DataFrame):
        by_page = counts.withColumn("page", F.shiftright("slot", _PAGE_BITS)).groupBy(
            "page"
        )
        self._pages = by_page.applyInArrow(
            _build_compressed_page, "page int, n_words bigint, classes binary"
        ).collect()
        self.n_words = sum(page.n_words for page in self._pages)

    @cached_property
    def by_slot(self) -> np.ndarray:
        """The decompressed frequency buckets, indexed by slot."""
        buckets = np.zeros((2 ** (_SLOT_BITS - _PAGE_BITS), 2**_PAGE_BITS), np.uint8)
        for page_idx, _, compressed in self._pages:
            buckets[page_idx] = np.frombuffer(zlib.decompress(compressed), np.uint8)
        return buckets.ravel()


def _build_compressed_page(counts: pa.Table) -> pa.Table:
    buckets = np.zeros(2**_PAGE_BITS, np.uint8)
    slot_counts = counts["n"].to_numpy()
    buckets[counts["slot"].to_numpy() % len(buckets)] = _frequency_bucket(slot_counts)
    return pa.table(
        {
            "page": counts["page"][:1],
            "n_words": [slot_counts.sum()],
            "classes": [zlib.compress(buckets, 1)],
        }
    )


def _build_candidate_entries(
    texts: DataFrame, counts: DataFrame, threshold: JaccardThreshold, group_entries: int
) -> DataFrame:
    """Return prefix entries that may have a match, plus ``is_copy`` rows for lines that repeat an earlier word set."""
    spark = texts.sparkSession
    frequencies = _FrequencyTable(counts)
    broadcast_frequencies = spark.sparkContext.broadcast(frequencies)

    n_words = frequencies.n_words
    n_groups = compute_num_groups(
        spark, n_words - threshold.smallest_partner(n_words), group_entries
    )
    # Hot tokens that could overflow a group are salted across all groups and bypass the local candidate filter.
    skew_cutoff = int(_frequency_bucket(np.array(group_entries)))

    def partition_entries(batch: pa.RecordBatch) -> Columns:
        entries = _build_prefix_entries(
            batch, broadcast_frequencies.value.by_slot, threshold
        )
        is_skewed = entries["token"] >> 56 > skew_cutoff
        salts = (
            mix_bits(entries["id"]) + np.arange(len(entries), dtype=np.uint64)
        ) * is_skewed
        return pack_records(entries, mix_bits(entries["token"] + salts) % n_groups)

    def filter_entries(entries: np.ndarray) -> Columns:
        entries, duplicates = _split_exact_duplicates(entries)
        entries = entries.compress(
            _flag_candidate_entries(entries, threshold)
            | (entries["token"] >> 56 > skew_cutoff)
        )
        entries = entries.take(
            np.lexsort([entries[name] for name in ("number", "variant", "id", "token")])
        )
        best_indices, distances = _find_best_candidates(entries, threshold)
        rows = np.concatenate([entries, duplicates])
        padding = (0, len(duplicates))
        best_indices = np.pad(best_indices, padding, constant_values=-1)
        line_ids = _extract_line_ids(rows)
        return {
            "token": rows["token"],
            "line": line_ids,
            "size": rows["size"].astype(np.int64),
            "position": rows["position"].astype(np.int64),
            "bitmap": rows["bitmap"],
            "guess": line_ids.take(pa.array(best_indices, mask=best_indices < 0)),
            "guess_distance": np.pad(distances, padding),
            "is_copy": np.arange(len(rows)) >= len(entries),
        }

    schema = f"""token bigint, line {_LINE_TYPE}, size bigint, position bigint, bitmap array<bigint>,
        guess {_LINE_TYPE}, guess_distance bigint, is_copy boolean"""
    return map_groups(
        map_blocks(texts, partition_entries, PACKED_SCHEMA),
        _ENTRY_DTYPE,
        filter_entries,
        schema,
    )


def _extract_line_ids(entries: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [extract_keys(entries), np.ascontiguousarray(entries["number"])],
        ["key", "number"],
    )


def _build_prefix_entries(
    batch: pa.RecordBatch, frequencies: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Build an entry for each word in each line's prefix, skipping words that occur only once in the corpus."""
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    words = tokenize_lowercase(lines.flatten())
    buckets = frequencies[(words.values >> (64 - _SLOT_BITS)).view(np.int64)]
    token_sets = RaggedArray(
        buckets.astype(np.uint64) << 56 | words.values >> 8, words.offsets
    ).sorted_sets()
    prefix_sizes = np.minimum(
        token_sets.sizes - threshold.smallest_partner(token_sets.sizes) + 1,
        token_sets.sizes,
    )
    prefixes = RaggedArray.ranges(token_sets.offsets[:-1], prefix_sizes)
    prefixes = prefixes.where(token_sets.values[prefixes.values] >> 56 > 0)

    line_indices = prefixes.owners()
    row_indices = lines.value_parent_indices().to_numpy()[line_indices]
    entries = allocate_records(_ENTRY_DTYPE, batch["key"], row_indices)
    entries["number"] = line_indices - lines.offsets.to_numpy()[row_indices]
    entries["size"] = token_sets.sizes[line_indices]
    entries["position"] = prefixes.values - token_sets.offsets[line_indices]
    entries["token"] = token_sets.values[prefixes.values]
    entries["fingerprint"] = token_sets.reduce(np.add, mix_bits(token_sets.values))[
        line_indices
    ]
    entries["bitmap"] = parity_bitmaps(token_sets, _BITMAP_LONGS)[line_indices]
    return entries


def _split_exact_duplicates(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest entry per token and word set, and the position-0 entry of each later duplicate line.

    A repeated word set has no words that occur only once, so its position-0 entry always exists.
    """
    order = np.argsort(entries["token"] ^ entries["fingerprint"])
    _, run_lengths = runs(entries["token"][order], entries["fingerprint"][order])
    is_unique = np.repeat(run_lengths == 1, run_lengths)
    repeated = entries.take(order[~is_unique])
    repeated = repeated.take(
        np.lexsort(
            [
                repeated[name]
                for name in ("number", "variant", "id", "fingerprint", "token")
            ]
        )
    )
    is_first = flag_run_starts(repeated["token"], repeated["fingerprint"])
    is_duplicate = (
        ~is_first
        & flag_run_starts(repeated["id"], repeated["variant"], repeated["number"])
        & (repeated["position"] == 0)
    )
    return np.concatenate(
        [entries.take(order[is_unique]), repeated.compress(is_first)]
    ), repeated.compress(is_duplicate)


def _passes_filters(
    a: Column | dict, b: Column | dict, distance: Numeric, threshold: JaccardThreshold
) -> Numeric:
    """Check whether two lines can meet the threshold, assuming this is their first shared token.

    The positional filter, applied to both lines, implies the length filter.
    """
    sizes = a["size"], b["size"]
    return (
        threshold.is_reached(a["size"] - a["position"], *sizes)
        & threshold.is_reached(b["size"] - b["position"], *sizes)
        & threshold.tolerates(distance, *sizes)
    )


class _PairFilter:
    """Applies the positional and bitmap filters to pairs of entries in a group, identified by index."""

    def __init__(self, entries: np.ndarray, threshold: JaccardThreshold):
        self.sizes = entries["size"].astype(np.int64)
        self.positions = entries["position"].astype(np.int64)
        self._lanes = entries["bitmap"].T.copy()
        self._threshold = threshold

    def compare(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that pass the filters, and the bitmap distance of every pair."""
        distances = sum(
            np.bitwise_count(lane[a] ^ lane[b]).astype(np.int64) for lane in self._lanes
        )
        sides = [
            {"size": self.sizes[indices], "position": self.positions[indices]}
            for indices in (a, b)
        ]
        return _passes_filters(*sides, distances, self._threshold), distances


def _flag_candidate_entries(
    entries: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Flag entries that pass the filters with another entry, and all entries of tokens with too many candidates.

    Each entry probes an index sorted by token and size for lines of equal or smaller size that
    satisfy the length and positional filters.
    """
    pair_filter = _PairFilter(entries, threshold)
    sizes = pair_filter.sizes
    n_remaining = pair_filter.sizes - pair_filter.positions
    token_ids = np.unique(entries["token"], return_inverse=True)[1]
    probes = np.argsort(keys := token_ids << 32 | sizes)
    index = probes[threshold.is_reached(n_remaining, sizes, sizes)[probes]]
    min_sizes = threshold.smallest_partner(sizes)
    max_sizes = np.minimum(threshold.largest_partner(sizes, n_remaining), sizes)
    cursors = np.searchsorted(keys[index], (token_ids << 32 | min_sizes)[probes])
    ends = np.searchsorted(
        keys[index], (token_ids << 32 | max_sizes)[probes], side="right"
    )

    is_candidate = np.isin(
        token_ids, token_ids[probes[ends - cursors > _MAX_LOCAL_CANDIDATES]]
    )
    is_active = (cursors < ends) & ~is_candidate[probes]
    while is_active.any():
        probes = probes[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        candidates = index[cursors]
        passes = pair_filter.compare(probes, candidates)[0] & (probes != candidates)
        is_candidate[probes[passes]] = is_candidate[candidates[passes]] = True
        is_active = (cursors := cursors + 1) < ends
    return is_candidate


def _find_best_candidates(
    entries: np.ndarray, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index (-1 if none) and bitmap distance of each entry's closest earlier candidate.

    Entries must be sorted by token and line. Only the token's first few entries and the few
    immediately preceding each entry are probed.
    """
    pair_filter = _PairFilter(entries, threshold)
    indices = np.arange(len(entries))
    run_starts = np.repeat(*runs(entries["token"]))
    best_indices = np.full(len(indices), -1)
    min_distances = np.full(len(indices), 64 * _BITMAP_LONGS + 1)
    for offset in range(_N_PROBES):
        for candidates in (
            np.minimum(run_starts + offset, indices),
            np.maximum(indices - 1 - offset, run_starts),
        ):
            passes, distances = pair_filter.compare(indices, candidates)
            is_better = passes & (candidates < indices) & (distances < min_distances)
            best_indices[is_better], min_distances[is_better] = (
                candidates[is_better],
                distances[is_better],
            )
    return best_indices, min_distances


def _build_word_sets(texts: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Return ``(line, words)`` for the lines listed in ``numbers`` for each document ``key``."""

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda i: F.struct(i.alias("number"), lines[i].alias("text"))
        )

    lines = join_results(texts, line_numbers).select(
        "key", F.inline(evaluate_once(F.split("text", "\n"), select_lines))
    )
    normalized = F.translate(
        "text", string.ascii_uppercase + "\t\v\f\r", string.ascii_lowercase + "    "
    )
    words = F.array_distinct(F.array_remove(F.split(normalized, " "), ""))
    return lines.distinct().select(
        F.struct("key", "number").alias("line"), words.alias("words")
    )


def _find_earlier_candidates(
    probes: DataFrame, entries: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    distance = bitmap_distance(a["bitmap"], b["bitmap"], _BITMAP_LONGS)
    pairs = tiled_join(probes, entries, "token").where(
        _passes_filters(a, b, distance, threshold)
    )
    return (
        pairs.where(b["line"] < a["line"])
        .select(a["line"].alias("source"), b["line"].alias("target"))
        .distinct()
    )
