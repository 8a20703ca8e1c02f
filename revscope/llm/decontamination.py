"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A mask such as ``11110111`` hashes the words at its ones and skips those at its zeros, so the seed
tolerates substitutions at the skipped positions. Training and benchmark seeds are joined, and each
hit gives a candidate alignment that is then verified word by word.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.blocks import Columns, map_blocks
from revscope.llm.documents import (
    KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    drop_by_keys,
)
from revscope.llm.ragged import RaggedArray
from revscope.llm.words import (
    mix_bits,
    tokenize_alphanumeric,
    sequence_hashes,
    window_starts,
)
from revscope.operators.joins import join_summary
from revscope.workspace import IntermediateTables

Positions = tuple[int, ...]

# The benchmark seed Bloom filter is capped at 2**28 bits (32 MB). Overfilling it only adds false positives to the join input.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_WIDTH = 28
_N_PROBES = 4


@dataclass(frozen=True)
class OverlapRule:
    """Define an overlap as ``min_equal`` aligned matching words with at most ``max_substituted`` substitutions.

    The masks are validated to produce a seed hit for every substitution pattern, so no overlap is missed.
    Shorter items require the same fraction of matching words, rounded up, and use lower-weight masks. By default,
    items of 6 to 10 words allow one substitution and items of 11 to 15 allow two. Items under 6 must match exactly.
    """

    min_equal: int = 13
    max_substituted: int = 3
    masks: tuple[str, ...] = (
        "1111111",
        "11110111",
        "1110100111",
        "111001010011",
        "111001001101",
    )

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is made of ones and zeros, and starts and ends with a one"
            )
        if (
            uncovered := _find_uncovered_substitutions(
                self.places, self.min_equal, self.max_substituted
            )
        ) is not None:
            raise ValueError(
                f"the masks miss {self.min_equal + len(uncovered)} words with substitutions at {uncovered}"
            )

    @property
    def places(self) -> list[Positions]:
        """The offsets of the ones in each mask."""
        return [
            tuple(offset for offset, bit in enumerate(mask) if bit == "1")
            for mask in self.masks
        ]

    @property
    def width(self) -> int:
        """The minimum item length, in words, at which the rule applies without scaling."""
        return self.min_equal + self.max_substituted

    def needed(self, n_words: int) -> int:
        """Return the number of matching words required for an overlap with an item of this length."""
        return math.ceil(self.min_equal * min(n_words, self.width) / self.width)

    def places_for(self, n_words: int) -> list[Positions]:
        """Return the masks for an item of this length, truncated to the highest weight that misses no overlap."""
        min_matches = self.needed(n_words)
        if min_matches == self.min_equal:
            return self.places
        truncated_mask_sets = (
            sorted({mask[:weight] for mask in self.places})
            for weight in range(min_matches, 0, -1)
        )
        best_masks = next(
            masks
            for masks in truncated_mask_sets
            if _find_uncovered_substitutions(masks, min_matches, n_words - min_matches)
            is None
        )
        return [mask for mask in best_masks if mask[-1] < n_words]


def _find_uncovered_substitutions(
    masks: list[Positions], n_equal: int, max_substituted: int
) -> Positions | None:
    """Return substitution positions among ``n_equal`` matching words that prevent every seed hit, or ``None``."""
    for n_substituted in range(max_substituted + 1):
        width = n_equal + n_substituted
        seeds = [
            {start + offset for offset in mask}
            for mask in masks
            for start in range(width - mask[-1])
        ]
        for substitutions in combinations(range(1, width - 1), n_substituted):
            if not any(seed.isdisjoint(substitutions) for seed in seeds):
                return substitutions
    return None


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, overlaps)`` for each ``(doc_id, text)`` row.

    ``benchmark`` has columns ``(item_id, text)``. Text is tokenized into lowercase alphanumeric words.
    ``overlaps`` holds the longest overlap with each item: its zero-based ``first_word`` in the document,
    its length ``n_words`` and the number of matching words.

    Null and empty texts never match, and an empty benchmark flags no documents. Null ids are reported
    as null, duplicate documents get the same result, and benchmark items are deduplicated. Texts are
    scanned in full, and extra columns are ignored.
    """
    results = join_results(
        select_keyed_texts(docs).drop("text"),
        _find_overlaps(docs, benchmark, rule),
        "left",
    )
    overlaps = F.coalesce("overlaps", F.array())
    return results.select(
        "doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.array_distinct(overlaps["item_id"]).alias("item_ids"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, preserving all columns."""
    return drop_by_keys(docs, _find_overlaps(docs, benchmark, rule))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    texts = select_keyed_texts(docs).drop("doc_id")
    with IntermediateTables(docs.sparkSession, "decontamination") as tables:
        items = tables.store(_prepare_benchmark_items(benchmark))
        masks = _get_active_masks(items, rule)
        benchmark_seeds = tables.store(_build_benchmark_seeds(items, masks, rule))
        hits = _build_training_seeds(
            texts, _build_bloom_filter(benchmark_seeds), list(masks)
        ).join(benchmark_seeds, "seed")
        alignments = hits.groupBy("key", "item").agg(
            F.collect_set(F.col("position") - F.col("item_position")).alias("shifts")
        )
        candidates = tables.store(
            join_summary(alignments, items, "item")
            .groupBy("key")
            .agg(
                F.collect_list(F.struct("item_id", "words", "shifts")).alias("suspects")
            )
        )
        overlaps = _verify_candidates(join_results(texts, candidates), rule)
        overlap = F.struct("item_id", "first_word", "n_words", "n_equal")
        return tables.keep(
            overlaps.groupBy("key").agg(
                F.sort_array(F.collect_set(overlap)).alias("overlaps")
            )
        )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    def tokenize_block(block: pa.RecordBatch) -> Columns:
        return {
            "item_id": block["item_id"],
            "words": tokenize_alphanumeric(block["text"]).to_arrow(),
        }

    distinct_items = benchmark.select(
        F.col("item_id").cast("bigint"), "text"
    ).distinct()
    items = map_blocks(
        distinct_items, tokenize_block, "item_id bigint, words array<bigint>"
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def _get_active_masks(
    items: DataFrame, rule: OverlapRule
) -> dict[Positions, list[int]]:
    """Map each mask to its item lengths. Each mask costs a hash per word, so short lengths with no items are skipped."""
    lengths_by_mask = {mask: [rule.width] for mask in rule.places}
    short_lengths = items.select(F.size("words").alias("n_words")).where(
        F.col("n_words").between(1, rule.width - 1)
    )
    for (n_words,) in short_lengths.distinct().collect():
        for mask in rule.places_for(n_words):
            lengths_by_mask.setdefault(mask, []).append(n_words)
    return lengths_by_mask


def _build_benchmark_seeds(
    items: DataFrame, masks: dict[Positions, list[int]], rule: OverlapRule
) -> DataFrame:
    def compute_seeds(block: pa.RecordBatch) -> Columns:
        words = RaggedArray.from_arrow(block["words"])
        lengths = np.minimum(words.sizes, rule.width)
        starts = []
        for mask, applicable_lengths in masks.items():
            windows = window_starts(words, mask[-1] + 1)
            starts.append(
                windows.values[np.isin(lengths, applicable_lengths)[windows.owners()]]
            )
        seeds = [
            _compute_seed_hashes(words.values.view(np.uint64), mask)[indices]
            for mask, indices in zip(masks, starts)
        ]
        rows, positions = words.locate(np.concatenate(starts))
        return {
            "seed": np.concatenate(seeds),
            "item": block["item"].take(rows),
            "item_position": positions,
        }

    return map_blocks(
        items, compute_seeds, "seed bigint, item bigint, item_position bigint"
    )


def _compute_seed_hashes(words: np.ndarray, mask: Positions) -> np.ndarray:
    """Hash the seed starting at each word, salted with its mask so that it only matches seeds of the same mask."""
    return sequence_hashes(words, mask) + np.uint64(sum(1 << offset for offset in mask))


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    index_width = min(
        math.ceil(math.log2(_FILTER_BITS_PER_SEED * (benchmark_seeds.count() + 1))),
        _MAX_FILTER_WIDTH,
    )

    def compute_probe_bits(block: pa.RecordBatch) -> Columns:
        hashes = [block["seed"].to_numpy().view(np.uint64)]
        while len(hashes) < _N_PROBES:
            hashes.append(mix_bits(hashes[-1]))
        bit_indices = np.concatenate(hashes) >> (64 - index_width)
        return {"cell": bit_indices >> 6, "bits": np.uint64(1) << (bit_indices & 63)}

    probe_bits = map_blocks(
        benchmark_seeds.select("seed"), compute_probe_bits, "cell bigint, bits bigint"
    )
    nonzero_cells = (
        probe_bits.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(2 ** (index_width - 6), np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    shift = 64 - (64 * len(bloom_filter) - 1).bit_length()

    def find_hits(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> shift).view(np.int64)
        return np.flatnonzero(
            (bloom_filter[bit_indices >> 6] >> (bit_indices & 63)) & 1 != 0
        )

    candidate_indices = find_hits(seeds)
    hashes = seeds[candidate_indices]
    for _ in range(_N_PROBES - 1):
        hits = find_hits(hashes := mix_bits(hashes))
        candidate_indices, hashes = candidate_indices[hits], hashes[hits]
    return candidate_indices


def _build_training_seeds(
    texts: DataFrame, bloom_filter: np.ndarray, masks: list[Positions]
) -> DataFrame:
    """Generate seeds at every word of every document, dropping those that the Bloom filter rules out."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def compute_seeds(block: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(block["text"])
        results = []
        for mask in masks:
            seeds = _compute_seed_hashes(words.values, mask)
            starts = _probe_bloom_filter(seeds, broadcast_filter.value)
            rows, positions = words.locate(starts)
            in_bounds = positions + mask[-1] < words.sizes[rows]
            results.append(
                (seeds[starts[in_bounds]], rows[in_bounds], positions[in_bounds])
            )
        seeds, rows, positions = map(np.concatenate, zip(*results))
        return {"seed": seeds, "key": block["key"].take(rows), "position": positions}

    return map_blocks(
        texts, compute_seeds, f"seed bigint, {KEY_SCHEMA}, position bigint"
    )


def _verify_candidates(candidate_docs: DataFrame, rule: OverlapRule) -> DataFrame:
    def verify_block(block: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(block["text"])
        candidates = block["suspects"].flatten()
        rows = block["suspects"].value_parent_indices().to_numpy()
        items, shifts = (
            RaggedArray.from_arrow(candidates.field(name))
            for name in ("words", "shifts")
        )
        overlaps = np.zeros((len(rows), 3), np.int64)
        for index, row in enumerate(rows):
            doc_words, item_words = words.row(row).view(np.int64), items.row(index)
            overlaps[index] = max(
                _find_longest_overlap(doc_words, item_words, shift, rule)
                for shift in shifts.row(index)
            )
        return {
            "key": block["key"].take(rows),
            "item_id": candidates.field("item_id"),
            **dict(zip(("n_equal", "n_words", "first_word"), overlaps.T)),
        }

    schema = f"{KEY_SCHEMA}, item_id bigint, n_equal bigint, n_words bigint, first_word bigint"
    return map_blocks(candidate_docs, verify_block, schema).where("n_equal > 0")


def _find_longest_overlap(
    doc_words: np.ndarray, item_words: np.ndarray, shift: int, rule: OverlapRule
) -> tuple[int, int, int]:
    """Return ``(n_equal, n_words, first_word)`` for the item aligned at word ``shift``, or zeros if there is no overlap."""
    start = max(shift, 0)
    end = min(shift + len(item_words), len(doc_words))
    match_positions = start + np.flatnonzero(
        doc_words[start:end] == item_words[start - shift : end - shift]
    )
    min_matches = rule.needed(len(item_words))
    window_ends = match_positions[min_matches - 1 :]
    valid_windows = np.flatnonzero(
        window_ends - match_positions[: len(window_ends)]
        < min_matches + rule.max_substituted
    )
    if not len(valid_windows):
        return 0, 0, 0
    chain = max(
        np.split(
            valid_windows, np.flatnonzero(np.diff(valid_windows) >= min_matches) + 1
        ),
        key=np.ptp,
    )
    return (
        np.ptp(chain) + min_matches,
        window_ends[chain[-1]] - match_positions[chain[0]] + 1,
        match_positions[chain[0]],
    )
