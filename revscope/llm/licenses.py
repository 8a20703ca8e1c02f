"""License detection using the Dice coefficient over word bigrams, in a single pass with no shuffle."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.blocks import Columns, map_blocks
from revscope.llm.license_templates import LicenseTemplate, default_templates
from revscope.llm.ragged import RaggedArray, isin_sorted, runs
from revscope.llm.words import tokenize_alphanumeric, sequence_hashes

# Size limit for the templates, which are sent to every task. The full SPDX list is a few megabytes.
MAX_TEMPLATE_CHARS = 2**25

# Consecutive unknown bigrams allowed in a span: none for a short notice, enough for a name in a longer text.
_ALLOWED_GAPS = (0, 8)
_FILTER_BITS, _SLACK = 18, 1e-9


class _Match(NamedTuple):
    license: str
    dice: float
    first_word: int
    n_words: int


_MATCH_TYPE = pa.struct(
    zip(_Match._fields, (pa.string(), pa.float64(), pa.int32(), pa.int32()))
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.85,
) -> DataFrame:
    """Return ``(doc_id, license, dice, licenses, matches)`` for each ``(doc_id, text)`` row.

    Texts and templates are normalized to lowercase alphanumeric tokens, so formatting, quotes and
    comment markers are ignored. Three kinds of passage are compared with the templates: the full
    text, each line, and each span of bigrams found in the templates. A passage matches its best
    template if their Dice coefficient is at least ``min_dice``, with ties broken by ascending license
    name. When matches mostly overlap, the one sharing more bigrams with its template is kept.

    ``matches`` lists ``(license, dice, first_word, n_words)`` by descending shared bigram count.
    ``license`` and ``dice`` come from the first match and are null if there is none, as with null or
    empty text. Each row is scanned independently and in full, regardless of its id. Empty input
    produces empty output, and other columns are ignored.
    """
    templates = default_templates() if templates is None else templates
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice lies above 0 and at most at 1, not at {min_dice}")
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    index = _TemplateIndex(templates, min_dice)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        matches_by_row: list[list[tuple[_Match, np.ndarray]]] = [
            [] for _ in range(batch.num_rows)
        ]
        for row, match, shared_positions in _matches(batch["text"], index):
            matches_by_row[row].append((match, shared_positions))
        return {
            "doc_id": batch["doc_id"],
            "matches": pa.array(
                map(_select_best_matches, matches_by_row), pa.list_(_MATCH_TYPE)
            ),
        }

    schema = "doc_id bigint, matches array<struct<license: string, dice: double, first_word: int, n_words: int>>"
    best_match = F.get("matches", 0)
    return map_blocks(
        docs.select(F.col("doc_id").cast("bigint"), "text"), scan_batch, schema
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _bigrams(words: RaggedArray) -> RaggedArray:
    """Hash the bigram starting at each word. The last bigram of a row crosses into the next row."""
    return RaggedArray(sequence_hashes(words.values, range(2)), words.offsets)


class _TemplateIndex:
    """Template bigram sets, sorted by size so that the length filter selects a contiguous slice."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        words = tokenize_alphanumeric(
            pa.array([template.text for template in templates])
        )
        bigram_sets = (
            _bigrams(words)
            .slices(words.offsets[:-1], np.maximum(words.sizes - 1, 0))
            .sorted_sets()
        )
        order = np.argsort(bigram_sets.sizes, kind="stable")
        self._min_dice = min_dice
        self._licenses = [templates[i].license for i in order]
        self._sets = bigram_sets.slices(
            bigram_sets.offsets[order], bigram_sets.sizes[order]
        )
        self._known = np.unique(bigram_sets.values)
        self._may_be_known = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_known[self._known >> (64 - _FILTER_BITS)] = True

    def knows(self, bigrams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bigrams that occur in any template."""
        mask = self._may_be_known[(bigrams >> (64 - _FILTER_BITS)).view(np.int64)]
        candidate_indices = np.flatnonzero(mask)
        mask[candidate_indices] = isin_sorted(bigrams[candidate_indices], self._known)
        return mask

    def best_templates(
        self, passages: RaggedArray
    ) -> Iterator[tuple[int, str, float, np.ndarray]]:
        """Yield ``(passage index, license, dice, template bigrams)`` for each passage that matches a template.

        The overlap cannot exceed the size of the smaller set or the passage's known bigram count. This
        gives lower and upper bounds on template size, which leave most passages with no candidates.
        """
        n_known = passages.where(self.knows(passages.values)).sizes
        starts = np.searchsorted(
            self._sets.sizes,
            passages.sizes * self._min_dice / (2 - self._min_dice) - _SLACK,
        )
        ends = np.searchsorted(
            self._sets.sizes, 2 * n_known / self._min_dice - passages.sizes + _SLACK
        )
        for passage_idx in np.flatnonzero((n_known > 0) & (starts < ends)):
            candidate_slice = slice(starts[passage_idx], ends[passage_idx])
            candidates = self._sets.slices(
                self._sets.offsets[candidate_slice], self._sets.sizes[candidate_slice]
            )
            n_shared = candidates.where(
                isin_sorted(candidates.values, passages.row(passage_idx))
            ).sizes
            dice = 2 * n_shared / (candidates.sizes + passages.sizes[passage_idx])
            if (best_dice := dice.max()) >= self._min_dice:
                name, best_idx = min(
                    (self._licenses[candidate_slice][i], i)
                    for i in np.flatnonzero(dice == best_dice)
                )
                yield passage_idx, name, best_dice, candidates.row(best_idx)


def _matches(
    texts: pa.Array, index: _TemplateIndex
) -> Iterator[tuple[int, _Match, np.ndarray]]:
    """Yield the row index, match and shared bigram positions for each passage that matches a template."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_bigrams = _bigrams(tokenize_alphanumeric(lines.flatten()))
    text_bigrams = RaggedArray(
        line_bigrams.values, line_bigrams.offsets[lines.offsets.to_numpy()]
    )
    passages = [
        (bigrams.offsets[:-1], np.maximum(bigrams.sizes - 1, 0))
        for bigrams in (text_bigrams, line_bigrams)
    ]
    for starts, sizes in [*passages, *_find_candidate_spans(text_bigrams, index)]:
        for passage_idx, name, dice, template in index.best_templates(
            text_bigrams.slices(starts, sizes).sorted_sets()
        ):
            row, first_word = text_bigrams.locate(starts[passage_idx])
            shared_offsets = np.flatnonzero(
                isin_sorted(
                    text_bigrams.row(row)[first_word : first_word + sizes[passage_idx]],
                    template,
                )
            )
            yield row, _Match(
                name, dice, first_word, sizes[passage_idx] + 1
            ), first_word + shared_offsets


def _find_candidate_spans(
    bigrams: RaggedArray, index: _TemplateIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each allowed gap, yield the starts and sizes of the maximal spans of known bigrams within each text."""
    is_known = index.knows(bigrams.values)
    is_known[bigrams.offsets[1:][bigrams.sizes > 0] - 1] = False
    positions = np.flatnonzero(is_known)
    rows, _ = bigrams.locate(positions)
    for gap in _ALLOWED_GAPS:
        run_starts, run_lengths = runs(
            rows, np.cumsum(np.diff(positions, prepend=0) > gap + 1)
        )
        yield positions[run_starts], positions[
            run_starts + run_lengths - 1
        ] - positions[run_starts] + 1


def _select_best_matches(found: list[tuple[_Match, np.ndarray]]) -> list[_Match]:
    selected: list[_Match] = []
    is_covered = np.zeros(
        max((positions[-1] + 1 for _, positions in found), default=0), bool
    )
    for match, positions in sorted(
        found, key=lambda pair: (-len(pair[1]), -pair[0].dice, pair[0])
    ):
        if is_covered[positions].mean() < 0.5:
            is_covered[positions] = True
            selected.append(match)
    return selected
