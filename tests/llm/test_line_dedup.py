"""Tests that the filtered similarity join removes the same lines as comparing each line with all earlier ones."""

import random
import tracemalloc

import pytest

from revscope.llm.line_dedup import drop_similar_lines, remove_similar_lines
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    are_similar,
    assert_kept,
    make_docs,
    replace_random_words,
    lowercase_words,
    edge_case_rows,
    random_text,
)


def brute_force_dedup(rows, percent):
    seen_word_sets, expected = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = [] if text is None else text.split("\n"), []
        for i, line in enumerate(lines):
            words = set(lowercase_words(line))
            if any(are_similar(words, other, percent) for other in seen_word_sets):
                removed.append(i)
            seen_word_sets.append(words)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            removed,
            deduped_text,
        )
    return [expected[row] for row in rows]


def assert_matches_reference(spark, rows, percent=80, **options):
    result = remove_similar_lines(make_docs(spark, rows), percent / 100, **options)
    assert_same_rows(collect_rows(result), brute_force_dedup(rows, percent))


@pytest.mark.parametrize(
    ("percent", "group_entries"),
    [(80, 200_000), (80, 100), (50, 200_000), (100, 200_000)],
)
def test_matches_brute_force(spark, percent, group_entries):
    rng = random.Random(percent)
    lines = [
        random_text(rng, rng.choice([1, 2, 5, 10, 20, 60]), rng.choice([12, 3000]))
        for _ in range(500)
    ]
    for _ in range(700):
        variant = replace_random_words(rng, rng.choice(lines), rng.randrange(2))
        lines.append(
            rng.choice(
                [
                    variant,
                    variant.upper() + "\r",
                    f"{variant} {random_text(rng, 2)}",
                    variant[3:],
                    "",
                ]
            )
        )
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::200])) for doc_id in range(200)]
    assert_matches_reference(
        spark, [*rows, *edge_case_rows(rng)], percent, group_entries=group_entries
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_match_when_top_candidate_is_false_positive(spark):
    rng = random.Random(7)
    base_line = " ".join(f"c{i}" for i in range(1500))
    # These lines are too long for the bitmap filter to distinguish near misses from the single true match.
    near_misses = [replace_random_words(rng, base_line, 105) for _ in range(24)]
    assert_matches_reference(
        spark,
        list(
            enumerate(
                [
                    *near_misses,
                    *(
                        replace_random_words(rng, line, 160)
                        for line in near_misses[5:15]
                    ),
                ]
            )
        ),
    )


def test_deduplicates_large_near_duplicate_cluster(spark):
    rng = random.Random(8)
    line = " ".join(f"c{i}" for i in range(20))
    assert_matches_reference(
        spark,
        [
            (doc_id, replace_random_words(rng, line, rng.randrange(4)))
            for doc_id in range(1500)
        ],
    )


def test_drops_documents_when_all_words_are_removed(spark):
    rows = [
        (1, "a b c d e\nx"),
        (2, "y\n\na b c d"),
        (3, "X\n \nE d c b a"),
        (4, None),
        (5, ""),
    ]
    assert_kept(
        drop_similar_lines(make_docs(spark, rows)),
        [rows[0], (2, "y\n"), (4, None), (5, "")],
    )


def test_frequency_table_is_not_loaded_into_python_driver(spark):
    rows = [(1, "a b c d e"), (2, "a b c d")]
    assert_matches_reference(spark, rows)
    tracemalloc.start()
    try:
        assert_matches_reference(spark, rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 2**20


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [])
