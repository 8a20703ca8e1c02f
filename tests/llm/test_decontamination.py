"""Test that spaced seeds find the same overlaps as brute-force alignment. All benchmark items are synthetic."""

import math
import random
import re
from itertools import combinations

import pytest

from revscope.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from revscope.llm.queries import benchmark_overlaps
from revscope.llm.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_kept,
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df


def plain(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(doc_words, item_words):
    min_matches = min(13, math.ceil(len(item_words) * 13 / 16))
    matches_by_offset = {}
    item_positions = {
        word: [
            item_pos
            for item_pos, item_word in enumerate(item_words)
            if item_word == word
        ]
        for word in item_words
    }
    for doc_pos, word in enumerate(doc_words):
        for item_pos in item_positions.get(word, ()):
            matches_by_offset.setdefault(doc_pos - item_pos, []).append(doc_pos)
    spans = [
        last - first
        for matches in matches_by_offset.values()
        for first, last in zip(matches, matches[min_matches - 1 :])
    ]
    return any(span < min_matches + 3 for span in spans)


def make_benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))


@pytest.mark.usefixtures("as_if_huge")
def test_matches_brute_force_alignment(spark):
    rng = random.Random(2)
    items = [
        (item_id, random_text(rng, rng.choice([6, 7, 12, 16, 16, 30])))
        for item_id in range(20)
    ]
    quotes = [
        replace_random_words(rng, rng.choice(items)[1], rng.randrange(7))
        for _ in range(300)
    ]
    rows = [
        (i, f"{random_text(rng, i % 9)} {quote.upper()}, {random_text(rng, i % 5)}")
        for i, quote in enumerate(quotes)
    ]
    rows += [*edge_case_rows(rng), (None, items[0][1]), *rows[:5]]
    items += [items[0], (50, None), (51, ""), (52, "La, " * 20)]
    expected = [
        sorted(
            {item_id for item_id, item in items if overlaps(plain(text), plain(item))}
        )
        for _, text in rows
    ]
    assert 50 < sum(map(bool, expected)) < 250

    docs = make_docs(spark, rows)
    benchmark = make_benchmark(spark, items)
    actual = collect_rows(find_contamination(docs, benchmark).drop("overlaps"))
    assert_same_rows(
        actual, [(doc_id, bool(ids), ids) for (doc_id, _), ids in zip(rows, expected)]
    )
    assert_kept(
        drop_contaminated(docs, benchmark),
        [row for row, ids in zip(rows, expected) if not ids],
    )


def test_reports_overlap_without_five_consecutive_matching_words(spark):
    item = [f"q{i}" for i in range(24)]
    quote = ["other" if i % 5 == 4 else word for i, word in enumerate(item)]
    docs = make_docs(spark, [(1, " ".join(["two", "words", *quote, "more"]))])
    (overlap,) = (
        find_contamination(docs, make_benchmark(spark, [(None, " ".join(item))]))
        .first()
        .overlaps
    )
    assert overlap.asDict() == {
        "item_id": None,
        "first_word": 2,
        "n_words": 24,
        "n_equal": 20,
    }


def test_short_items_allow_proportional_substitutions_at_any_position(spark):
    items = {
        n_words: [f"q{n_words}x{pos}" for pos in range(n_words)]
        for n_words in range(1, 17)
    }
    rows, expected = [], []
    for n_words, item in items.items():
        max_substitutions = sum(n_words >= length for length in (6, 11, 16))
        for n_substitutions in range(max_substitutions + 2):
            for substituted_positions in combinations(range(n_words), n_substitutions):
                quote = " ".join(
                    "other" if pos in substituted_positions else word
                    for pos, word in enumerate(item)
                )
                expected.append(
                    (
                        len(rows),
                        [n_words] if n_substitutions <= max_substitutions else [],
                    )
                )
                rows.append(
                    (
                        len(rows),
                        "before " * (len(rows) % 3)
                        + quote
                        + " after" * (len(rows) % 2),
                    )
                )
    benchmark = make_benchmark(
        spark, [(n_words, " ".join(item)) for n_words, item in items.items()]
    )
    result = find_contamination(make_docs(spark, rows), benchmark)
    assert_same_rows(collect_rows(result.select("doc_id", "item_ids")), expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111", "11110111"))


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, medium_dir
):
    items, texts = (
        {
            row[0]: f" {' '.join(plain(row.text))} "
            for row in read_table(spark, medium_dir, name).collect()
        }
        for name in ("benchmark", "documents")
    )
    actual = dict(
        benchmark_overlaps(spark, medium_dir).select("doc_id", "contaminated").collect()
    )
    assert any(actual.values())
    assert actual == {
        doc_id: any(item in text for item in items.values())
        for doc_id, text in texts.items()
    }


def test_empty_corpus_or_benchmark(spark):
    text = random_text(random.Random(3), 30)
    assert (
        find_contamination(
            make_docs(spark, []), make_benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
    assert collect_rows(
        find_contamination(make_docs(spark, [(1, text)]), make_benchmark(spark, []))
    ) == [(1, False, [], [])]
