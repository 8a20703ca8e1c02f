"""Tests that the partitioned suffix tree removes the same words as brute-force n-gram counting."""

import random
from collections import Counter
from itertools import groupby

import pytest

from revscope.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
    words_of,
)


def brute_force_dedup(rows, window):
    texts = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, texts, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), [
            (span[0], len(span)) for span in spans
        ], deduped_text


def assert_matches_reference(spark, rows, window, **options):
    result = collect_rows(
        remove_duplicate_substrings(make_docs(spark, rows), window, **options)
    )
    actual = [(*row[:3], [tuple(span) for span in row[3]], row[4]) for row in result]
    assert_same_rows(actual, list(brute_force_dedup(rows, window)))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "group_suffixes", [200_000, 40], ids=["short_prefixes", "prefixes_of_every_length"]
)
def test_matches_brute_force(spark, group_suffixes):
    rng = random.Random(4)
    passages = [random_text(rng, length) for length in (34, 35, 36, 70, 200)]
    texts = [
        f"a{n} {passages[n % 5]} b{n} {replace_random_words(rng, passages[4], n % 7)}\n{random_text(rng, n)}"
        for n in range(100)
    ]
    repeated_phrase = random_text(rng, 10)
    texts += [
        f"{repeated_phrase} " * 4,
        f"{random_text(rng, 10)}\t" * 5,
        f"{passages[1]} {passages[1]}",
    ]
    assert_matches_reference(
        spark,
        [*enumerate(texts), *edge_case_rows(rng)],
        35,
        group_suffixes=group_suffixes,
    )


@pytest.mark.parametrize("window", [1, 12])
def test_handles_small_vocabulary(spark, window):
    rng = random.Random(5)
    rows = [(n, " ".join([*rng.choices("ab", k=n), f"own{n}"])) for n in range(70)]
    assert_matches_reference(spark, rows, window, group_suffixes=30)


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 35)
