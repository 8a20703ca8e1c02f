"""Tests that MinHash LSH with tensored banding finds the same clusters as an exact all-pairs comparison."""

import random

import numpy as np
import pytest

from revscope.llm import minhash_dedup
from revscope.llm.minhash_dedup import (
    BandingConfig,
    drop_near_duplicates,
    find_near_duplicates,
    compute_half_keys,
)
from revscope.llm.ragged import RaggedArray
from revscope.operators.joins import tiled_join
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    assert_kept,
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
)


def brute_force_dedup(rows, width):
    texts = [corpus.lowercase_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in texts
    ]
    component_ids = [
        corpus.smallest_id(rows, members)
        for members in corpus.reference_components(shingle_sets, corpus.are_similar)[0]
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id is not None)
        for row, shingles, min_id in zip(rows, shingle_sets, component_ids)
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force_on_clusters_near_threshold(spark, width):
    rng = random.Random(width)
    texts = [random_text(rng, 30 * width) for _ in range(12)]
    for _ in range(150):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(6)))
    texts += ["Two words", "two\tWORDS", "words two", "one", "ONE"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    assert_same_rows(
        collect_rows(find_near_duplicates(make_docs(spark, rows), width)),
        brute_force_dedup(rows, width),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e"), (3, "k l m n o"), (4, "k l m n")]
    assert [
        row[2] for row in collect_rows(find_near_duplicates(make_docs(spark, rows), 2))
    ] == [1, 1, 3, 4]


def test_keeps_one_row_per_cluster_regardless_of_size(spark):
    rng = random.Random(6)
    original, other, null_id_text = (random_text(rng, 200) for _ in range(3))
    duplicates = [
        (doc_id, replace_random_words(rng, original, doc_id % 2))
        for doc_id in range(10, 2000)
    ]
    expected = [
        (3, original),
        (4, other),
        (None, null_id_text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    assert_kept(
        drop_near_duplicates(
            make_docs(spark, [*duplicates, *expected, (4, other), (None, original)])
        ),
        expected,
    )


def test_near_misses_are_not_paired_with_every_member_of_large_cluster(
    spark, monkeypatch
):
    def make_variant(prefix, changed_positions):
        return " ".join(
            f"{prefix}_{i}" if i in changed_positions else f"w{i}" for i in range(200)
        )

    def spy_tiled_join(*args):
        pairs = tiled_join(*args)
        pair_counts.append(pairs.count())
        return pairs

    rng = random.Random(9)
    positions = range(1, 199, 2)
    pair_counts = []
    texts = [make_variant(f"copy{i}", rng.sample(positions, 1)) for i in range(300)]
    texts += [make_variant(f"miss{i}", rng.sample(positions, 13)) for i in range(100)]
    # The second text matches only the first, which is not a central member of the cluster.
    texts += [
        make_variant("chain", positions[:8]),
        make_variant("chain", positions[:16]),
    ]
    rows = list(enumerate(texts))
    monkeypatch.setattr(minhash_dedup, "tiled_join", spy_tiled_join)
    assert_same_rows(
        collect_rows(find_near_duplicates(make_docs(spark, rows), 2)),
        brute_force_dedup(rows, 2),
    )
    assert sum(pair_counts) < len(rows)


def test_half_keys_collide_independently_at_theoretical_rate():
    n_pairs, banding = 20_000, BandingConfig()
    elements = np.random.default_rng(3).integers(
        2**64, size=(n_pairs, 50), dtype=np.uint64
    )
    sets = [
        RaggedArray.of_sizes(part.ravel(), [40] * n_pairs)
        for part in (elements[:, :40], elements[:, 10:])
    ]
    a, b = (compute_half_keys(side, banding) for side in sets)
    assert (a == b).mean() == pytest.approx(0.6**4, rel=0.02)
    assert ((a == b).sum(axis=1) < 2).mean() == pytest.approx(
        banding.miss_probability(0.6), rel=0.06
    )
    assert banding.miss_probability(0.8) < 1e-4


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_docs(spark, [])).collect() == []
