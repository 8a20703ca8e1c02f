"""Tests that tiled embedding deduplication matches the links and components of an all-pairs comparison."""

import math

import numpy as np
import pytest

from revscope.llm.embedding_dedup import find_duplicate_embeddings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import reference_components, smallest_id, with_conflicting_columns
from tests.made_up import make_df


def make_vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    ).repartition(3)


def normalize_vector(vector):
    if (
        vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    ):
        return np.array(vector) / math.hypot(*vector)
    return None


def brute_force_dedup(rows):
    def are_similar(a, b):
        return a is not None and b is not None and len(a) == len(b) and a @ b >= 0.95

    components, n_links = reference_components(
        [normalize_vector(vector) for _, vector in rows], are_similar
    )
    component_ids = [smallest_id(rows, members) for members in components]
    return [
        (row[0], n, min_id, row[0] == min_id is not None)
        for row, n, min_id in zip(rows, n_links, component_ids)
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "decay", [1.0, 0.6], ids=["no_dominant_direction", "dominant_directions"]
)
def test_matches_brute_force(spark, decay):
    rng = np.random.default_rng(1)
    centroids = (
        rng.normal(size=(60, 16))
        * decay ** np.arange(16)
        @ np.linalg.qr(rng.normal(size=(16, 16)))[0]
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[[0] * 130 + [*range(60)] * 4] + rng.normal(
        scale=0.055, size=(370, 16)
    )
    chain = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(12)]
    invalid = [None, [], [0.0] * 16, [1.0, None], [1.0, math.nan], [1.0, -math.inf]] * 2
    vectors = [
        *points.tolist(),
        *points[:20].tolist(),
        *chain,
        *invalid,
        [1e200, 0.0],
        [1e-200, 0.0],
        [3.0],
        [-3.0],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], (None, vectors[200]), (None, None)]
    assert_same_rows(
        collect_rows(
            find_duplicate_embeddings(make_vectors(spark, rows), tile_rows=40)
        ),
        brute_force_dedup(rows),
    )


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    points = 1 + np.random.default_rng(2).normal(scale=1e-4, size=(3000, 8))
    result = find_duplicate_embeddings(
        make_vectors(spark, list(enumerate(points.tolist()))), tile_rows=700
    )
    assert collect_rows(result.groupBy("n_links", "component_id").count()) == [
        (2999, 0, 3000)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no_rows", "no_usable_rows"])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_rows(
        find_duplicate_embeddings(make_vectors(spark, rows))
    ) == brute_force_dedup(rows)
