"""Tests that content survival shuffles little more than the changes between revisions."""

import random

import pytest

from revscope.functions.records import LIST_FIELDS
from revscope.history.survival import content_survival
from revscope.sources.tables import read_revisions
from tests.compare import assert_same_rows
from tests.made_up import make_history, write_tables
from tests.traffic import bytes_shuffled


@pytest.mark.usefixtures("as_if_huge")
def test_unchanged_lists_have_low_shuffle_volume(spark, tmp_path):
    rng = random.Random(4)
    n_titles = 200
    n_versions = 20
    # Use random hex strings so that compression does not mask the shuffle volume.
    pages = [
        {
            "title": f"Page_{i}",
            **{field: [rng.randbytes(100).hex()] for field in LIST_FIELDS},
        }
        for i in range(n_titles)
    ]
    data_dir = write_tables(
        tmp_path,
        revisions=make_history(spark, *pages * n_versions).toArrow().to_pylist(),
    )
    rows = []
    shuffle_bytes = bytes_shuffled(
        spark,
        lambda: rows.extend(
            content_survival(read_revisions(spark, data_dir)).collect()
        ),
    )
    n_later_revisions = n_titles * (n_versions - 1)
    assert_same_rows(
        rows,
        [
            (
                "Ann",
                field,
                n_titles,
                n_titles,
                n_later_revisions,
                n_later_revisions,
                1.0,
            )
            for field in LIST_FIELDS
        ],
    )
    assert shuffle_bytes < 200 * len(LIST_FIELDS) * n_titles * n_versions / 2
