"""Tests for the quality classifier on held-out labels and for site priors on synthetic sites."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revscope.llm.quality import (
    drop_low_quality,
    score_quality,
    extract_host_and_path,
    train_quality_model,
)
from revscope.llm.tables import SCHEMAS, read_table
from revscope.llm.text_classifier import TextClassifier
from revscope.llm.words import tokenize_alphanumeric
from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_kept,
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
    words_of,
)
from tests.made_up import make_df


def null_site_columns():
    return F.lit(None), F.lit(None)


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality_model(
        make_docs(spark, []), make_df(spark, SCHEMAS["labels"], [])
    )


@pytest.fixture(scope="module")
def by_keyword(untrained):
    """Return a model that scores ``good`` as high quality, ``bad`` as low quality, and nothing as toxic."""
    keyword_hashes = tokenize_alphanumeric(pa.array(["good bad"])).values
    weights = np.vstack(
        [untrained.weights, np.array([[4.0, 0], [-4.0, 0]])[np.argsort(keyword_hashes)]]
    )
    weights[0, 1] = -5
    return TextClassifier(
        untrained.targets, np.sort(keyword_hashes), weights, untrained.priors
    )


# The medium corpus has too few non-English toxic examples to learn toxic words in those languages.
@pytest.mark.parametrize(("data", "least"), [("medium_dir", 0.8), ("large_dir", 0.99)])
def test_held_out_accuracy(spark, request, data, least):
    docs, labels = (
        read_table(spark, request.getfixturevalue(data), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores = score_quality(
        docs,
        train_quality_model(docs, labels.where(~is_held_out)),
        F.col("source"),
        F.col("lang"),
    )
    ground_truth = labels.where(is_held_out).selectExpr(
        "doc_id", "quality = 1 AND toxic = 0 AS is_clean"
    )
    accuracy = (
        scores.join(ground_truth, "doc_id")
        .groupBy("is_clean")
        .agg(F.expr("avg(int(kept = is_clean))"))
    )
    clean_accuracy, unclean_accuracy = (
        dict(accuracy.collect())[is_clean] for is_clean in (True, False)
    )
    assert clean_accuracy >= 0.99 and unclean_accuracy >= least


@pytest.mark.parametrize("copies_are_toxic", [0, 1])
def test_held_out_recall_when_one_third_of_training_set_is_near_duplicates(
    spark, large_dir, copies_are_toxic
):
    labelled = read_table(spark, large_dir, "documents").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    held_out = labelled.where("doc_id % 3 = 0")
    train = labelled.where("doc_id % 3 != 0").select(
        "doc_id", "text", "quality", "toxic"
    )
    original = (
        train.where(f"toxic = {copies_are_toxic} AND length(text) > 4000")
        .orderBy("doc_id")
        .first()
    )
    # Add synthetic near-duplicates to the training set.
    rng = random.Random(3)
    duplicates = [
        (-1 - n, replace_random_words(rng, original.text, 3), *original[2:])
        for n in range(train.count() // 2)
    ]
    train = train.union(spark.createDataFrame(duplicates, train.schema))

    model = train_quality_model(train, train.drop("text"))
    scores = score_quality(held_out, model, F.col("source"), F.col("lang"))
    predictions = (
        scores.select("doc_id", "kept").join(held_out.drop("text"), "doc_id").collect()
    )
    assert np.mean([not row.kept for row in predictions if row.toxic]) >= 0.97
    assert (
        np.mean([row.kept for row in predictions if row.quality and not row.toxic])
        >= 0.99
    )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # The texts are synthetic. Only the last word distinguishes the classes.
    rng = random.Random(4)

    def make_examples(n_per_word):
        last_words = [*range(6000, 6300)] * n_per_word + [
            rng.randrange(1000, 5000) for _ in range(1500 * n_per_word)
        ]
        rows = [
            (n, f"{random_text(rng, 20)} w{word}", 1, int(word >= 6000))
            for n, word in enumerate(last_words)
        ]
        return make_df(
            spark, "doc_id bigint, text string, quality int, toxic int", rows
        )

    train = make_examples(5)
    held_out = make_examples(1)
    filtered = drop_low_quality(
        held_out, train_quality_model(train, train.drop("text")), *null_site_columns()
    )
    assert collect_rows(filtered.groupBy("toxic").count()) == [(0, 1500)]


def test_site_priors_resolve_ambiguous_pages_with_shrinkage_for_sparse_sites(
    spark, by_keyword
):
    sites = {
        "http://www.Fine.example/a/x": ["good"] * 180 + ["bad"] * 20,
        "http://fine.example/spam/x": ["good"] * 3 + ["bad"] * 37,
        "http://fine.example/new/x": [],
        "http://poor.example/a/x": ["good"] * 30 + ["bad"] * 170,
        "http://tiny.example/a/x": ["good"],
        "not an address": [],
    }
    pages = [
        (url, text) for url, texts in sites.items() for text in [*texts, "doubtful"]
    ]
    docs = make_df(
        spark,
        "doc_id bigint, url string, text string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    scores = {
        pages[row.doc_id]: row
        for row in score_quality(
            docs, by_keyword, *extract_host_and_path(F.col("url"))
        ).collect()
    }
    fine, spam, new, poor, tiny, unknown = (
        scores[url, "doubtful"].quality for url in sites
    )
    assert fine > 0.85 and spam < 0.2 and poor < 0.2
    assert 0.45 < unknown < 0.52 < tiny < fine and 0.7 < new < 0.8
    assert (
        not scores["http://www.Fine.example/a/x", "bad"].kept
        and scores["http://poor.example/a/x", "good"].kept
    )


def test_site_priors_shrink_to_common_rate_when_differences_are_noise(
    spark, by_keyword
):
    rng = random.Random(1)
    docs = make_docs(
        spark, [(doc_id, rng.choice(["good", "bad"])) for doc_id in range(4000)]
    )
    rates = score_quality(
        docs, by_keyword, F.col("doc_id") % 100, F.col("doc_id") % 7
    ).select("site_quality")
    assert np.std(rates.collect()) < 0.05


def test_handles_edge_case_rows_and_labels(spark, by_keyword):
    rows = edge_case_rows(random.Random(2))
    labels = [
        (None, 1, 1),
        (9001, 0, None),
        (9005, 1, 0),
        (9005, 0, 0),
        (9006, 1, 0),
        (9009, None, None),
        (5, 1, 1),
    ]
    docs = make_docs(spark, rows)
    model = train_quality_model(docs, make_df(spark, SCHEMAS["labels"], labels))
    scores = score_quality(docs, model, *null_site_columns()).collect()
    assert len(scores) == len(rows) and all(
        0 <= row.quality <= 1 and row.toxic < 0.5 for row in scores
    )

    good_rows = [(doc_id, f"{text} good") for doc_id, text in rows if words_of(text)]
    bad_rows = [(1, "bad"), *(row for row in rows if not words_of(row[1]))]
    assert_kept(
        drop_low_quality(
            make_docs(spark, good_rows + bad_rows), by_keyword, *null_site_columns()
        ),
        good_rows,
    )


def test_untrained_model_keeps_all_documents_with_words(spark, untrained):
    scores = score_quality(
        make_docs(spark, [(1, "a"), (2, "b c"), (3, "")]),
        untrained,
        *null_site_columns(),
    )
    assert collect_rows(scores.select("doc_id", "kept", "quality")) == [
        (1, True, 0.5),
        (2, True, 0.5),
        (3, False, 0.5),
    ]
    assert (
        score_quality(make_docs(spark, []), untrained, *null_site_columns()).collect()
        == []
    )
