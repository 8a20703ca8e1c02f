"""Tests that evaluate models on held-out data and check their deterministic columns against reference SQL."""

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revscope.catalog import collect_queries
from revscope.graph.queries import category_communities
from revscope.learning import forecast, predictions, queries, segments, suggestions
from revscope.sources.tables import read_revisions, read_table
from tests.compare import assert_same_rows, collect_rows, select
from tests.made_up import make_df, make_history, write_tables

OPEN_ENDED = {**collect_queries(queries), "category_communities": category_communities}


def area_under_roc(labels, scores):
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    assert 0 <= min(scores) and max(scores) <= 1
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def sets_by_owner(pairs):
    items_by_owner = defaultdict(set)
    for owner, item in pairs:
        items_by_owner[owner].add(item)
    return items_by_owner


@pytest.mark.parametrize(
    ("query", "k", "pairs"),
    [
        (
            queries.recommend_articles,
            10,
            "SELECT editor, title FROM timed WHERE NOT is_anonymous AND year {} 2013",
        ),
        (
            queries.suggest_article_categories,
            3,
            "SELECT title, category FROM timed_categories WHERE year {} 2013",
        ),
    ],
    ids=["articles", "categories"],
)
@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, request, data, query, k, pairs
):
    data_dir = request.getfixturevalue(data)
    train, held_out = (
        sets_by_owner(select(data_dir, pairs.format(op))) for op in ("<", ">=")
    )
    popularity = Counter(item for items in train.values() for item in items)
    by_popularity = sorted(popularity, key=lambda item: (-popularity[item], item))
    recommendations = defaultdict(list)
    for owner, *recommendation in sorted(collect_rows(query(spark, data_dir))):
        recommendations[owner].append(recommendation)
    assert recommendations.keys() <= train.keys()

    hits = baseline_hits = 0
    for owner, seen in train.items():
        ranks, items, scores = (
            zip(*recommendations[owner]) if recommendations[owner] else ((), (), ())
        )
        assert ranks == tuple(range(1, 1 + min(k, len(popularity) - len(seen))))
        assert len(set(items) & (popularity.keys() - seen)) == len(items)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(held_out[owner].intersection(items))
        baseline_hits += len(
            held_out[owner].intersection(
                islice((i for i in by_popularity if i not in seen), k)
            )
        )
    if data == "medium_dir":
        assert hits > 1.5 * baseline_hits


@pytest.mark.usefixtures("as_if_huge")
def test_top_k_with_candidate_pruning_matches_brute_force(spark):
    rng = random.Random(6)
    candidates = [
        (group, item, rng.random())
        for group in range(5)
        for item in rng.sample(range(60), 40)
    ]
    seen = {
        (owner, item)
        for owner in range(10)
        for item in rng.sample(range(60), 6 * owner)
    }
    preferences = [
        (
            owner,
            group,
            rng.random(),
            sum((owner, item) in seen for g, item, _ in candidates if g == group),
        )
        for owner in range(10)
        for group in rng.sample(range(5), 2)
    ]
    scores = defaultdict(Counter)
    for owner, group, weight, _ in preferences:
        for g, item, value in candidates:
            if g == group and (owner, item) not in seen:
                scores[owner][item] = max(scores[owner][item], weight * value)
    actual = suggestions.recommend_top_k_unseen(
        make_df(spark, "owner int, shelf int, weight double, n_seen int", preferences),
        make_df(spark, "shelf int, item int, value double", candidates),
        make_df(spark, "owner int, item int", list(seen)),
        k=4,
    )
    expected = [
        (owner, rank, *top)
        for owner in scores
        for rank, top in enumerate(scores[owner].most_common(4), start=1)
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_bot_classifier_meets_auc_threshold(spark, large_dir):
    reference_sql = """
        SELECT editor, count(*),
               CASE WHEN is_bot IS NULL THEN 'unlabelled' WHEN reviewed_on < '2015-01-01' THEN 'train' ELSE 'test' END
        FROM timed LEFT JOIN editor_labels USING (editor) WHERE NOT is_anonymous GROUP BY ALL
    """
    actual = collect_rows(queries.classify_bot_editors(spark, large_dir))
    assert_same_rows([row[:3] for row in actual], select(large_dir, reference_sql))
    labels = dict(select(large_dir, "SELECT editor, is_bot FROM editor_labels"))
    held_out = [
        (labels[editor], score) for editor, _, split, score in actual if split == "test"
    ]
    assert area_under_roc(*zip(*held_out)) > 0.95


def test_bot_scores_ignore_editor_names_and_held_out_labels(spark, medium_dir):
    def get_sorted_scores(revisions, labels):
        return sorted(
            row.bot_score
            for row in predictions.predict_bot_scores(revisions, labels).collect()
        )

    revisions = read_revisions(spark, medium_dir).where("editor NOT LIKE 'ip:%'")
    labels = read_table(spark, medium_dir, "editor_labels")
    flipped_labels = labels.withColumn(
        "is_bot", F.col("is_bot") != (F.year("reviewed_on") >= 2015)
    )
    masked_dfs = [
        df.withColumn("editor", F.md5("editor")) for df in (revisions, flipped_labels)
    ]
    assert get_sorted_scores(*masked_dfs) == pytest.approx(
        get_sorted_scores(revisions, labels), abs=1e-6
    )


def test_revert_model_meets_auc_threshold(spark, medium_dir):
    reference_sql = """
        SELECT revision_id,
               lead(editor) OVER article <> editor AND lead(text_size) OVER article = lag(text_size) OVER article
               AND lag(text_size) OVER article <> text_size
        FROM timed WHERE text_size IS NOT NULL
        WINDOW article AS (PARTITION BY title ORDER BY edited_at, revision_id)
        QUALIFY year >= 2013 AND lag(true) OVER article AND lead(true) OVER article
    """
    actual = collect_rows(queries.predict_reverted_edits(spark, medium_dir))
    assert_same_rows([row[:2] for row in actual], select(medium_dir, reference_sql))
    assert area_under_roc(*zip(*(row[1:] for row in actual))) > 0.87


def test_revert_risk_does_not_depend_on_future_edits(spark, medium_dir):
    revisions = read_revisions(spark, medium_dir)
    is_early = F.col("edited_at") < "2013-07-01"
    overrides = {"text_size": 1, "editor": "X"}
    perturbed_revisions = revisions.withColumns(
        {
            name: F.when(is_early, F.col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )

    def get_early_risks(history):
        risks = predictions.predict_revert_risk(history).join(
            revisions.where(is_early), "revision_id", "left_semi"
        )
        return dict(risks.select("revision_id", "risk").collect())

    original = get_early_risks(revisions)
    perturbed = get_early_risks(perturbed_revisions)
    assert original == pytest.approx(
        {revision_id: perturbed[revision_id] for revision_id in original}, abs=1e-6
    )


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_newcomer_retention_model_meets_auc_threshold(spark, request, data):
    reference_sql = """
        SELECT editor, count(*) FILTER (edited_at < began + INTERVAL 7 DAY),
               bool_or(edited_at >= began + INTERVAL 7 DAY AND edited_at < began + INTERVAL 90 DAY)
        FROM (SELECT *, min(edited_at) OVER (PARTITION BY editor) AS began, max(edited_at) OVER () AS ended FROM timed)
        WHERE NOT is_anonymous AND year(began) >= 2013 AND began + INTERVAL 90 DAY <= ended
        GROUP BY editor
    """
    data_dir = request.getfixturevalue(data)
    actual = collect_rows(queries.predict_newcomer_return(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], select(data_dir, reference_sql))
    if data == "large_dir":
        assert area_under_roc(*zip(*(row[2:] for row in actual))) > 0.66


def test_retention_probability_depends_only_on_first_week(spark, medium_dir):
    revisions = read_revisions(spark, medium_dir)
    first_edit_at = F.min("edited_at").over(Window.partitionBy("editor"))
    is_later = (F.year(first_edit_at) >= 2013) & (
        F.col("edited_at") >= first_edit_at + F.expr("INTERVAL 7 DAYS")
    )
    truncated_revisions = revisions.withColumn("is_later", is_later).where(
        "NOT is_later OR editor LIKE 'ip:%'"
    )
    full, truncated = (
        {
            row[0]: row[3]
            for row in collect_rows(predictions.predict_newcomer_retention(history))
        }
        for history in (revisions, truncated_revisions)
    )
    assert len(truncated) > 20 and truncated == pytest.approx(
        {editor: full[editor] for editor in truncated}, abs=1e-6
    )


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "large_dir"])
def test_editor_clusters_have_low_within_cluster_variance(spark, request, data):
    reference_sql = """
        SELECT editor, count(*), count(DISTINCT title), len(list_distinct(flatten(list(category_set)))),
               count(*) FILTER (is_minor) / count(*)
        FROM timed WHERE NOT is_anonymous GROUP BY editor
    """
    data_dir = request.getfixturevalue(data)
    actual = collect_rows(queries.cluster_editors(spark, data_dir))
    assert_same_rows([row[:5] for row in actual], select(data_dir, reference_sql))

    features = np.array([[*np.log1p(row[1:4]), row[4]] for row in actual])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = np.array([row[5] for row in actual])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array([features[cluster_ids == i].mean(axis=0) for i in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() > 0.98
    assert ((features - centroids[cluster_ids]) ** 2).sum() < 0.3 * (features**2).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    actual = segments.cluster_editors(
        make_history(spark, {"editor": "Ann"}, {"editor": "Bob"})
    )
    assert collect_rows(actual) == [("Ann", 1, 1, 0, 0.0, 0), ("Bob", 1, 1, 0, 0.0, 0)]


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = dict(
        select(
            data_dir,
            "SELECT day, count(*) FROM timed WHERE NOT is_anonymous GROUP BY day",
        )
    )
    days = list(pd.date_range(end=max(counts), periods=35).date)
    actual = sorted(collect_rows(queries.forecast_daily_edits(spark, data_dir)))
    expected = [
        (day, counts.get(day, 0), counts.get(days[n % 7], 0))
        for n, day in enumerate(days[7:])
    ]
    assert [row[:3] for row in actual] == expected
    observed, baseline, predicted = np.array([row[1:] for row in actual]).T
    assert np.abs(predicted - observed).mean() < np.abs(baseline - observed).mean()


def test_forecast_ignores_held_out_days(spark):
    daily_edits = [
        {"edited_at": ts.to_pydatetime()}
        for ts in pd.date_range("2013-01-01", periods=100)
    ]
    history = [*daily_edits, *daily_edits[:72:3]]
    original, perturbed = (
        sorted(collect_rows(forecast.forecast_daily_edits(make_history(spark, *edits))))
        for edits in (history, history + daily_edits[72:] * 5)
    )
    assert [row[1] for row in perturbed] == [6] * 28
    assert [row[3] for row in perturbed] == pytest.approx([row[3] for row in original])


def test_forecast_requires_eight_weeks_of_history(spark):
    daily_edits = [
        {"edited_at": ts.to_pydatetime()}
        for ts in pd.date_range("2013-01-01", periods=56)
    ]
    assert forecast.forecast_daily_edits(
        make_history(spark, *daily_edits[1:])
    ).isEmpty()
    forecast_df = forecast.forecast_daily_edits(make_history(spark, *daily_edits))
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([1.0] * 28)


@pytest.mark.parametrize("name", OPEN_ENDED)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert OPEN_ENDED[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", OPEN_ENDED)
def test_handles_single_revision(spark, tmp_path, name):
    revisions = (
        make_history(spark, {"categories": ["A"], "text_size": 1}).toArrow().to_pylist()
    )
    rows = OPEN_ENDED[name](
        spark, write_tables(tmp_path, revisions=revisions)
    ).collect()
    assert all(row.editor == "Ann" for row in rows)
