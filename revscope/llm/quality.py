"""Document quality scoring from text and source site, using hierarchical empirical Bayes.

Classifier probabilities are aggregated by host and path over the whole corpus. Each host's rate is
shrunk toward the corpus rate, and each path's toward its host's, by an amount that depends on the
estimated between-site variance. The resulting leave-one-out rate is used as the document's prior and
updated with the evidence from its text. Large, consistent sites therefore decide their borderline
pages, while sites with few documents have little effect.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from revscope.llm.blocks import Columns, map_blocks
from revscope.llm.documents import KEY_SCHEMA, select_keyed_texts, drop_by_keys
from revscope.llm.text_classifier import TextClassifier, train_classifier
from revscope.operators.joins import join_summary
from revscope.operators.sizing import broadcast_if_small
from revscope.workspace import IntermediateTables

_TARGETS = ("quality", "toxic")

# Bounds on prior strength, as a document pseudo-count. The maximum represents zero between-site variance.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e15
_MIN_RATE = 1e-3


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> TextClassifier:
    """Fit the classifier on at most ``max_rows`` documents with ``(doc_id, quality, toxic)`` labels."""
    return train_classifier(docs, labels, _TARGETS, max_rows)


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's ``host`` (lowercased, without ``www.``) and ``path`` (its top-level directory)."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    model: TextClassifier,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, six probabilities, ``host`` and ``path`` for each ``(doc_id, text)`` row.

    ``text_quality`` is the classifier's probability, ``site_quality`` is the site's smoothed rate, and
    ``quality`` is the posterior combining both; likewise for ``toxic``. A document is kept if ``quality``
    is at least ``min_quality`` and ``toxic`` is at most ``max_toxic``. A model trained without labels
    scores both as 0.5.

    Text that is null or has no words is never kept. A null host or path becomes an empty string and is
    treated as a regular site. Every row is scored and counts toward its site, even with a null or duplicate
    id. Texts are never truncated, empty input produces empty output, and other columns are ignored.
    """
    return _compute_scores(docs, model, host, path, min_quality, max_toxic).drop("key")


def drop_low_quality(
    docs: DataFrame,
    model: TextClassifier,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Drop rows rejected by ``score_quality`` and any rows with the same id and text, preserving all columns."""
    return drop_by_keys(
        docs,
        _compute_scores(docs, model, host, path, min_quality, max_toxic).where(
            "NOT kept"
        ),
    )


def _compute_scores(
    docs: DataFrame,
    model: TextClassifier,
    host: Column,
    path: Column,
    min_quality: float,
    max_toxic: float,
) -> DataFrame:
    site_cols = [
        F.coalesce(column.cast("string"), F.lit("")).alias(name)
        for name, column in (("host", host), ("path", path))
    ]
    with IntermediateTables(docs.sparkSession, "quality") as tables:
        predictions = tables.keep(
            _classify(select_keyed_texts(docs, *site_cols), model)
        )
        site_stats = tables.keep(
            _with_host_sums(tables.store(_aggregate_by_path(predictions)))
        )
    totals = _compute_anova_totals(site_stats)
    scored = predictions.join(
        broadcast_if_small(site_stats, totals.n_paths), ["host", "path"]
    )
    for i, target in enumerate(_TARGETS):
        rate = F.col(f"site_{target}")
        scored = scored.withColumn(
            f"site_{target}", _posterior_site_rate(target, totals)
        )
        scored = scored.withColumn(
            target, _sigmoid(F.log(rate / (1 - rate)) + F.col("evidence")[i])
        )
    is_kept = (
        (F.col("n_words") > 0)
        & (F.col("quality") >= min_quality)
        & (F.col("toxic") <= max_toxic)
    )
    probability_cols = [
        f"{prefix}{target}" for prefix in ("", "text_", "site_") for target in _TARGETS
    ]
    return scored.select(
        "key", "doc_id", is_kept.alias("kept"), *probability_cols, "host", "path"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _classify(texts: DataFrame, model: TextClassifier) -> DataFrame:
    def classify_batch(batch: pa.RecordBatch) -> Columns:
        n_words, evidence = model.evidence(batch["text"])
        passthrough_cols = {
            name: batch[name] for name in ("key", "doc_id", "host", "path")
        }
        return {**passthrough_cols, "n_words": n_words, "evidence": evidence}

    schema = f"{KEY_SCHEMA}, doc_id bigint, host string, path string, n_words bigint, evidence array<double>"
    return map_blocks(texts, classify_batch, schema).withColumns(
        {
            f"text_{target}": _sigmoid(
                F.col("evidence")[i] + math.log(prior / (1 - prior))
            )
            for i, (target, prior) in enumerate(zip(model.targets, model.priors))
        }
    )


def _build_target_columns(**expressions: str) -> list[Column]:
    return [
        F.expr(sql.format(t=t)).alias(f"{name}_{t}")
        for t in _TARGETS
        for name, sql in expressions.items()
    ]


def _aggregate_by_path(predictions: DataFrame) -> DataFrame:
    sum_aggs = _build_target_columns(
        path_sum="sum(text_{t})", squares="sum(pow(text_{t}, 2))"
    )
    return predictions.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("path_n"), *sum_aggs
    )


def _with_host_sums(path_stats: DataFrame) -> DataFrame:
    sum_aggs = _build_target_columns(host_sum="sum(path_sum_{t})")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.count("*").alias("host_paths"), *sum_aggs
    )
    return join_summary(path_stats, host_stats, "host")


def _compute_anova_totals(site_stats: DataFrame) -> Row:
    """Compute the counts and sums of squares for an ANOVA with paths nested within hosts."""
    sum_aggs = _build_target_columns(
        sum="sum(path_sum_{t})",
        by_doc="sum(squares_{t})",
        by_path="sum(pow(path_sum_{t}, 2) / path_n)",
        by_host="sum(path_sum_{t} * host_sum_{t} / host_n)",
    )
    count_exprs = (
        "count(*) AS n_paths",
        "round(sum(1 / host_paths)) AS n_hosts",
        "sum(path_n) AS n",
        "sum(path_n * path_n / host_n) AS path_weight",
        "try_divide(sum(path_n * host_n), sum(path_n)) AS host_weight",
    )
    return site_stats.agg(*map(F.expr, count_exprs), *sum_aggs).fillna(0).first()


def _posterior_site_rate(target: str, totals: Row) -> Column:
    """Return the leave-one-out posterior rate for each document's path."""
    total, ss_doc, ss_path, ss_host = (
        totals[f"{name}_{target}"] for name in ("sum", "by_doc", "by_path", "by_host")
    )
    n = totals.n
    n_paths = totals.n_paths
    n_hosts = totals.n_hosts
    ss_corpus = total**2 / max(n, 1)
    prior_strengths = {
        "host": _estimate_prior_strength(
            ss_doc - ss_host,
            n - n_hosts,
            ss_host - ss_corpus,
            n_hosts - 1,
            n - totals.host_weight,
        ),
        "path": _estimate_prior_strength(
            ss_doc - ss_path,
            n - n_paths,
            ss_path - ss_host,
            n_paths - n_hosts,
            n - totals.path_weight,
        ),
    }
    rate = F.lit((total + 1) / (n + 2))
    for level, strength in prior_strengths.items():
        leave_one_out_sum = F.col(f"{level}_sum_{target}") - F.col(f"text_{target}")
        rate = (leave_one_out_sum + strength * rate) / (
            F.col(f"{level}_n") - 1 + strength
        )
    return F.greatest(F.lit(_MIN_RATE), F.least(rate, F.lit(1 - _MIN_RATE)))


def _estimate_prior_strength(
    ss_within: float,
    dof_within: float,
    ss_between: float,
    dof_between: float,
    effective_n: float,
) -> float:
    """Estimate the ratio of within-site to between-site variance from sums of squares, by the method of moments."""
    if dof_within < 1 or dof_between < 1:
        return _MAX_STRENGTH
    var_within = max(ss_within, 0) / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_n
    return (
        min(max(var_within / var_between, _MIN_STRENGTH), _MAX_STRENGTH)
        if var_between > 0
        else _MAX_STRENGTH
    )
