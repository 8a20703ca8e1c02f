"""Logistic regression document classifiers based on text statistics and class-discriminative (cue) words."""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from revscope.llm.blocks import Columns, map_blocks
from revscope.llm.minhash_dedup import find_near_duplicates
from revscope.llm.ragged import RaggedArray, isin_sorted, flag_run_starts
from revscope.llm.words import tokenize_alphanumeric, shingles
from revscope.workspace import IntermediateTables

_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = set(string.punctuation) - set(_PROSE_PUNCTUATION)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    _PROSE_PUNCTUATION,
    _SYMBOLS,
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    np.float64,
)

# Cue word selection thresholds: document frequency, chi-squared statistic (p of about 1e-5), and lift
# (the ratio of the word's frequency in one class to its frequency in the other).
_MIN_CUE_DOCS = 3
_MIN_CUE_CHI_SQUARED = 19.5
_MIN_CUE_LIFT = 8
_DEDUP_SHINGLE_WORDS = 2
_RIDGE = 0.1
_NEWTON_STEPS = 50
_FIT_BLOCK_ROWS = 1024
_STEP_TOLERANCE = 1e-2


@dataclass(frozen=True)
class TextClassifier:
    """One linear model per target. ``weights`` has one column per target and produces log-likelihood ratios."""

    targets: tuple[str, ...]
    cues: np.ndarray
    weights: np.ndarray
    priors: np.ndarray

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its log-likelihood ratio for each target."""
        words = tokenize_alphanumeric(texts)
        dense_features, cue_indices = _extract_features(texts, words, self.cues)
        dense_weights, cue_weights = np.split(self.weights, [dense_features.shape[1]])
        cue_scores = [
            cue_indices.reduce(np.add, target_weights[cue_indices.values])
            for target_weights in cue_weights.T
        ]
        return words.sizes, dense_features @ dense_weights + np.column_stack(cue_scores)


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    targets: Sequence[str],
    max_rows: int = 20_000,
) -> TextClassifier:
    """Fit one model per binary ``targets`` column of ``labels_df``, joined to ``docs_df`` on ``doc_id``.

    Samples at most ``max_rows`` labelled documents by id hash. Every cue word gets a weight.
    Fitting runs in a single process and stores only the cues present in each text.

    Identical texts are deduplicated, and conflicting labels are averaged. Null labels and ids are
    skipped. A target with no labels or only one class gets all-zero weights. All near-duplicates are
    used for fitting, but each cluster has a total weight of 1 when estimating priors and selecting pooled cues.
    """
    label_means = [F.avg(target).alias(target) for target in targets]
    labelled_df = (
        labels_df.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*label_means)
    )
    sampled_df = labelled_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    with IntermediateTables(docs_df.sparkSession, "text-classifier") as intermediates:
        joined_df = docs_df.select(
            "doc_id", F.coalesce("text", F.lit("")).alias("text")
        ).join(F.broadcast(sampled_df), "doc_id")
        by_id_df = joined_df.groupBy("doc_id").agg(
            F.min("text").alias("text"), *label_means
        )
        deduped_df = by_id_df.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.array(*label_means).alias("labels")
        )
        examples_df = intermediates.store(
            _with_sample_weights(intermediates.store(deduped_df))
        )
        cues, polarities = _select_cue_words(examples_df, len(targets), intermediates)

        def extract_batch_features(batch: pa.RecordBatch) -> Columns:
            dense_features, cue_indices = _extract_features(
                batch["text"], tokenize_alphanumeric(batch["text"]), cues
            )
            return {
                "shape": dense_features,
                "cues": cue_indices.to_arrow(),
                "labels": batch["labels"],
                "vote": batch["vote"],
            }

        schema = (
            "shape array<float>, cues array<int>, labels array<double>, vote double"
        )
        feature_table = map_blocks(
            examples_df, extract_batch_features, schema
        ).toArrow()
    dummy_features, _ = _extract_features(
        dummy_texts := pa.array([""]), tokenize_alphanumeric(dummy_texts), cues
    )
    dense_features, labels = (
        feature_table[name]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
        for name, width in (
            ("shape", dummy_features.shape[1]),
            ("labels", len(targets)),
        )
    )
    sample_weights = feature_table["vote"].to_numpy()
    priors = (sample_weights @ np.nan_to_num(labels) + 1) / (
        sample_weights @ ~np.isnan(labels) + 2
    )
    weights = [
        _fit_pooled(dense_features, feature_table["cues"], *target_args)
        for target_args in zip(labels.T, polarities.T, priors)
    ]
    return TextClassifier(tuple(targets), cues, np.column_stack(weights), priors)


def _with_sample_weights(examples_df: DataFrame) -> DataFrame:
    """Return ``(text, labels, vote)``, where ``vote`` is a sample weight of 1 / near-duplicate cluster size."""
    clusters_df = find_near_duplicates(examples_df, _DEDUP_SHINGLE_WORDS).select(
        "doc_id", "component_id"
    )
    cluster_weights_df = clusters_df.groupBy("component_id").agg(
        (1 / F.count("*")).alias("vote")
    )
    sample_weights_df = clusters_df.join(
        F.broadcast(cluster_weights_df), "component_id"
    )
    return examples_df.join(F.broadcast(sample_weights_df), "doc_id").select(
        "text", "labels", "vote"
    )


def _extract_features(
    texts: pa.Array, words: RaggedArray, cues: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return each text's dense features (intercept, character class ratios, length, diversity) and cue indices."""
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
            for text in texts.fill_null("")
        ]
    )
    n_bytes = histograms.sum(axis=1) + 1
    n_words = words.sizes + 1
    vocabulary = words.sorted_sets()
    trigrams = shingles(words, 3)
    matched_cues = vocabulary.where(isin_sorted(vocabulary.values, cues))
    # Scale the features to similar ranges so that the ridge penalty affects them equally.
    dense_features = np.column_stack(
        [
            np.ones(len(texts)),
            10 * np.sqrt(histograms @ _BYTE_CLASS_MATRIX / n_bytes[:, None]),
            np.log(n_words),
            10 / np.sqrt(n_words),
            np.log(n_bytes / n_words),
            5 * (vocabulary.sizes + 1) / n_words,
            10
            * (words.where(flag_run_starts(words.values, words.owners())).sizes + 1)
            / n_words,
            5 * (trigrams.sorted_sets().sizes + 1) / (trigrams.sizes + 1),
        ]
    ).astype(np.float32)
    return dense_features, RaggedArray(
        np.searchsorted(cues, matched_cues.values).astype(np.int32),
        matched_cues.offsets,
    )


def _select_cue_words(
    examples_df: DataFrame, n_targets: int, intermediates: IntermediateTables
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cue word hashes and each word's class polarity (1, -1 or 0) per target.

    A word can qualify on either raw or sample-weighted document counts, but only weighted counts set its polarity.
    With raw counts, all words of a large near-duplicate cluster become cues and outweigh rarer, informative ones.
    """

    def extract_vocabulary(batch: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(batch["text"]).sorted_sets()
        return {
            "words": words.to_arrow(),
            "labels": batch["labels"],
            "vote": batch["vote"],
        }

    labels = [F.col("labels")[target] for target in range(n_targets)]
    class_count_exprs = [
        F.coalesce(F.sum(class_prob * weight), F.lit(0.0)).alias(
            f"{class_name}_{count_type}_{target}"
        )
        for target, label in enumerate(labels)
        for class_name, class_prob in (("yes", label), ("no", 1 - label))
        for count_type, weight in (("texts", 1), ("votes", F.col("vote")))
    ]
    totals = examples_df.agg(*class_count_exprs).first()
    doc_words_df = map_blocks(
        examples_df,
        extract_vocabulary,
        "words array<bigint>, labels array<double>, vote double",
    )
    by_word = doc_words_df.select(
        F.explode("words").alias("word"), "labels", "vote"
    ).groupBy("word")
    counts_df = by_word.agg(
        F.count("*").alias("n_texts"),
        F.round(F.sum("vote"), 6).alias("n_votes"),
        *class_count_exprs,
    )
    counts_df = intermediates.store(counts_df.where(F.col("n_texts") >= _MIN_CUE_DOCS))

    polarities = defaultdict(lambda: np.zeros(n_targets))
    for target in range(n_targets):
        raw_polarity, weighted_polarity = (
            _class_polarity(count_type, target, totals)
            for count_type in ("texts", "votes")
        )
        for word, sign in (
            counts_df.where((raw_polarity != 0) | (weighted_polarity != 0))
            .select("word", weighted_polarity)
            .collect()
        ):
            polarities[word % 2**64][target] = sign
    cues = sorted(polarities)
    return np.array(cues, np.uint64), np.reshape(
        [polarities[word] for word in cues], (-1, n_targets)
    )


def _class_polarity(count_type: str, target: int, totals: Row) -> Column:
    """Return 1 for a positive-class cue, -1 for a negative-class cue and 0 otherwise, for the given count type."""
    pos = F.col(f"yes_{count_type}_{target}")
    neg = F.col(f"no_{count_type}_{target}")
    n_pos = totals[f"yes_{count_type}_{target}"]
    n_neg = totals[f"no_{count_type}_{target}"]
    marginal_product = (pos + neg) * (n_pos + n_neg - pos - neg) * n_pos * n_neg
    chi_squared = F.try_divide(
        (pos * n_neg - neg * n_pos) ** 2 * (n_pos + n_neg), marginal_product
    )
    has_min_lift = F.greatest(pos * n_neg, neg * n_pos) >= _MIN_CUE_LIFT * F.least(
        pos * n_neg, neg * n_pos
    )
    is_cue = (
        (F.col(f"n_{count_type}") >= _MIN_CUE_DOCS)
        & has_min_lift
        & (chi_squared >= _MIN_CUE_CHI_SQUARED)
    )
    return F.when(is_cue, F.signum(pos * n_neg - neg * n_pos)).otherwise(0.0)


class _DesignMatrix:
    """Dense feature columns followed by one sparse binary column per cue. All but the intercept are mean-centred."""

    def __init__(self, dense: np.ndarray, blocks: list[RaggedArray], n_cues: int):
        self.dense = dense
        self.blocks = blocks
        self.n_cues = n_cues
        self.block_ends = np.cumsum([len(block.sizes) for block in blocks])
        self.centre = np.concatenate(
            [[0], dense[:, 1:].sum(axis=0), self.cue_sums(np.ones(len(dense)))]
        ) / len(dense)

    def cue_sums(self, row_values: np.ndarray) -> np.ndarray:
        """For each cue, sum ``row_values`` over the rows that contain it."""
        return sum(
            np.bincount(block.values, np.repeat(chunk, block.sizes), self.n_cues)
            for block, chunk in zip(self.blocks, np.split(row_values, self.block_ends))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        dense_weights, cue_weights = np.split(weights, [self.dense.shape[1]])
        return (
            self.dense @ dense_weights
            + _row_sums(self.blocks, cue_weights)
            - self.centre @ weights
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        """Compute the transposed product ``X.T @ row_values``."""
        return (
            np.append(row_values @ self.dense, self.cue_sums(row_values))
            - row_values.sum() * self.centre
        )


def _row_sums(blocks: list[RaggedArray], cue_weights: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [block.reduce(np.add, cue_weights[block.values]) for block in blocks]
    )


def _fit_pooled(
    dense_features: np.ndarray,
    cue_indices: pa.ChunkedArray,
    labels: np.ndarray,
    polarities: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Fit with an extra weight shared by all of the target's cues (partial pooling) to improve rare cue estimates."""
    has_label = ~np.isnan(labels)
    dense_features, cue_indices, labels = (
        dense_features[has_label],
        cue_indices.filter(has_label).combine_chunks(),
        labels[has_label],
    )
    if len(set(labels)) < 2:
        return np.zeros(dense_features.shape[1] + len(polarities))
    blocks = [
        RaggedArray.from_arrow(cue_indices.slice(offset, _FIT_BLOCK_ROWS))
        for offset in range(0, len(dense_features), _FIT_BLOCK_ROWS)
    ]
    design = _DesignMatrix(
        np.column_stack([dense_features, _row_sums(blocks, polarities)]),
        blocks,
        len(polarities),
    )
    dense_weights, shared_weight, cue_weights = np.split(
        _fit_logistic_regression(design, labels, prior),
        [dense_features.shape[1], dense_features.shape[1] + 1],
    )
    return np.append(dense_weights, cue_weights + shared_weight * polarities)


def _fit_logistic_regression(
    design: _DesignMatrix, labels: np.ndarray, prior: float
) -> np.ndarray:
    """Fit ridge logistic regression with damped Newton steps, using the prior log odds as a fixed offset."""
    weights = np.zeros(len(design.centre))

    def compute_logits(trial_weights: np.ndarray) -> np.ndarray:
        return design.times(trial_weights) + np.log(prior / (1 - prior))

    def compute_loss(trial_weights: np.ndarray) -> float:
        logits = compute_logits(trial_weights)
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + _RIDGE * trial_weights @ trial_weights / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -compute_logits(weights)))
        neg_gradient = design.transposed_times(labels - probs) - _RIDGE * weights
        step = _newton_step(design, probs * (1 - probs), neg_gradient)
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights[0] -= design.centre @ weights
    return weights


def _newton_step(
    design: _DesignMatrix, variances: np.ndarray, neg_gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with conjugate gradients, which avoids materializing the cue-by-cue Hessian."""
    step = np.zeros(len(neg_gradient))
    residual = neg_gradient
    direction = neg_gradient
    while (residual_norm_sq := residual @ residual) > _STEP_TOLERANCE**2 * (
        neg_gradient @ neg_gradient
    ):
        hessian_product = (
            design.transposed_times(variances * design.times(direction))
            + _RIDGE * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
