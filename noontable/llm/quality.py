"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A text's *strength* is a weighted sum of its features. The probability that text A is preferred to text B is
sigmoid(strength(A) - strength(B)). Pairwise preferences determine an ordering but no absolute cutoff, so the
threshold is a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.llm.arrays import map_texts, matrix_to_list_array
from noontable.llm.documents import MAX_EXAMPLES, sample_labels
from noontable.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

PASSING_SCORE = 0.7
MAX_PAIRS = 120_000
PAIRS_PER_DOCUMENT = 4

# Spline knots sit at these quantiles of each statistic's training values, so both extremes can be penalized.
_KNOT_QUANTILES = [0, 0.02, 0.1, 0.5, 0.9, 0.98, 1]
_RIDGE_PENALTY = 1.0
# Process the pairwise difference matrix in this many chunks to avoid copying it in full.
_PARTS = 16
# Strengths are quantized to a grid, which makes their histogram exact and bounds it to 16,385 rows.
_GRID = 64
_MAX_STRENGTH = 128


def _build_spline_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each statistic into piecewise-linear features, one per interval between adjacent knots."""
    ramps = np.clip(statistics[:, None, :], knots[:-1], knots[1:]) - knots[:-1]
    return (ramps / np.maximum(knots[-1] - knots[0], 0.05)).reshape(
        len(statistics), knots[1:].size
    )


@dataclass(frozen=True)
class Ranker:
    knots: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Return the Bradley-Terry strength of the full text. Null is treated as an empty string."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            raw_strengths = (
                _build_spline_features(compute_text_statistics(texts), self.knots)
                @ self.weights
            )
            return pa.array(
                np.round(np.clip(raw_strengths, -_MAX_STRENGTH, _MAX_STRENGTH) * _GRID)
                / _GRID
            )

        return map_texts(compute_strengths, text, "double")


@dataclass(frozen=True)
class QualityModel:
    """A ranker and the strength threshold that rejects the lowest `rejected_share` of its corpus."""

    ranker: Ranker
    rejected_share: float
    threshold: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 that increases with strength and equals `PASSING_SCORE` at the threshold."""
        log_odds = (
            self.ranker.strength(text)
            - self.threshold
            + math.log(PASSING_SCORE / (1 - PASSING_SCORE))
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Minimize the ridge-penalized logistic loss on winner-minus-loser feature rows using Newton's method."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, differences @ -weights).sum()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        chunks = zip(
            np.array_split(differences, _PARTS),
            np.array_split(error_probs * (1 - error_probs), _PARTS),
        )
        hessian = sum(
            (chunk.T * variances) @ chunk for chunk, variances in chunks
        ) + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, error_probs @ differences - _RIDGE_PENALTY * weights
        )
        previous_loss = compute_loss(weights)
        while compute_loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - compute_loss(weights) < 1e-9:
            return weights


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most `max_pairs` (`winner_id`, `loser_id`) pairs, sampled by hash.

    Duplicate pairs each count, and pairs with a null or unknown id are ignored. Documents are deduplicated by id,
    keeping the lexicographically smallest statistics array. If there are no pairs, every text has strength 0.
    """
    pair_cols = ["winner_id", "loser_id"]
    # Everything that is broadcast or collected here has at most 2 * max_pairs rows.
    pairs = (
        preferences.select(*pair_cols)
        .dropna()
        .orderBy(F.xxhash64(*pair_cols), *pair_cols)
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.column_stack(pairs.columns)
    paired_ids_df = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": np.unique(pair_ids)}))
    )
    statistics_col = map_texts(
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "text",
        "array<double>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(paired_ids_df, "doc_id", "left_semi")
        .select("doc_id", statistics_col.alias("statistics"))
        .groupBy("doc_id")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = examples["doc_id"].to_numpy()
    statistics = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    knots = (
        np.quantile(statistics, _KNOT_QUANTILES, axis=0)
        if len(doc_ids)
        else np.zeros((len(_KNOT_QUANTILES), len(STATISTIC_NAMES)))
    )
    features = _build_spline_features(statistics, knots)
    winner_indices, loser_indices = np.searchsorted(
        doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
    ).T
    differences = features[winner_indices]
    for chunk, chunk_loser_indices in zip(
        np.array_split(differences, _PARTS), np.array_split(loser_indices, _PARTS)
    ):
        chunk -= features[chunk_loser_indices]
    return Ranker(knots, fit_bradley_terry(differences))


def sample_preference_pairs(
    sample: DataFrame, opponents: int = PAIRS_PER_DOCUMENT, seed: int = 0
) -> DataFrame:
    """Pair each document from `sample_labels` with `opponents` random documents of the opposite label. Label 1 wins."""
    # Safe to collect: the sample size is bounded by `max_examples`.
    examples = sample.toArrow().sort_by("doc_id")
    doc_ids = examples["doc_id"].to_numpy()
    is_positive = examples["label"].to_numpy() == 1
    positive_ids = doc_ids[is_positive]
    negative_ids = doc_ids[~is_positive]
    pairs_per_doc = opponents if len(positive_ids) and len(negative_ids) else 0
    random_choice = np.random.default_rng(seed).choice
    winner_ids = np.concatenate(
        [
            positive_ids.repeat(pairs_per_doc),
            random_choice(positive_ids, pairs_per_doc * len(negative_ids)),
        ]
    )
    loser_ids = np.concatenate(
        [
            random_choice(negative_ids, pairs_per_doc * len(positive_ids)),
            negative_ids.repeat(pairs_per_doc),
        ]
    )
    return sample.sparkSession.createDataFrame(
        pa.table({"winner_id": winner_ids, "loser_id": loser_ids})
    )


def _compute_strength_histogram(
    docs: DataFrame, ranker: Ranker, label: Column
) -> dict[str, np.ndarray]:
    """Return the total, `good` and `bad` document counts for each distinct strength, sorted by ascending strength."""
    histogram = (
        docs.select(ranker.strength().alias("strength"), label.alias("label"))
        .groupBy("strength")
        .agg(
            F.count("*").alias("count"),
            F.expr("count_if(label = 1) AS good"),
            F.expr("count_if(label = 0) AS bad"),
        )
        .toArrow()
        .sort_by("strength")
    )
    return {name: histogram[name].to_numpy() for name in histogram.column_names}


def _find_quantile_threshold(
    histogram: dict[str, np.ndarray], rejection_rate: float
) -> float:
    """Return the highest midpoint between adjacent strengths that rejects at most `rejection_rate` of the documents."""
    strengths = histogram["strength"]
    counts = histogram["count"]
    if not len(strengths):
        return 0.0
    cutoff_index = np.searchsorted(
        np.cumsum(counts) / counts.sum(), rejection_rate, side="right"
    )
    padded_strengths = np.concatenate(
        [strengths[:1] - 1, strengths, strengths[-1:] + 1]
    )
    return (
        float(padded_strengths[cutoff_index] + padded_strengths[cutoff_index + 1]) / 2
    )


def _find_best_rejection_rate(histogram: dict[str, np.ndarray]) -> float:
    """Return the rejection rate that misclassifies the fewest labelled documents, taking the middle cutoff on ties."""
    strengths = histogram["strength"]
    counts = histogram["count"]
    gains = np.cumsum(histogram["bad"] - histogram["good"])
    if gains.max(initial=0) <= 0:
        return 0.0
    best_indices = np.flatnonzero(gains == gains.max())
    midpoint = (
        strengths[best_indices[0]]
        + strengths[min(best_indices[-1] + 1, len(strengths) - 1)]
    ) / 2
    return float(
        np.cumsum(counts)[best_indices[strengths[best_indices] <= midpoint][-1]]
        / counts.sum()
    )


def calibrate_threshold(
    docs: DataFrame, ranker: Ranker, rejected_share: float
) -> QualityModel:
    """Build a model that rejects at most `rejected_share` of the documents. Ties that span the cutoff are all kept."""
    if not 0 <= rejected_share <= 1:
        raise ValueError("The rejected share must be from 0 to 1")
    return QualityModel(
        ranker,
        rejected_share,
        _find_quantile_threshold(
            _compute_strength_histogram(docs, ranker, F.lit(-1)), rejected_share
        ),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a ranker and its rejection quantile from at most `max_examples` labels (`doc_id`, `label`).

    The quantile is computed over all documents. Nothing is rejected unless both classes are present. See
    `sample_labels` for how irregular label rows are handled. Columns other than `doc_id` and `text` are ignored.
    """
    sample_df = sample_labels(labels, max_examples)
    ranker = fit_ranker(
        docs, sample_preference_pairs(sample_df), PAIRS_PER_DOCUMENT * max_examples
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id", "left"
    )
    histogram = _compute_strength_histogram(labelled_df, ranker, F.col("label"))
    rejection_rate = (
        _find_best_rejection_rate(histogram) if ranker.weights.any() else 0.0
    )
    return QualityModel(
        ranker, rejection_rate, _find_quantile_threshold(histogram, rejection_rate)
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that meet the quality threshold, preserving all columns. Scores depend only on `text`."""
    return docs.filter(model.score() >= PASSING_SCORE)
