"""Toxicity scoring with a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Each feature is an n-gram's count multiplied by the log ratio of its document frequency in toxic and clean texts
(Wang and Manning, 2012). Discriminative n-grams therefore need only small coefficients in the regularized logistic
regression, and the L1 penalty sets the rest to exactly 0. Counts are capped at three, so a long text neither dilutes
an insult nor accumulates noise, while repeated abuse still scores higher than a single chance match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.features import (
    code_points,
    count_features,
    map_texts,
    ngram_hashes,
    sigmoid,
    count_hashes,
)
from epitally.llm.training import held_out_scores, labelled_sample
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

NGRAM_ORDERS = (3, 4, 5, 6)
SMOOTHING = 4.0
L1_PENALTY, L2_PENALTY = 0.5, 0.25
COORDINATE_DESCENT_PASSES = 40
COUNT_BITS = 2
MAX_COUNT = (1 << COUNT_BITS) - 1
_BUCKET_SHIFT = np.uint64(64 - 18)

SparseColumn = tuple[np.ndarray, np.ndarray]


def _ngrams(text: str) -> Iterator[np.ndarray]:
    return ngram_hashes(
        np.maximum(code_points(f" {text.lower()} "), ord(" ")), NGRAM_ORDERS
    )


@dataclass(frozen=True)
class NgramSet:
    """An n-gram vocabulary, stored as sorted hashes."""

    hashes: np.ndarray

    @cached_property
    def _buckets(self) -> np.ndarray:
        occupied = np.zeros(1 << (64 - int(_BUCKET_SHIFT)), bool)
        occupied[self.hashes >> _BUCKET_SHIFT] = True
        return occupied

    def counts_in(self, text: str) -> np.ndarray:
        """Count the occurrences of each vocabulary n-gram in the text, capped at ``MAX_COUNT``."""
        counts = np.zeros(len(self.hashes), np.int64)
        for text_hashes in _ngrams(text):
            text_hashes = text_hashes[
                self._buckets.take((text_hashes >> _BUCKET_SHIFT).view(np.int64))
            ]
            indices = np.searchsorted(self.hashes[:-1], text_hashes)
            counts += np.bincount(
                indices[self.hashes[indices] == text_hashes], minlength=len(counts)
            )
        return np.minimum(counts, MAX_COUNT).astype(np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-grams and their weights in log odds per occurrence (coefficient times log-count ratio)."""

    ngrams: NgramSet
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        return float(sigmoid(self.bias + self.weights @ self.ngrams.counts_in(text)))


def _log_count_ratios(
    examples: DataFrame, vocab_size: int
) -> tuple[NgramSet, np.ndarray]:
    """Return the ``vocab_size`` n-grams whose log-count ratio is the most standard errors from 0, and their ratios."""
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (n_toxic and n_clean):
        return NgramSet(np.empty(0, np.uint64)), np.empty(0)
    counts = count_features(examples, lambda text: [count_hashes(_ngrams(text))[0]])
    counts = (
        counts.groupBy("feature")
        .pivot("label", [1, 0])
        .sum("count")
        .fillna(0)
        .toDF("feature", "toxic", "clean")
    )
    # Smooth in proportion to class size, so that an uninformative n-gram has a log-count ratio of 0.
    toxic = F.col("toxic") + 2 * SMOOTHING * n_toxic / (n_toxic + n_clean)
    clean = F.col("clean") + 2 * SMOOTHING * n_clean / (n_toxic + n_clean)
    significance = F.abs(toxic / n_toxic - clean / n_clean) / F.sqrt(toxic + clean)
    top_features = counts.orderBy(significance.desc(), "feature").limit(vocab_size)
    table = top_features.select(
        "feature", F.log((toxic / n_toxic) / (clean / n_clean)).alias("ratio")
    ).toArrow()
    hashes = table["feature"].to_numpy().view(np.uint64)
    return NgramSet(np.sort(hashes)), table["ratio"].to_numpy()[np.argsort(hashes)]


def _pack_counts(counts: np.ndarray) -> bytes:
    bits = np.unpackbits(counts[:, None], axis=1, count=COUNT_BITS, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def _unpack_sparse_columns(
    packed_rows: list[bytes], n_features: int
) -> list[SparseColumn]:
    """Unpack bit-packed rows into one sparse column per n-gram: row indices and their nonzero counts."""
    table = np.frombuffer(b"".join(packed_rows), np.uint8).reshape(
        len(packed_rows), -(-n_features * COUNT_BITS // 8)
    )
    columns = (
        table[:, bit // 8] >> bit % 8 & MAX_COUNT
        for bit in range(0, n_features * COUNT_BITS, COUNT_BITS)
    )
    return [
        (np.flatnonzero(counts).astype(np.int32), counts[counts > 0])
        for counts in columns
    ]


def _fit_elastic_net(
    columns: list[SparseColumn], scales: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression by coordinate descent. Each feature is a column's counts times its scale."""
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    coefficients = np.zeros(len(scales))
    log_odds = np.full(len(labels), bias)
    feature_order = np.flatnonzero(scales)[
        np.argsort(-np.abs(scales[scales != 0]), kind="stable")
    ]
    for iteration in range(COORDINATE_DESCENT_PASSES if len(feature_order) else 0):
        for feature in (
            feature_order
            if iteration % 4 == 0
            else feature_order[coefficients[feature_order] != 0]
        ):
            (rows, counts), scale, old_coef = (
                columns[feature],
                scales[feature],
                coefficients[feature],
            )
            values = scale * counts
            fitted = sigmoid(log_odds[rows])
            curvature = (values**2 * fitted * (1 - fitted)).sum()
            linear_term = (
                curvature * old_coef - (values * (fitted - labels[rows])).sum()
            )
            new_coef = (
                np.sign(linear_term)
                * max(abs(linear_term) - L1_PENALTY, 0)
                / (curvature + L2_PENALTY)
            )
            step = min(max(new_coef - old_coef, -1 / abs(scale)), 1 / abs(scale))
            coefficients[feature] += step
            log_odds[rows] += step * values
        fitted = sigmoid(log_odds)
        step = np.clip((labels - fitted).sum() / (fitted @ (1 - fitted) + 1e-9), -1, 1)
        bias, log_odds = bias + step, log_odds + step
    return coefficients, float(bias)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_chars: int = 50_000_000,
    ngrams: int = 2_048,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on a random sample of untruncated labelled texts, up to ``max_rows`` rows and ``max_chars`` characters.

    Spark counts the sample's n-grams and selects the ``ngrams`` most discriminative. The regression then needs two
    bits per text and n-gram. Null labels are ignored. If either class is missing, every text scores the smoothed
    fraction of toxic examples, which is 1/3 for an empty sample.
    """
    examples = labelled_sample(
        documents, labels, label, max_rows, max_chars, id_column, text
    )
    vocabulary, ratios = _log_count_ratios(examples, ngrams)
    counts = map_texts(
        lambda text: _pack_counts(vocabulary.counts_in(text)), "binary", "text"
    )
    rows = sorted(examples.select("draw", "label", counts.alias("counts")).collect())
    columns = _unpack_sparse_columns([row.counts for row in rows], len(ratios))
    coefficients, bias = _fit_elastic_net(
        columns, ratios, np.array([row.label for row in rows], float)
    )
    nonzero = coefficients != 0
    return ToxicityModel(
        NgramSet(vocabulary.hashes[nonzero]), (coefficients * ratios)[nonzero], bias
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity probability, from 0 to 1. Requires no shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty texts are scored from
    the model's bias alone.
    """
    return documents.withColumn("score", map_texts(model.score, "double", text))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    return held_out_scores(
        spark,
        data_dir,
        fit_toxicity,
        score_toxicity,
        folds=5,
        fold=0,
        threshold=threshold,
    )
