"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A text's strength is a weighted sum of its features, and one text is preferred to another with
probability ``sigmoid(strength - other strength)``. The weights minimise the logistic loss over the
feature differences of preference pairs. Strengths are relative, so classification needs a
threshold: either a quantile of the corpus's strengths, or the strength that best separates positive
from negative examples. Strength depends only on the text, and nulls are treated as empty.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.columns import sigmoid, text_or_empty
from foliomill.llm.kernels import style
from foliomill.llm.optimize import minimise
from foliomill.llm.tasks import map_column

# Histogram bins per unit of strength. Quantiles are exact at this resolution, and the number of
# bins is bounded because the features are.
_STEPS_PER_UNIT = 64


@dataclass(frozen=True)
class Preferences:
    """Feature matrices of preferred and non-preferred texts, with pairs of row indices."""

    better: np.ndarray
    worse: np.ndarray
    pairs: np.ndarray

    @classmethod
    def from_pairs(cls, pairs: DataFrame, max_pairs: int = 20_000) -> "Preferences":
        """Build from the ``max_pairs`` ``(better, worse)`` text pairs with the lowest hashes."""
        better, worse = _sample_features(pairs, ["better", "worse"], max_pairs)
        return cls(better, worse, np.tile(np.arange(len(better)), (2, 1)))

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        label: str,
        text: str = "text",
        max_per_label: int = 10_000,
        min_pairs_per_text: int = 8,
    ) -> "Preferences":
        """Pair texts labelled 1 (preferred) and 0, each at least ``min_pairs_per_text`` times.

        Samples the ``max_per_label`` distinct texts with the lowest hashes for each label. Other
        labels and nulls are ignored. No pairs are produced unless both labels are present.
        """
        [better], [worse] = (
            _sample_features(
                docs.filter(F.col(label).cast("int") == value), [text], max_per_label
            )
            for value in (1, 0)
        )
        sizes = np.array([[len(better)], [len(worse)]])
        n_pairs = min_pairs_per_text * sizes.max() if sizes.all() else 0
        indices = np.stack(
            [np.arange(n_pairs), np.random.default_rng(0).permutation(n_pairs)]
        )
        return cls(better, worse, indices % np.maximum(sizes, 1))


@dataclass(frozen=True)
class Threshold:
    """The minimum ``strength`` to keep, and the fraction (``quantile``) of texts below it."""

    strength: float
    quantile: float


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, preferences: Preferences, ridge: float = 1e-6) -> "Ranker":
        """Fit the weights to ``preferences``. With no pairs, all weights are 0 and texts tie."""
        better, worse, (winners, losers) = (
            preferences.better,
            preferences.worse,
            preferences.pairs,
        )
        n_pairs = max(len(winners), 1)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margin = (better @ weights)[winners] - (worse @ weights)[losers]
            residual = np.exp(-np.logaddexp(0, margin)) / n_pairs
            gradient = (
                np.bincount(losers, residual, len(worse)) @ worse
                - np.bincount(winners, residual, len(better)) @ better
            )
            loss = np.logaddexp(0, -margin).sum() / n_pairs
            return loss + ridge / 2 * (weights @ weights), gradient + ridge * weights

        return cls(
            tuple(
                minimise(loss_and_gradient, style.N_FEATURES, tolerance=1e-7).tolist()
            )
        )

    def strength(self, spark: SparkSession, text: str = "text") -> Column:
        """Return the strength of each value in the ``text`` column."""
        texts = text_or_empty(text)
        return map_column(spark, texts, style.strengths, "double", weights=self.weights)

    def cut_at(self, docs: DataFrame, quantile: float, text: str = "text") -> Threshold:
        """Return the threshold rejecting as many ``docs`` as ``quantile`` allows. Ties are kept."""
        if not 0 <= quantile <= 1:
            raise ValueError("a quantile lies between 0 and 1")
        bin_starts, cdf = self._distribution(docs, text)
        bin_idx = np.searchsorted(cdf, quantile, "right") - 1
        return Threshold(
            float(np.append(bin_starts, math.inf)[bin_idx]), float(cdf[bin_idx])
        )

    def cut_between(
        self, docs: DataFrame, preferences: Preferences, text: str = "text"
    ) -> Threshold:
        """Return the threshold that best separates preferred from non-preferred texts.

        ``docs`` is only used to compute the rejected quantile. With no pairs, nothing is rejected.
        """
        if not preferences.pairs.size:
            return Threshold(-math.inf, 0.0)
        bin_starts, cdf = self._distribution(docs, text)
        better, worse = (
            np.sort(x @ self.weights) for x in (preferences.better, preferences.worse)
        )
        strength = (
            round(_find_best_threshold(better, worse) * _STEPS_PER_UNIT)
            / _STEPS_PER_UNIT
        )
        return Threshold(strength, float(cdf[np.searchsorted(bin_starts, strength)]))

    def cut_by_labels(
        self, docs: DataFrame, label: str, text: str = "text"
    ) -> Threshold:
        """Return the threshold that misclassifies the fewest distinct texts labelled 1 or 0.

        Ties resolve to the midpoint of the widest gap. Unlike a fixed quantile, this rejects almost
        nothing from an already clean corpus. Nothing is rejected unless both labels are present.
        """
        df = docs.select(
            F.col(label).cast("int").alias("label"), F.col(text).alias("text")
        )
        digest = F.xxhash64(text_or_empty("text")).alias("digest")
        histogram_df = (
            df.filter("label IN (0, 1)")
            .select(self._step(docs.sparkSession, "text"), "label", digest)
            .groupBy("step", "label")
            .agg(F.count_distinct("digest"))
        )
        bins, labels, counts = (
            np.array(histogram_df.collect(), np.int64).reshape(-1, 3).T
        )
        if len(set(labels)) < 2:
            return Threshold(-math.inf, 0.0)
        bins, bin_indices = np.unique(bins, return_inverse=True)
        n_pos_below, n_neg_below = (
            np.append(
                0, np.cumsum(np.bincount(bin_indices, counts * (labels == value)))
            )
            for value in (1, 0)
        )
        bounds = np.concatenate(
            [bins[:1] - _STEPS_PER_UNIT, bins, bins[-1:] + _STEPS_PER_UNIT]
        )
        best = np.lexsort((-np.diff(bounds), n_pos_below - n_neg_below))[0]
        strength = (bounds[best] + 1 + bounds[best + 1]) // 2 / _STEPS_PER_UNIT
        return Threshold(
            float(strength), float((n_pos_below + n_neg_below)[best] / counts.sum())
        )

    def score(
        self,
        docs: DataFrame,
        threshold: Threshold,
        text: str = "text",
        at_cut: float = 0.5,
    ) -> DataFrame:
        """Add or replace ``score``, a sigmoid of strength equal to ``at_cut`` at the threshold."""
        margin = self.strength(docs.sparkSession, text) - threshold.strength
        return docs.withColumn(
            "score", sigmoid(margin + math.log(at_cut / (1 - at_cut)))
        )

    def keep_strong(
        self, docs: DataFrame, threshold: Threshold, text: str = "text"
    ) -> DataFrame:
        """Filter ``docs`` to rows at or above the threshold, evaluating each independently."""
        return docs.filter(self.strength(docs.sparkSession, text) >= threshold.strength)

    def _step(self, spark: SparkSession, text: str) -> Column:
        return F.floor(self.strength(spark, text) * _STEPS_PER_UNIT).alias("step")

    def _distribution(
        self, docs: DataFrame, text: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return non-empty bins' lower edges and the fraction of ``docs`` below each, then 1."""
        strength_bin = self._step(docs.sparkSession, text)
        histogram = sorted(docs.select(strength_bin).groupBy("step").count().collect())
        bins, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        return bins / _STEPS_PER_UNIT, np.append(0, np.cumsum(counts)) / max(
            counts.sum(), 1
        )


def _find_best_threshold(better: np.ndarray, worse: np.ndarray) -> float:
    """Return the midpoint of the widest gap among those with the fewest misclassifications."""
    values = np.unique(np.concatenate([better, worse]))
    bounds = np.append(values[0] - 1, values)
    errors = np.searchsorted(better, values) - np.searchsorted(worse, values)
    best = np.lexsort((-np.diff(bounds), errors))[0]
    return (bounds[best] + bounds[best + 1]) / 2


def _sample_features(
    df: DataFrame, text_cols: list[str], limit: int
) -> list[np.ndarray]:
    """Return features per text column for the ``limit`` distinct rows with the lowest hashes."""
    spark = df.sparkSession
    df = df.select(
        *[text_or_empty(name).alias(f"text{n}") for n, name in enumerate(text_cols)]
    )
    rank = F.xxhash64(*df.columns).alias("rank")
    cutoff = (
        df.select(rank)
        .distinct()
        .orderBy("rank")
        .limit(limit)
        .agg(F.max("rank"))
        .first()[0]
    )
    vectors = [
        map_column(spark, F.col(name), style.feature_lists, "array<float>").alias(name)
        for name in df.columns
    ]
    sample_df = (
        df.filter(rank <= F.lit(cutoff)).select(rank, *vectors).dropDuplicates(["rank"])
    )
    return [
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, style.N_FEATURES)
        .astype(float)
        for column in sample_df.toArrow().sort_by("rank").columns[1:]
    ]
