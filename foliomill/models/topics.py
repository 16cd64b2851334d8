"""Topic modelling of books by non-negative matrix factorisation (Lee and Seung, 1999).

The corpus is a sparse TF-IDF matrix of books by lexicon words, so OCR errors cannot form topics,
and common words are down-weighted rather than dropped. Both factors are DataFrames, with one row
per book or per word. They are updated alternately until convergence; only their Gram matrices,
with one row per topic, are collected to the driver.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.frames import top_n_per_group
from foliomill.operators.joins import join_lookup, choose_lookup_join
from foliomill.operators.words import explode_words, with_known_flag
from foliomill.shipping import task
from foliomill.sources.scratch import discard, materialize

_LABEL_WORDS = 8
_SOLVER_TOLERANCE = 1e-6


def extract_book_topics(
    pages: DataFrame,
    lexicon: DataFrame,
    n_topics: int = 10,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(identifier, topic, share, top_words)`` for each book's non-zero topics.

    A book's shares sum to 1, and ``top_words`` labels the topic. A book with no lexicon words gets
    one row with a null topic. Fitting stops when an iteration's relative improvement is at most
    ``tolerance``.
    """
    words = with_known_flag(explode_words(pages, "identifier", outer=True), lexicon)
    known_word = F.when(F.col("known"), F.col("word")).alias("word")
    word_counts = materialize(words.groupBy("identifier", known_word).count())
    books = word_counts.select("identifier").distinct()
    matrix = materialize(
        _compute_tf_idf(word_counts.filter(F.isnotnull("word")), books.count())
    )
    book_topics, topic_words = map(
        _explode_positive_weights, _factorise(matrix, n_topics, tolerance, seed)
    )

    ranked_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    topic_labels = F.broadcast(
        top_n_per_group(
            topic_words, ["topic"], [F.desc("weight"), "word"], _LABEL_WORDS
        )
        .groupBy("topic")
        .agg(F.array_join(ranked_words, " ").alias("top_words"))
    )
    return (
        books.join(book_topics, "identifier", "left")
        .join(topic_labels, "topic", "left")
        .selectExpr(
            "identifier", "topic", "coalesce(weight / total, 1D) AS share", "top_words"
        )
    )


def _compute_tf_idf(word_counts: DataFrame, n_books: int) -> DataFrame:
    """Return the TF-IDF matrix as ``(identifier, word, entry)``, L2-normalised per book."""
    idf = word_counts.groupBy("word").agg(
        F.log((n_books + 1) / F.count("*")).alias("idf")
    )
    weighted = join_lookup(word_counts, materialize(idf), ["word"]).select(
        "identifier", "word", (F.log1p("count") * F.col("idf")).alias("weight")
    )
    norms = weighted.groupBy("identifier").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    with_norms = join_lookup(weighted, materialize(norms), ["identifier"])
    return with_norms.selectExpr("identifier", "word", "weight / norm AS entry")


def _factorise(
    matrix: DataFrame, n_topics: int, tolerance: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the topic ``weights`` of each book and each word by alternating least squares."""
    initial_weights = [
        F.pow(F.xxhash64(F.lit(seed), F.lit(topic), "word") / 2.0**63, 4)
        for topic in range(n_topics)
    ]
    vocabulary = matrix.select("word").distinct()
    factors = {
        "word": materialize(vocabulary.withColumn("weights", F.array(*initial_weights)))
    }
    gram = _compute_gram_matrix(factors["word"], n_topics)
    join_fns = {}
    history = [0.0]
    while len(history) < 2 or history[-1] - history[-2] > tolerance * history[-1]:
        for fixed, target in (("word", "identifier"), ("identifier", "word")):
            if fixed not in join_fns:
                join_fns[fixed] = choose_lookup_join(factors[fixed])
            joined = join_fns[fixed](matrix, factors[fixed], [fixed])
            fitted = materialize(_update_factor(joined, target, gram))
            if target in factors:
                discard(factors[target])
            factors[target], fixed_gram, gram = (
                fitted,
                gram,
                _compute_gram_matrix(fitted, n_topics),
            )
        # At a least-squares solution, this equals the reduction in squared error.
        history.append((gram * fixed_gram).sum())

    rescaled_weights = F.zip_with(
        "weights", F.lit(np.sqrt(np.diag(gram))), lambda a, b: a * b
    )
    return (
        factors["identifier"].withColumn("weights", rescaled_weights),
        factors["word"],
    )


def _compute_gram_matrix(factor: DataFrame, n_topics: int) -> np.ndarray:
    """Return the Gram matrix: the dot products of all pairs of the factor's columns."""
    sum_exprs = [F.expr(f"sum(weight * weights[{other}])") for other in range(n_topics)]
    by_topic = factor.selectExpr("weights", "posexplode(weights) AS (topic, weight)")
    gram = np.zeros((n_topics, n_topics))
    for topic, *row in by_topic.groupBy("topic").agg(*sum_exprs).collect():
        gram[topic] = row
    return gram


def _update_factor(joined: DataFrame, key: str, gram: np.ndarray) -> DataFrame:
    """Solve for the non-negative ``weights`` of each ``key``, holding the other factor fixed."""
    sums_sql = ", ".join(f"sum(entry * weights[{topic}])" for topic in range(len(gram)))
    products = joined.groupBy(key).agg(F.expr(f"array({sums_sql}) AS weights"))
    return products.mapInArrow(
        task(_solve_nnls, gram=gram), f"{key} string, weights array<double>"
    )


def _solve_nnls(
    batches: Iterable[pa.RecordBatch], gram: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Find each row's best fit to ``x @ gram = products`` with ``x >= 0`` by coordinate descent."""
    for batch in batches:
        products = batch["weights"].flatten().to_numpy().reshape(-1, len(gram))
        x = np.zeros_like(products, order="F")
        improvement = np.inf
        while np.any(improvement > _SOLVER_TOLERANCE * (x * products).sum(axis=1)):
            improvement = 0
            for j in np.flatnonzero(np.diag(gram)):
                step = np.maximum(
                    (products[:, j] - x @ gram[:, j]) / gram[j, j], -x[:, j]
                )
                x[:, j] += step
                improvement += step * step * gram[j, j]
        weights = pa.FixedSizeListArray.from_arrays(x.ravel(), len(gram))
        yield batch.set_column(1, "weights", weights.cast(pa.list_(pa.float64())))


def _explode_positive_weights(factor: DataFrame) -> DataFrame:
    """Explode a factor to one row per positive ``weight``, with its ``topic`` and row ``total``."""
    return (
        factor.withColumn(
            "total", F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x)
        )
        .select("*", F.posexplode("weights").alias("index", "weight"))
        .filter("weight > 0")
        .withColumn("topic", F.col("index") + 1)
    )
