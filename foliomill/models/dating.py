"""Estimate the publication year of books from their vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.numbers import total
from foliomill.models.splits import assign_split
from foliomill.operators.joins import join_lookup
from foliomill.operators.words import explode_words
from foliomill.sources.scratch import materialize

# Fixed-point scale: weights are integer thousandths, so their sums do not depend on row order.
_UNIT = 1000
# Cap on the factor by which a single word is assumed to reduce the variance of a book's year.
_MAX_GAIN = 100


def estimate_years(pages: DataFrame) -> DataFrame:
    """Return ``(identifier, split, year, estimate)`` for each book whose text contains a letter.

    The estimate is a weighted average over the book's distinct words, each contributing the mean
    year of the ``train`` books that use it. A word's weight rises as the variance of those years
    falls, and is zero if it is no lower than the collection's. The collection's mean year is a
    prior with unit weight, so every book gets an estimate unless the training set is empty.
    """
    split = assign_split(F.col("year"), F.col("identifier"))
    text_pages = pages.filter(F.col("text").rlike(r"\p{L}"))
    book_words = materialize(explode_words(text_pages, "identifier", "year").distinct())
    books = book_words.select("identifier", split.alias("split"), "year").distinct()
    mean, variance = (
        books.filter("split = 'train'")
        .agg(F.round(F.avg("year"), 4), F.round(F.var_pop("year"), 4))
        .first()
    )
    if mean is None:
        return books.withColumn("estimate", F.lit(None).cast("double"))

    word_weights = materialize(
        _compute_word_weights(book_words.filter(split == "train"), variance)
    )
    estimate = (total("weighted_year") + _UNIT * mean) / (total("weight") + _UNIT)
    return (
        join_lookup(book_words, word_weights, ["word"], "left")
        .groupBy("identifier", "year")
        .agg(estimate.alias("estimate"))
        .select("identifier", split.alias("split"), "year", "estimate")
    )


def _compute_word_weights(book_words: DataFrame, overall_variance: float) -> DataFrame:
    """Return ``(word, weight, weighted_year)`` for words that are predictive of a book's year."""
    n, year_sum = F.count("*"), F.sum("year")
    mean = year_sum / n
    sum_squared_deviations = F.sum(F.col("year") * F.col("year")) - year_sum * mean
    # Smooth with one pseudo-observation at the overall variance so rare words don't look precise.
    variance = (sum_squared_deviations + overall_variance) / n
    gain = F.try_divide(F.lit(overall_variance), variance) - 1
    weight = F.floor(F.least("gain", F.lit(_MAX_GAIN)) ** 2 * _UNIT)
    return (
        book_words.groupBy("word")
        .agg(mean.alias("year"), gain.alias("gain"))
        .filter(F.col("gain") > 0)
        .withColumn("weight", weight)
        .selectExpr("word", "weight", "floor(weight * year) AS weighted_year")
    )
