"""Exact descriptive statistics for the OCR metrics, computed over every row of a metrics table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.numbers import finite, is_finite
from foliomill.operators.joins import join_lookup
from foliomill.operators.metrics import word_proportions
from foliomill.operators.ranking import with_ranks
from foliomill.operators.summaries import summarise, value_counts
from foliomill.schemas import ACCURACY_COLUMN, METRIC_COLUMNS
from foliomill.sources.scratch import materialize

_MEASURES = (
    *(name for name in METRIC_COLUMNS if name != ACCURACY_COLUMN),
    "suspicious_pct",
)


def _unpivot_columns(
    columns: Sequence[str],
    label_col: str,
    build_fields: Callable[[Column], list[Column]],
) -> Column:
    """Return a generator expression that unpivots ``columns`` into one row each.

    Each row holds the column name in ``label_col``, plus the result of calling ``build_fields`` on
    the column cast to double.
    """
    structs = [
        F.struct(
            F.lit(name).alias(label_col), *build_fields(F.col(name).cast("double"))
        )
        for name in columns
    ]
    return F.inline(F.array(*structs))


def metrics_profile(metrics: DataFrame) -> DataFrame:
    """Compute the missing-value count, spread and exact quartiles of each metric."""
    values = metrics.select(
        _unpivot_columns(METRIC_COLUMNS, "figure", lambda v: [v.alias("value")])
    )
    missing_counts = metrics.select(
        _unpivot_columns(
            METRIC_COLUMNS,
            "figure",
            lambda v: [(F.count("*") - F.count(finite(v))).alias("n_missing")],
        )
    )
    counts = materialize(value_counts(values, "value", ["figure"]))
    summary = summarise(counts, ["figure"]).withColumnRenamed("n_rows", "n_distinct")
    stat_cols = summary.drop("figure", "n_values").columns
    return (
        missing_counts.join(summary, "figure", "left")
        .fillna(0, ["n_values", "n_distinct"])
        .select("figure", "n_values", "n_missing", *stat_cols)
    )


def accuracy_correlations(metrics: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between accuracy and every other metric.

    Includes ``suspicious_pct``. Only complete rows with a positive word count are used.
    """
    complete_rows = metrics.dropna(subset=list(METRIC_COLUMNS)).filter(
        is_finite(F.col(ACCURACY_COLUMN)) & (F.col("word_count") > 0)
    )
    pages = word_proportions(complete_rows).select(
        F.col(ACCURACY_COLUMN).cast("double").alias("accuracy"), *_MEASURES
    )
    # Null out Pearson where Spearman is null: ranks detect a constant column exactly, whereas a
    # floating-point variance may not.
    return (
        _pearson_correlations(pages)
        .join(_spearman_correlations(pages), "measure", "left")
        .withColumn("pearson", F.when(F.isnotnull("spearman"), F.col("pearson")))
    )


def _pearson_correlations(pages: DataFrame) -> DataFrame:
    def build_aggregates(measure: Column) -> list[Column]:
        stddev_product = F.stddev_pop(measure) * F.stddev_pop("accuracy")
        pearson = F.try_divide(F.covar_pop(measure, "accuracy"), stddev_product)
        return [F.count("*").alias("n_pages"), pearson.alias("pearson")]

    return pages.select(_unpivot_columns(_MEASURES, "measure", build_aggregates))


def _spearman_correlations(pages: DataFrame) -> DataFrame:
    """Compute Spearman coefficients, assigning tied values their average rank.

    Only the accuracy ranks are joined to the pages. They are summed per distinct value of each
    measure, and those values are then ranked, which avoids joining all pages once per measure.
    """
    centred_rank = F.expr("before + (n - total) / 2")
    accuracy_ranks = with_ranks(value_counts(pages, "accuracy")).select(
        F.col("value").alias("accuracy"), centred_rank.alias("y")
    )
    values = join_lookup(pages, materialize(accuracy_ranks), ["accuracy"]).select(
        "y", _unpivot_columns(_MEASURES, "measure", lambda v: [v.alias("value")])
    )
    sums = {"y": F.col("y"), "yy": F.expr("y * y")}
    counts = materialize(value_counts(values, "value", ["measure"], sums))
    return (
        with_ranks(counts, ["measure"])
        .withColumn("x", centred_rank)
        .groupBy("measure")
        .agg(
            F.expr("try_divide(sum(x * y), sqrt(sum(n * x * x) * sum(yy))) AS spearman")
        )
    )
