"""Exact descriptive statistics, including quartiles, for groups of any size.

A series is a table ``(by..., value, n)``, where ``value`` is a finite double with frequency ``n``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.expressions import to_named_columns
from foliomill.functions.numbers import log_bucket, is_finite
from foliomill.operators.joins import join_group_summary
from foliomill.session import get_in_memory_limit
from foliomill.sources.scratch import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Buckets per power of two in each pass. A final-pass bucket holds at most 2^15 distinct doubles.
_RESOLUTIONS = (2**5, 2**16, 2**27, 2**38)
# Clamp values outside the brackets to the next lower bound, or to the final upper bound.
_CLAMP_TO_BRACKETS_SQL = """CASE
    WHEN value <= _q1_to THEN greatest(value, _q1_from)
    WHEN value <= _median_to THEN greatest(value, _median_from)
    ELSE least(greatest(value, _q3_from), _q3_to) END"""


def single_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Convert ``column`` to a series with one row per finite value, keeping duplicates."""
    series = df.select(
        *by, F.col(column).cast("double").alias("value"), F.lit(1).alias("n")
    )
    return series.filter(is_finite(F.col("value")))


def value_counts(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``column`` into a series with one row per distinct finite value in each group.

    ``sums`` maps output column names to expressions to sum alongside the count.
    """
    extra_sums = [F.sum(expr).alias(name) for name, expr in (sums or {}).items()]
    value = F.col(column).cast("double")
    return (
        df.filter(is_finite(value))
        .groupBy(*by, value.alias("value"))
        .agg(F.count("*").alias("n"), *extra_sums)
    )


def summarise(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute descriptive statistics for each group of a materialized ``series``.

    Returns ``n_values``, ``n_rows``, ``mean``, sample ``stddev``, ``minimum``, the linearly
    interpolated ``q1``, ``median`` and ``q3``, ``maximum``, and the sum of each additional column.

    Spark's exact percentile holds a group's distinct values in one task's memory, so the series
    is first pre-aggregated to a bounded number of rows with the same statistics.
    """
    extra_cols = [name for name in series.columns if name not in (*by, "value", "n")]
    clamped = _clamp_to_brackets(series, by)
    extra_sums = [F.sum(name).alias(name) for name in extra_cols]
    preaggregated = clamped.groupBy(*by, "_moved").agg(
        *to_named_columns(
            n="sum(n)",
            n_rows="count(*)",
            mean="max(_mean)",
            scatter="sum(n * (value - _mean) * (value - _mean))",
            minimum="min(value)",
            maximum="max(value)",
        ),
        *extra_sums,
    )
    quartiles_sql = f"percentile(_moved, array{tuple(_QUARTILES.values())}, n)"
    statistics = to_named_columns(
        n_values="sum(n)",
        n_rows="sum(n_rows)",
        mean="max(mean)",
        stddev="sqrt(try_divide(sum(scatter), sum(n) - 1))",
        minimum="min(minimum)",
        **{name: f"{quartiles_sql}[{index}]" for index, name in enumerate(_QUARTILES)},
        maximum="max(maximum)",
    )
    return (
        preaggregated.groupBy(*by)
        .agg(*statistics, *extra_sums)
        .filter(F.col("n_rows") > 0)
    )


def _clamp_to_brackets(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group's ``_mean`` and ``_moved``, a clamped, low-cardinality copy of ``value``.

    Each quartile is bracketed by an interval that is narrowed until it contains few rows. Values
    outside are clamped to a bracket boundary, which preserves their order and the quartiles.
    """
    max_rows = get_in_memory_limit(series.sparkSession)
    clamped = series.withColumn("_moved", F.col("value"))
    for resolution in _RESOLUTIONS:
        brackets = materialize(_compute_quartile_brackets(clamped, by, resolution))
        clamped = join_group_summary(series, brackets, by).withColumn(
            "_moved", F.expr(_CLAMP_TO_BRACKETS_SQL)
        )
        if brackets.filter(F.col("_undecided") > max_rows).isEmpty():
            break
    return clamped


def _compute_quartile_brackets(
    series: DataFrame, by: Sequence[str], resolution: int
) -> DataFrame:
    """Compute each group's mean, quartile bracket bounds and number of unresolved rows."""
    group_window = Window.partitionBy(*by)
    histogram = (
        series.groupBy(*by, log_bucket(F.col("_moved"), resolution).alias("_band"))
        .agg(
            *to_named_columns(
                n="sum(n)",
                value_sum="sum(n * value)",
                low="min(_moved)",
                high="max(_moved)",
                unmoved_rows="count_if(_moved = value)",
            )
        )
        .withColumns(
            {
                "through": F.sum("n").over(group_window.orderBy("_band")),
                "total": F.sum("n").over(group_window),
            }
        )
    )
    quartile_filters = {
        name: f"(total - 1) * {quantile}D BETWEEN through - n - 1 AND through"
        for name, quantile in _QUARTILES.items()
    }
    any_quartile_filter = " OR ".join(quartile_filters.values())
    return histogram.groupBy(*by).agg(
        *to_named_columns(
            _mean="sum(value_sum) / sum(n)",
            _undecided=f"sum(unmoved_rows) FILTER (WHERE low < high AND ({any_quartile_filter}))",
            **{
                f"_{name}_from": f"min(low) FILTER (WHERE {condition})"
                for name, condition in quartile_filters.items()
            },
            **{
                f"_{name}_to": f"max(high) FILTER (WHERE {condition})"
                for name, condition in quartile_filters.items()
            },
        )
    )
