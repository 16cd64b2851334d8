"""Histograms and density curves as DataFrames, for a single series or per group.

Values are cast to double; null, NaN and infinite values are excluded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.expressions import to_named_columns
from foliomill.operators.joins import join_group_summary, null_safe_join
from foliomill.operators.summaries import single_values, summarise, value_counts
from foliomill.sources.scratch import materialize

MAX_BINS = 50
GRID_POINTS = 100
MIN_DENSITY = 1e-12

# Taylor series terms for a density accurate to about 12 digits and well within 1%, respectively.
EXACT_TERMS = 21
PLOTTING_TERMS = 11

# Cell width and the distance beyond which a kernel is treated as zero, in units of bandwidth.
_CELL_WIDTH = 0.5
_KERNEL_CUTOFF = 11


def histogram(
    df: DataFrame,
    column: str,
    bins: int | None = None,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``(by..., bin, lo, hi, n, density)`` for equal-width bins, including empty bins.

    By default the Freedman-Diaconis rule chooses up to 50 bins. The last bin includes the maximum,
    and a constant series spans its value ± 0.5. ``sums`` names additional columns to sum per bin.
    ``df`` is scanned once.
    """
    if bins is not None and bins < 1:
        raise ValueError("a histogram needs at least one bin")
    counts = materialize(value_counts(df, column, by, sums))
    layouts = materialize(
        _with_bin_layout(summarise(counts.select(*by, "value", "n"), by), bins)
    )
    return _build_histogram_bins(
        join_group_summary(counts, layouts, by), layouts, by, list(sums or ())
    )


def kernel_density(
    df: DataFrame,
    column: str,
    grid_size: int = GRID_POINTS,
    by: Sequence[str] = (),
    terms: int = EXACT_TERMS,
) -> DataFrame:
    """Return a Gaussian KDE as ``(by..., i, x, density)`` at ``grid_size`` evenly spaced points.

    The bandwidth follows Scott's rule and the grid extends three bandwidths beyond the data range.
    A series with fewer than two distinct values has no curve. ``df`` is scanned twice, and only
    aggregates are shuffled.
    """
    if grid_size < 2:
        raise ValueError("a density curve needs at least two points")
    values = single_values(df, column, by)
    summary_aggs = to_named_columns(
        n_values="count(*)",
        stddev="stddev_samp(value)",
        minimum="min(value)",
        maximum="max(value)",
    )
    layouts = materialize(_with_grid(values.groupBy(*by).agg(*summary_aggs), grid_size))
    return _evaluate_density(
        join_group_summary(values, layouts, by), layouts, by, grid_size, terms
    )


def distribution_layers(
    df: DataFrame, column: str, by: Sequence[str] = (), count_first: bool = True
) -> DataFrame:
    """Return the data for a distribution plot as ``(by..., layer, i, x, density)``.

    Layer ``hist`` has the bars of :func:`histogram`, with ``x`` at their centres, and layer
    ``kde`` has the curve of :func:`kernel_density`.

    With ``count_first``, ``df`` is scanned once and pre-aggregated into value counts. Disable it
    for a materialized table with high-cardinality values, which is then scanned a few times but
    not shuffled.
    """
    if count_first:
        values = materialize(value_counts(df, column, by))
    else:
        values = single_values(df, column, by)
    layouts = materialize(
        _with_grid(_with_bin_layout(summarise(values, by)), GRID_POINTS)
    )
    values_with_layout = join_group_summary(values, layouts, by)
    bars = _build_histogram_bins(values_with_layout, layouts, by).select(
        *by, *to_named_columns(layer="'hist'", i="bin", x="(lo + hi) / 2"), "density"
    )
    curve = _evaluate_density(values_with_layout, layouts, by, GRID_POINTS, EXACT_TERMS)
    return bars.unionByName(curve.withColumn("layer", F.lit("kde")))


def _with_bin_layout(summary: DataFrame, bins: int | None = None) -> DataFrame:
    """Add each group's bin count ``k`` and its histogram's ``left_edge`` and total ``span``."""
    freedman_diaconis_bins = (
        "try_divide(maximum - minimum, 2 * (q3 - q1) / pow(n_values, 1 / 3))"
    )
    default_bins = f"ceil(least(coalesce({freedman_diaconis_bins}, floor(sqrt(n_values))), {MAX_BINS}))"
    return summary.selectExpr(
        "*",
        f"int({bins or default_bins}) AS k",
        "if(minimum = maximum, minimum - 0.5, minimum) AS left_edge",
        "if(minimum = maximum, 1, maximum - minimum) AS span",
    )


def _build_histogram_bins(
    values_with_layout: DataFrame,
    layouts: DataFrame,
    by: Sequence[str],
    sums: Sequence[str] = (),
) -> DataFrame:
    bin_index = F.expr(
        "int(least(k - 1, floor((value - left_edge) * k / span))) AS bin"
    )
    bin_totals = values_with_layout.groupBy(*by, bin_index).agg(
        *[F.sum(c).alias(c) for c in ("n", *sums)]
    )
    all_bins = layouts.selectExpr("*", "explode(sequence(0, k - 1)) AS bin")
    bin_cols = to_named_columns(
        lo="left_edge + bin * span / k",
        hi="left_edge + (bin + 1) * span / k",
        n="n",
        density="n / (n_values * (span / k))",
    )
    return (
        null_safe_join(all_bins, bin_totals, [*by, "bin"], "left")
        .fillna(0, ["n", *sums])
        .select(*by, "bin", *bin_cols, *sums)
    )


def _with_grid(summary: DataFrame, grid_size: int) -> DataFrame:
    """Add the bandwidth ``h`` (null without variance) and the grid's ``first_x`` and ``step``."""
    return summary.selectExpr(
        "*",
        "if(minimum < maximum AND stddev > 0, stddev * pow(n_values, -1 / 5), NULL) AS h",
    ).selectExpr(
        "*",
        "minimum - 3 * h AS first_x",
        f"(maximum - minimum + 6 * h) / {grid_size - 1} AS step",
    )


def _cell_moments(
    values_with_layout: DataFrame, by: Sequence[str], terms: int
) -> DataFrame:
    """Aggregate values into narrow cells, each with the sums ``m<k>`` of ``u^k exp(-u²/2)``.

    ``u`` is a value's offset from its cell's ``centre``, and ``stride`` is the grid step. All
    three are in units of bandwidth.
    """
    moments = to_named_columns(
        **{f"m{k}": f"sum(weight{' * u' * k})" for k in range(terms)}
    )
    return (
        values_with_layout.dropna(subset="h")
        .select(
            *by,
            "n",
            *to_named_columns(position="(value - first_x) / h", stride="step / h"),
        )
        .selectExpr("*", f"rint(position / {_CELL_WIDTH}) * {_CELL_WIDTH} AS centre")
        .selectExpr("*", "position - centre AS u")
        .selectExpr("*", "n * exp(-u * u / 2) AS weight")
        .groupBy(*by, "centre", "stride")
        .agg(*moments)
    )


def _evaluate_density(
    values_with_layout: DataFrame,
    layouts: DataFrame,
    by: Sequence[str],
    grid_size: int,
    terms: int,
) -> DataFrame:
    """Sum the kernels using the improved fast Gauss transform (Yang et al., 2003).

    For a point at distance ``z`` from a cell's centre, ``exp(-(z-u)²/2)`` is ``exp(-z²/2)`` times
    ``exp(-u²/2)`` times the Taylor series of ``exp(zu)``. A cell's moments therefore summarise all
    of its values, so each value is processed once rather than once per grid point.
    """
    series = f"m{terms - 1}"
    for k in reversed(range(1, terms)):
        series = f"m{k - 1} + z * (1 / {k}) * ({series})"
    first_index = f"int(greatest(floor((centre - {_KERNEL_CUTOFF}) / stride), 0))"
    last_index = (
        f"int(least(floor((centre + {_KERNEL_CUTOFF}) / stride), {grid_size - 1}))"
    )
    kernel_sums = (
        _cell_moments(values_with_layout, by, terms)
        .selectExpr("*", f"explode(sequence({first_index}, {last_index})) AS i")
        .selectExpr("*", "i * stride - centre AS z")
        .groupBy(*by, "i")
        .agg(F.expr(f"sum(exp(-z * z / 2) * ({series})) AS kernel_sum"))
    )
    points = layouts.dropna(subset="h").selectExpr(
        "*", f"explode(sequence(0, {grid_size - 1})) AS i"
    )
    density = "kernel_sum / (n_values * h * sqrt(2 * pi()))"
    return null_safe_join(points, kernel_sums, [*by, "i"], "left").select(
        *by,
        "i",
        *to_named_columns(
            x="first_x + i * step",
            density=f"if({density} >= {MIN_DENSITY}, {density}, 0)",
        ),
    )
