"""Compute the data for the three standard OCR quality plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.distributions import (
    PLOTTING_TERMS,
    distribution_layers,
    kernel_density,
)
from foliomill.operators.metrics import word_proportions
from foliomill.schemas import ACCURACY_COLUMN

# The series of each plot, as a mapping from legend label to source column.
PLOTS = {
    "accuracy": {"Accuracy": ACCURACY_COLUMN},
    "word_count": {"All": "word_count", "Suspicious": "suspicious_word_count"},
    "word_proportion": {"Fine": "fine_pct", "Suspicious": "suspicious_pct"},
}


def _unpivot_series(
    metrics: DataFrame, plot_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(by..., figure, series, value)`` row per page and series of each plot."""
    entries = [
        F.struct(
            F.lit(plot_name).alias("figure"),
            F.lit(label).alias("series"),
            F.col(column).cast("double").alias("value"),
        )
        for plot_name in plot_names
        for label, column in PLOTS[plot_name].items()
    ]
    return word_proportions(metrics).select(*by, F.inline(F.array(*entries)))


def word_count_distributions(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute histograms and KDEs of total and suspicious words per page, binned separately."""
    return distribution_layers(
        _unpivot_series(metrics, ["word_count"], by), "value", [*by, "series"]
    )


def word_proportion_distributions(
    metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute histograms and KDEs of the fine and suspicious word percentages per page."""
    percentages = _unpivot_series(metrics, ["word_proportion"], by)
    return distribution_layers(percentages, "value", [*by, "series"], count_first=False)


def quality_distributions(metrics: DataFrame) -> DataFrame:
    """Compute histograms and KDEs for the series of all three plots in one scan of ``metrics``."""
    return distribution_layers(
        _unpivot_series(metrics, list(PLOTS)), "value", ["figure", "series"]
    )


def word_proportion_densities(metrics: DataFrame) -> DataFrame:
    """Compute only the KDEs of the fine and suspicious percentages, at plotting precision."""
    percentages = _unpivot_series(metrics, ["word_proportion"])
    return kernel_density(percentages, "value", by=["series"], terms=PLOTTING_TERMS)
