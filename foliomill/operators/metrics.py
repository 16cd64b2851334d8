"""Maintain the metrics table, to which each audit run appends rows stamped with ``audited_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.expressions import any_of, matching_condition_names
from foliomill.functions.numbers import floor_to_decade, finite, is_finite, percentage
from foliomill.functions.paths import publication_year
from foliomill.operators.frames import latest_rows, with_pushdown_barrier
from foliomill.schemas import ACCURACY_COLUMN, METRIC_COLUMNS, METRICS_SCHEMA

_COUNT_COLUMNS = (
    "character_count",
    "suspicious_character_count",
    "word_count",
    "suspicious_word_count",
)


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Select the ten schema columns and deduplicate. Equal metrics at different paths are kept."""
    return metrics.select(*METRICS_SCHEMA.names).distinct()


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def word_proportions(metrics: DataFrame) -> DataFrame:
    """Add ``fine_pct`` and ``suspicious_pct`` as unclamped percentages of a page's word count.

    Both are 0 if the page has no words or either count is null.
    """
    word_count = F.col("word_count").cast("double")
    suspicious_count = F.col("suspicious_word_count").cast("double")
    return metrics.withColumns(
        {
            "fine_pct": percentage(word_count - suspicious_count, word_count),
            "suspicious_pct": percentage(suspicious_count, word_count),
        }
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest row per page, with ``first_audited_at`` and the run count ``n_runs``."""
    latest_row = F.max_by(F.struct(*metrics.drop("file_name").columns), "audited_at")
    # collect_set holds one entry per run regardless of duplicates, and avoids a second shuffle.
    n_runs = F.size(F.collect_set("audited_at")).cast("bigint")
    return (
        metrics.groupBy("file_name")
        .agg(
            latest_row.alias("newest"),
            F.min("audited_at").alias("first"),
            n_runs.alias("n_runs"),
        )
        .selectExpr("file_name", "newest.*", "first AS first_audited_at", "n_runs")
    )


def with_year(metrics: DataFrame) -> DataFrame:
    """Add ``year`` and ``decade`` parsed from the page's path; both are null for undated issues."""
    dated = with_pushdown_barrier(
        metrics.withColumn("year", publication_year(F.col("file_name"))), "year"
    )
    return dated.withColumn("decade", floor_to_decade(F.col("year")))


def filter_dated_rows(metrics: DataFrame) -> DataFrame:
    """Keep the rows whose path contains a publication year, adding ``year`` and ``decade``."""
    return with_year(metrics).filter(F.isnotnull("year"))


def current_pages(metrics: DataFrame) -> DataFrame:
    """Return the latest row per page, with its ``accuracy`` as a double."""
    latest = latest_rows(metrics, ["file_name"], ["audited_at"])
    return latest.withColumn("accuracy", F.col(ACCURACY_COLUMN).cast("double"))


def latest_pages_with_accuracy(metrics: DataFrame) -> DataFrame:
    """Return each page's latest row if it has a positive word count and a finite accuracy."""
    return current_pages(metrics).filter(
        is_finite(F.col("accuracy")) & (F.col("word_count") > 0)
    )


def split_by_validity(metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into ``(valid, invalid)`` rows. Invalid rows list failed checks in ``broken_rules``."""
    accuracy = F.col(ACCURACY_COLUMN)
    rules = {
        "missing_figure": any_of(map(F.isnull, METRIC_COLUMNS)) | F.isnan(accuracy),
        "accuracy_range": ~F.isnan(accuracy) & ~accuracy.between(0, 100),
        "negative_count": F.least(*_COUNT_COLUMNS) < 0,
        "suspicious_words": F.expr("suspicious_word_count > word_count"),
        "suspicious_characters": F.expr("suspicious_character_count > character_count"),
        "words_exceed_characters": F.expr("word_count > character_count"),
        "scan_size": F.least("width", "height", "xdpi", "ydpi") <= 0,
    }
    is_invalid = any_of(rules.values())
    invalid_df = metrics.filter(is_invalid).withColumn(
        "broken_rules", matching_condition_names(rules)
    )
    return metrics.filter(~is_invalid), invalid_df


def reaudit_changes(metrics: DataFrame) -> DataFrame:
    """Return one row for each page audit whose metrics differ from the page's previous audit."""
    # Deduplicate first so that the window sees at most one row per page and run.
    runs = metrics.select(*METRICS_SCHEMA.names, "audited_at").dropDuplicates(
        ["file_name", "audited_at"]
    )
    page_window = Window.partitionBy("file_name").orderBy("audited_at")
    previous = F.col("previous")
    changed_metrics = matching_condition_names(
        {name: ~F.col(name).eqNullSafe(previous[name]) for name in METRIC_COLUMNS}
    )
    accuracy_gain = finite(
        F.col(ACCURACY_COLUMN).cast("double") - previous[ACCURACY_COLUMN].cast("double")
    )
    return (
        runs.withColumn(
            "previous", F.lag(F.struct("audited_at", *METRIC_COLUMNS)).over(page_window)
        )
        .filter(previous.isNotNull())
        .select(
            "file_name",
            "audited_at",
            previous["audited_at"].alias("previous_at"),
            F.array_join(changed_metrics, ",").alias("changed_figures"),
            accuracy_gain.alias("accuracy_gain"),
        )
        .filter(F.col("changed_figures") != "")
    )
