"""Queries over stored audit results: the tables ``page_metrics`` and ``metrics_csv``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.jobs.metrics import (
    CoverageLog,
    analyse_exports,
    export_metrics,
    validate_metrics,
)
from foliomill.models import accuracy, clusters, mixture
from foliomill.operators import (
    distributions,
    figures,
    metrics,
    profiles,
    quality,
    sketches,
)
from foliomill.schemas import ACCURACY_COLUMN, METRICS_SCHEMA
from foliomill.sources.metrics import read_metrics_csv, write_metrics
from foliomill.sources.scratch import scratch_folder
from foliomill.sources.tables import read_table, replace_table
from foliomill.sources.unpacking import unpack_files


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_metrics")


def _unpack_exports(spark: SparkSession, data_dir: str) -> str:
    exports_df = read_table(spark, data_dir, "metrics_csv")
    # Hash the file names, since Spark skips some names and treats others as compressed files.
    safe_name = F.concat(F.sha2("export_name", 256), F.lit(".csv"))
    return unpack_files(exports_df.withColumn("file_name", safe_name))


def metrics_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed metrics DataFrame."""
    return read_metrics_csv(spark, _unpack_exports(spark, data_dir))


def metrics_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metrics as CSV files with a row index and read them back."""
    export_dir = f"{scratch_folder(spark, 'export')}/csv"
    export_metrics(_runs(spark, data_dir), export_dir)
    return read_metrics_csv(spark, export_dir, keep_index=True, multiline=True)


def quality_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and KDEs of accuracy, word counts and word proportions from CSV exports."""
    return analyse_exports(spark, _unpack_exports(spark, data_dir))


def metrics_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the output of overlapping audit runs, then write and return the table."""
    table_path = f"{scratch_folder(spark, 'metrics')}/distinct"
    return write_metrics(
        metrics.deduplicate_metrics(_runs(spark, data_dir)), table_path
    )


def metrics_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the latest metrics for each page."""
    table_path = f"{scratch_folder(spark, 'metrics')}/latest"
    return replace_table(metrics.latest_metrics(_runs(spark, data_dir)), table_path)


def metrics_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows, ordered by path and audit timestamp."""
    preview_df = metrics.preview(
        _runs(spark, data_dir), order_by=["file_name", "audited_at"]
    )
    return preview_df.select("position", *METRICS_SCHEMA.names)


def metrics_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid metrics and return their rule violations."""
    output_dir = scratch_folder(spark, "validation")
    return validate_metrics(
        _runs(spark, data_dir), f"{output_dir}/clean", f"{output_dir}/quarantine"
    )


def metrics_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing value counts, summary statistics and quartiles for each metric."""
    return profiles.metrics_profile(_runs(spark, data_dir))


def metrics_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between accuracy and each of the other metrics."""
    return profiles.accuracy_correlations(_runs(spark, data_dir))


def reaudit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose metrics changed between consecutive audits."""
    return metrics.reaudit_changes(_runs(spark, data_dir))


def word_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fine and suspicious word percentages for each audited page."""
    proportions_df = metrics.word_proportions(_runs(spark, data_dir))
    return proportions_df.select(
        "file_name", "audited_at", "fine_pct", "suspicious_pct"
    )


def accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of predicted word accuracy."""
    histogram_df = distributions.histogram(_runs(spark, data_dir), ACCURACY_COLUMN)
    return histogram_df.withColumnRenamed("n", "n_pages")


def accuracy_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) of predicted word accuracy."""
    return distributions.kernel_density(_runs(spark, data_dir), ACCURACY_COLUMN)


def word_count_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute archive-wide distributions of total and suspicious word counts per page."""
    return figures.word_count_distributions(_runs(spark, data_dir))


def word_count_distributions_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distributions of total and suspicious word counts per page, by decade."""
    dated_df = metrics.filter_dated_rows(_runs(spark, data_dir))
    return figures.word_count_distributions(dated_df, by=["decade"])


def word_proportion_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute archive-wide distributions of the fine and suspicious word percentages."""
    return figures.word_proportion_distributions(_runs(spark, data_dir))


def word_proportion_distributions_by_title(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute distributions of the fine and suspicious word percentages, by newspaper."""
    return figures.word_proportion_distributions(
        _runs(spark, data_dir), by=["title_code"]
    )


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OCR quality by newspaper and year, with subtotals."""
    return quality.quality_rollup(_runs(spark, data_dir))


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly accuracy trend for each newspaper."""
    return quality.accuracy_trend(_runs(spark, data_dir))


def accuracy_threshold_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of pages and words retained at each accuracy threshold, by decade."""
    return quality.threshold_yield(_runs(spark, data_dir))


def quality_by_scan_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OCR quality by scan resolution and page width."""
    return quality.quality_by_scan_format(_runs(spark, data_dir))


def worst_pages_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newspaper's ten lowest-accuracy pages as candidates for rescanning."""
    return quality.worst_pages(_runs(spark, data_dir))


def accuracy_outlier_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that are low-accuracy outliers for their newspaper and decade."""
    return quality.outlier_pages(_runs(spark, data_dir))


def accuracy_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's accuracy percentile rank within the archive and its newspaper."""
    return quality.percentile_ranks(_runs(spark, data_dir))


def poor_issue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive low-accuracy issues, which suggest a bad reel or volume."""
    return quality.poor_issue_runs(_runs(spark, data_dir))


def proofreading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of twenty pages per decade and accuracy band for manual review."""
    return quality.proofreading_sample(_runs(spark, data_dir))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the suspicious word share for each newspaper."""
    return sketches.suspicious_share_quantiles(_runs(spark, data_dir))


def approx_share_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KDEs of the fine and suspicious word percentages to plotting precision."""
    return figures.word_proportion_densities(_runs(spark, data_dir))


def approx_audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct counts of pages and issues audited after each run."""
    coverage_log = CoverageLog(spark, scratch_folder(spark, "coverage"))
    coverage_log.add_runs(_runs(spark, data_dir))
    return coverage_log.coverage()


def accuracy_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component mixture model of low- and high-accuracy pages."""
    return mixture.fit_accuracy_mixture(_runs(spark, data_dir))


def accuracy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress accuracy on year, scan resolution and page width."""
    return accuracy.fit_accuracy_regression(_runs(spark, data_dir))


def page_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to a quality cluster, from 1 (worst) to 4."""
    return clusters.cluster_pages_by_quality(_runs(spark, data_dir))
