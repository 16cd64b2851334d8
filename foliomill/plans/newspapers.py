"""Queries over the newspaper XML: the tables ``xml_files`` and ``xml_deliveries``."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.jobs.audit import MetricsStore, run_audit, write_audit
from foliomill.models.accuracy import estimate_missing_accuracy
from foliomill.operators import audit, calibration, deliveries, headers, issues, layout
from foliomill.operators.distributions import histogram
from foliomill.schemas import ACCURACY_COLUMN
from foliomill.sources import file_trees
from foliomill.sources.scratch import scratch_folder
from foliomill.sources.tables import read_table, replace_table
from foliomill.sources.unpacking import unpack_files


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "xml_files")


def _read_scanned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.filter_scannable_files(_files(spark, data_dir))


def scan_xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archive into a directory tree and read the full content of each XML file."""
    return file_trees.scan_xml_files(spark, unpack_files(_files(spark, data_dir)))


def xml_page_files_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list page files in the unpacked archive and flag those the audit would scan."""
    root_dir = unpack_files(_files(spark, data_dir))
    return audit.find_page_files_at_any_depth(file_trees.list_files(spark, root_dir))


def filter_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page file paths, excluding manifests and unrelated files."""
    return audit.filter_page_files(_files(spark, data_dir)).select(
        "file_name", "title_code"
    )


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every file in the archive, whether or not the audit would scan it."""
    return audit.classify_files(_files(spark, data_dir)).select("file_name", "kind")


def xml_file_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file that the audit scans."""
    return audit.classify_files(_read_scanned_files(spark, data_dir)).select(
        "file_name", "kind"
    )


def ocr_settings_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw OCR settings block from each page's header."""
    return audit.extract_ocr_settings(_read_scanned_files(spark, data_dir))


def parse_ocr_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable metrics in each settings block and name the first that fails to parse."""
    parsed_df = audit.parse_ocr_metrics(
        ocr_settings_text(spark, data_dir), strict=False
    )
    return parsed_df.withColumn(
        "first_unreadable", parsed_df["parse_error.figure"]
    ).drop("parse_error")


def ocr_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metrics from every parseable page at any depth, including backups and rescans."""
    return audit.extract_ocr_metrics(_files(spark, data_dir), strict=False)


def ocr_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archive into a directory tree, audit it, and return the stored metrics."""
    root_dir = unpack_files(_files(spark, data_dir))
    return run_audit(spark, root_dir, scratch_folder(spark, "audit"), "metrics").metrics


def ocr_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit's input file counts by kind and its output row count."""
    return audit.build_ocr_report(_read_scanned_files(spark, data_dir))


def ocr_audit_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a non-strict audit and return the quarantined pages with their parse errors."""
    return write_audit(
        _read_scanned_files(spark, data_dir), scratch_folder(spark, "audit"), "metrics"
    ).faults


def ocr_audit_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the metrics of a full audit, merge in all later deliveries, and return the result."""
    store = MetricsStore(spark, scratch_folder(spark, "metrics"))
    store.replace(
        audit.select_metrics(audit.audit_files(_read_scanned_files(spark, data_dir)))
    )
    store.merge(read_table(spark, data_dir, "xml_deliveries"))
    return store.metrics()


def archive_accuracy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted word accuracy histogram from the raw XML, with word counts per bin."""
    metrics_df = audit.select_metrics(
        audit.audit_files(_read_scanned_files(spark, data_dir))
    )
    histogram_df = histogram(
        metrics_df, ACCURACY_COLUMN, sums={"n_words": metrics_df["word_count"]}
    )
    return histogram_df.withColumnRenamed("n", "n_pages")


def archive_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files of each kind by newspaper and year."""
    return audit.summarise_file_kinds(_read_scanned_files(spark, data_dir))


def missing_settings_by_software(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pages with missing metrics by OCR software."""
    return headers.missing_settings_by_software(_read_scanned_files(spark, data_dir))


def settings_label_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line label orderings used in the settings blocks."""
    return headers.label_layouts(_read_scanned_files(spark, data_dir))


def misplaced_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics that the audit parsed from the wrong line, with their correct values."""
    return headers.find_misplaced_metrics(_read_scanned_files(spark, data_dir))


def scan_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OCR quality by scan batch."""
    return headers.scan_batch_quality(_read_scanned_files(spark, data_dir))


def shared_source_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans duplicated across multiple paths and identify the best copy of each."""
    return headers.shared_source_images(_read_scanned_files(spark, data_dir))


def layout_word_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each page's OCR quality from its word-level confidence scores."""
    return layout.word_confidence(_read_scanned_files(spark, data_dir)).drop(
        "header_accuracy"
    )


def alto_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each page's plain text."""
    table_path = f"{scratch_folder(spark, 'text')}/pages"
    return replace_table(
        layout.page_text(_read_scanned_files(spark, data_dir)), table_path
    )


def issue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each issue's manifest with the page files present."""
    return issues.issue_completeness(_read_scanned_files(spark, data_dir))


def missing_accuracy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's accuracy with a model trained on pages whose header reports it."""
    return estimate_missing_accuracy(_read_scanned_files(spark, data_dir))


def delivery_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery added, improved, worsened, withdrew or repeated a page's metrics."""
    deliveries_df = read_table(spark, data_dir, "xml_deliveries")
    return deliveries.delivery_effects(_files(spark, data_dir), deliveries_df)


def accuracy_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted accuracy with the share of words found in the lexicon, by OCR software."""
    lexicon_df = read_table(spark, data_dir, "lexicon")
    return calibration.accuracy_calibration(
        _read_scanned_files(spark, data_dir), lexicon_df
    )
