"""Queries that read a table as a stream, run a streaming job over all available data, and return
the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.sources.scratch import scratch_folder
from foliomill.sources.tables import read_table, stream_table
from foliomill.streaming.catalogue import CatalogueSync
from foliomill.streaming.deliveries import (
    DailyReport,
    DeliveryAudit,
    LatestMetrics,
    QualityWindows,
)
from foliomill.streaming.histogram import AccuracyHistogram
from foliomill.streaming.issues import IssueCompletion
from foliomill.streaming.volumes import VolumeIngest


def stream_ocr_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct set of OCR metrics delivered for each page."""
    job = DeliveryAudit(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "xml_deliveries"))


def stream_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit report for each delivery date."""
    job = DailyReport(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "xml_deliveries"))


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OCR metrics from each page's latest delivery."""
    job = LatestMetrics(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "xml_deliveries"))


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OCR quality of each newspaper's deliveries over sliding 24-hour windows."""
    job = QualityWindows(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "xml_deliveries"))


def stream_issue_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion time of each delivered issue."""
    job = IssueCompletion(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "xml_deliveries"))


def stream_accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fixed-bin histogram of the latest accuracy per page."""
    job = AccuracyHistogram(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "page_metrics"))


def stream_volume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and page counts per book, aggregated incrementally as files arrive."""
    catalogue_df = read_table(spark, data_dir, "book_catalogue")
    job = VolumeIngest(spark, scratch_folder(spark, "stream"), catalogue_df)
    return job.catch_up(stream_table(spark, data_dir, "volume_files"))


def stream_book_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-book summary of the books and volumes tables after streaming all updates."""
    initial_dfs = (
        read_table(spark, data_dir, name) for name in ("book_catalogue", "volume_files")
    )
    job = CatalogueSync(spark, scratch_folder(spark, "stream"), *initial_dfs)
    return job.catch_up(stream_table(spark, data_dir, "catalogue_updates"))
