"""Detect when all pages of a delivered issue have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.paths import base_name, folder_of, is_manifest
from foliomill.operators.audit import filter_scannable_files
from foliomill.operators.issues import listed_pages
from foliomill.streaming.job import StreamJob
from foliomill.streaming.tables import UpsertTable


class IssueCompletion(StreamJob):
    """Tracks the received page count and completion time of each issue that has a manifest.

    The state store holds each issue's earliest manifest and its distinct (file name, delivery time)
    pairs, but no file content. Each batch recomputes only the affected issues.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.issues = UpsertTable(
            spark,
            f"{target}/issues",
            "issue string, manifest_at timestamp, n_listed bigint, n_arrived bigint, "
            "completed_at timestamp",
            ["issue"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        path = F.col("file_name")
        manifest_pages = listed_pages(F.col("content")).alias("listed")
        manifest = F.struct("delivered_at", "delivery_id", manifest_pages)
        files_df = filter_scannable_files(stream_df).select(
            folder_of(path).alias("issue"),
            F.when(is_manifest(path), manifest).alias("manifest"),
            F.struct(base_name(path).alias("name"), "delivered_at").alias("arrival"),
        )
        return files_df.groupBy("issue").agg(
            F.min("manifest").alias("manifest"),
            F.collect_set("arrival").alias("arrivals"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.issues.write(
            _compute_issue_completion(batch_df.filter(F.isnotnull("manifest"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.issues.read()


def _compute_issue_completion(issues_df: DataFrame) -> DataFrame:
    """Reconcile each issue's manifest with the earliest arrival of each of its files."""
    # A null timestamp distinguishes manifest entries from file arrivals.
    null_ts = F.lit(None).cast("timestamp").alias("delivered_at")
    expected = F.transform(
        "manifest.listed", lambda name: F.struct(name.alias("name"), null_ts)
    )
    entries_df = issues_df.withColumn(
        "manifest_at", F.col("manifest.delivered_at")
    ).select("issue", "manifest_at", F.inline(F.concat("arrivals", expected)))
    arrived_at = F.when(F.col("is_listed"), F.col("first_at"))
    n_listed = F.count_if("is_listed")
    n_arrived = F.count(arrived_at)
    last_arrived_at = F.greatest("manifest_at", F.max(arrived_at))
    return (
        entries_df.groupBy("issue", "manifest_at", "name")
        .agg(
            F.bool_or(F.isnull("delivered_at")).alias("is_listed"),
            F.min("delivered_at").alias("first_at"),
        )
        .groupBy("issue", "manifest_at")
        .agg(
            n_listed.alias("n_listed"),
            n_arrived.alias("n_arrived"),
            F.when((n_listed > 0) & (n_arrived == n_listed), last_arrived_at).alias(
                "completed_at"
            ),
        )
    )
