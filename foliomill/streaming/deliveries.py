"""Streaming jobs that audit newspaper files as they are delivered.

Each job reads a stream with the ``xml_deliveries`` schema and reduces the XML to a few metrics
before any shuffle or stateful operation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators import audit
from foliomill.operators.quality import POOR_ACCURACY_THRESHOLD
from foliomill.schemas import (
    ACCURACY_COLUMN,
    FAULTS_SCHEMA,
    METRIC_COLUMNS,
    METRICS_SCHEMA,
)
from foliomill.streaming.job import StreamJob, cached
from foliomill.streaming.tables import AppendTable, UpsertTable

_SECONDS_PER_DAY = 86_400


def _audit_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return audit.audit_files(audit.filter_scannable_files(deliveries_df))


class DeliveryAudit(StreamJob):
    """Appends distinct (path, metrics) rows to ``metrics`` and parse errors to ``faults``."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.metrics = AppendTable(spark, f"{target}/metrics", METRICS_SCHEMA.toDDL())
        self.faults = AppendTable(spark, f"{target}/faults", FAULTS_SCHEMA.toDDL())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pages_df = _audit_deliveries(stream_df).filter(F.col("kind") == "alto")
        return pages_df.select(*audit.OUTCOME_COLUMNS).dropDuplicates()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.metrics.write(audit.select_metrics(batch_df), batch_id)
            self.faults.write(audit.select_parse_errors(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.metrics.read()


class DailyReport(StreamJob):
    """Maintains the five audit counts per UTC delivery date."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        counts_ddl = ", ".join(f"{name} bigint" for name in audit.REPORT_COLUMNS)
        self.report = UpsertTable(
            spark, f"{target}/report", f"day date, {counts_ddl}", ["day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        days_since_epoch = F.floor(F.unix_seconds("delivered_at") / _SECONDS_PER_DAY)
        day = F.date_from_unix_date(days_since_epoch.cast("int"))
        return (
            _audit_deliveries(stream_df)
            .select("delivery_id", day.alias("day"), "kind", "parse_error")
            .dropDuplicates(["delivery_id"])
            .groupBy("day")
            .agg(*audit.report_counts())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class LatestMetrics(StreamJob):
    """Maintains the metrics from the latest delivery of each path.

    A withdrawal stays in state as a tombstone, so older deliveries that arrive late are ignored.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        schema = f"{METRICS_SCHEMA.toDDL()}, delivery_id bigint, delivered_at timestamp, has_row boolean"
        self.metrics = UpsertTable(spark, f"{target}/metrics", schema, ["file_name"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("delivered_at", "delivery_id", "has_row", *METRIC_COLUMNS)
        )
        return (
            audit.audit_deliveries(stream_df)
            .groupBy("file_name")
            .agg(latest.alias("latest"))
            .select("file_name", "latest.*")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.metrics.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.metrics.read().filter("has_row").drop("has_row")


class QualityWindows(StreamJob):
    """Aggregates incoming OCR quality per newspaper over 24-hour windows sliding by six hours."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.windows = UpsertTable(
            spark,
            f"{target}/windows",
            "title_code string, window_start timestamp, "
            "n_pages bigint, mean_accuracy double, n_poor bigint",
            ["title_code", "window_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            _audit_deliveries(stream_df)
            .filter(audit.has_metrics() & (F.col("word_count") > 0))
            .select("delivery_id", "delivered_at", "title_code", ACCURACY_COLUMN)
            .dropDuplicates(["delivery_id"])
            .groupBy("title_code", F.window("delivered_at", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("n_pages"),
                F.avg(ACCURACY_COLUMN).alias("mean_accuracy"),
                F.count_if(F.col(ACCURACY_COLUMN) < POOR_ACCURACY_THRESHOLD).alias(
                    "n_poor"
                ),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
