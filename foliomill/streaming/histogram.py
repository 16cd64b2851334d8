"""Incrementally update the archive's accuracy histogram from a stream of audit results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliomill.schemas import ACCURACY_COLUMN
from foliomill.sources.tables import replace_table
from foliomill.streaming.job import StreamJob
from foliomill.streaming.tables import FoldedTable

BIN_WIDTH = 2
N_BINS = 50


class AccuracyHistogram(StreamJob):
    """Bins each page by its latest audit. Reads a stream with the ``page_metrics`` schema.

    After every batch, the full histogram is published to the plain Parquet folder ``histogram``.

    The state store holds each page's audits, tagged with the timestamp of the batch they arrived
    in. That timestamp is constant within a batch, even when it is replayed after a restart. An
    updated page's state therefore gives both its old and new bin, and only those deltas are summed.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.counts = FoldedTable(
            spark, f"{target}/counts", "bin int, n_pages bigint", _net_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accuracy = F.col(ACCURACY_COLUMN)
        batch_timestamp = F.current_timestamp()
        bin_index = F.least(F.floor(accuracy / BIN_WIDTH), F.lit(N_BINS - 1)).cast(
            "int"
        )
        audit = F.struct(
            "audited_at",
            F.when(accuracy.between(0, 100), bin_index).alias("bin"),
            batch_timestamp.alias("batch"),
        )
        previous_audits = F.filter("audits", lambda x: x["batch"] != batch_timestamp)
        return (
            stream_df.withColumn("audit", audit)
            .groupBy("file_name")
            .agg(F.collect_set("audit").alias("audits"))
            .select(F.array_max(previous_audits)["bin"], F.array_max("audits")["bin"])
            .toDF("old_bin", "new_bin")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.selectExpr(
            "stack(2, new_bin, 1, old_bin, -1) AS (bin, n_pages)"
        )
        self.counts.write(_net_counts(deltas_df), batch_id)
        replace_table(self.result(), f"{self.target}/histogram")

    def result(self) -> DataFrame:
        total_pages = F.sum("n_pages").over(Window.partitionBy())
        return self.counts.read().withColumn(
            "density", F.col("n_pages") / (BIN_WIDTH * total_pages)
        )


def _net_counts(deltas_df: DataFrame) -> DataFrame:
    net_df = (
        deltas_df.filter(F.isnotnull("bin"))
        .groupBy("bin")
        .agg(F.sum("n_pages").alias("n_pages"))
    )
    return net_df.filter(F.col("n_pages") != 0)
