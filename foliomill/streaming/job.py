"""Base class and shared lifecycle for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliomill.session import defaults_applied, get_parallelism
from foliomill.sources.scratch import scratch_scope

# Late and duplicate rows must be handled however late they arrive, so no watermark can evict state.
# State grows with the archive and is therefore kept on disk rather than on the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint in the folder ``target``.

    When restarted on the same folder, it resumes from the checkpoint with exactly-once semantics.
    The result is independent of arrival order and batch size.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. The same batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"5 minutes"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.target}/progress")
            .foreachBatch(self._process_batch)
            .trigger(**trigger)
        )
        state_partitions = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with defaults_applied(self.spark, ROCKSDB_STATE_STORE_CONF | state_partitions):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch_df, batch_id)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block, so a batch written to several tables is computed once."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
