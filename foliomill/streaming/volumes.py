"""Ingest book text files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.volumes import size_or_zero
from foliomill.operators.books import (
    FileMatcher,
    distinct_identifiers,
    with_pages,
    with_volume_number,
)
from foliomill.schemas import VOLUMES_SCHEMA
from foliomill.sources.scratch import materialize
from foliomill.streaming.job import StreamJob
from foliomill.streaming.tables import AppendTable, FoldedTable, KeyedAppendTable

_COUNT_COLUMNS = ("number_of_volumes", "n_undecodable", "n_pages")


class VolumeIngest(StreamJob):
    """Matches a stream with the ``volume_files`` schema against a static catalogue.

    Matched files are appended to ``volumes``, unmatched and undecodable files are recorded in
    ``rejects``, and ``books`` holds per-book counts. As in a batch-loaded collection, volumes are
    bucketed by identifier, so ``volumes.read(identifiers)`` can look up individual books.
    """

    def __init__(self, spark: SparkSession, target: str, catalogue: DataFrame):
        super().__init__(spark, target)
        self._matcher = FileMatcher(distinct_identifiers(catalogue))
        self.volumes = KeyedAppendTable(
            spark,
            f"{target}/volumes",
            f"{VOLUMES_SCHEMA.toDDL()}, modified_at timestamp",
            "identifier",
        )
        self.rejects = AppendTable(
            spark, f"{target}/rejects", "file_name string, problem string"
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.books = FoldedTable(
            spark,
            f"{target}/books",
            f"identifier string, {counts_ddl}, last_modified_at timestamp",
            _aggregate_counts_by_book,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_name", "content", "modified_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        volumes_df = materialize(
            with_pages(with_volume_number(self._matcher.match(batch_df)))
        )
        self.volumes.write(volumes_df, batch_id)
        # Derive the other outputs from the materialized page numbers to avoid rereading the text.
        pages = F.col("text_lines.page")
        unmatched_df = batch_df.join(volumes_df, "file_name", "anti").selectExpr(
            "file_name", "'unmatched'"
        )
        undecodable_df = volumes_df.filter(pages.isNull()).selectExpr(
            "file_name", "'undecodable'"
        )
        rejects_df = unmatched_df.union(undecodable_df.distinct()).toDF(
            "file_name", "problem"
        )
        self.rejects.write(rejects_df, batch_id)
        volume_counts_df = volumes_df.select(
            "identifier",
            F.lit(1).alias("number_of_volumes"),
            pages.isNull().cast("int").alias("n_undecodable"),
            size_or_zero(pages).alias("n_pages"),
            F.col("modified_at").alias("last_modified_at"),
        )
        self.books.write(_aggregate_counts_by_book(volume_counts_df), batch_id)

    def result(self) -> DataFrame:
        return self.books.read()


def _aggregate_counts_by_book(counts: DataFrame) -> DataFrame:
    return counts.groupBy("identifier").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.max("last_modified_at").alias("last_modified_at"),
    )
