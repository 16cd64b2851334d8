"""Streaming sink tables with exactly-once micro-batch writes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.frames import latest_rows
from foliomill.sources.keyed import KeyedTable, Keys, bucket_by
from foliomill.sources.tables import read_parquet
from foliomill.sources.versions import Versions

MERGE_FACTOR = 8
_MOST_BATCHES = 2**32
_BUCKETS_PER_BATCH, _MOST_BUCKETS = 4, 16384


class FoldedTable:
    """A table that aggregates all batches with ``fold``, which must accept its own output as input.

    Each batch writes only its own rows, using the batch ID as the version, and versions are merged
    on read. Compaction is tiered: every 8th batch compacts the last 8, every 64th the last 64, and
    so on. Read and write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._schema = schema
        self._versions = Versions(spark, root)
        self._fold = fold

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless it was already committed before a restart."""
        if self._versions.is_committed(batch_id):
            # Stateful operators only commit their state when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        if versions_to_merge := list(
            _covering_versions(_first_covered_batch(batch_id), batch_id)
        ):
            df = self._fold(df.unionByName(self._parts(versions_to_merge)))
        self._store(df, batch_id)
        self._versions.commit(batch_id)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._fold(self._parts(self._current_versions()))

    def superseded_folders(self) -> list[str]:
        """Return folders superseded by compaction, safe to delete once no reader needs them."""
        return self._versions.superseded(keep=self._current_versions())

    def _store(self, df: DataFrame, version: int) -> None:
        if _first_covered_batch(version) < version:
            df = df.hint("rebalance")
        df.write.mode("overwrite").parquet(self._versions.folder(version))

    def _parts(self, versions: Iterable[int]) -> DataFrame:
        return read_parquet(
            self._spark, self._schema, *map(self._versions.folder, versions)
        )

    def _current_versions(self) -> list[int]:
        """Return the versions that cover all committed batches.

        Commit markers are probed from the largest span down to avoid a directory listing.
        """
        n_batches, span = 0, 1
        while span < _MOST_BATCHES:
            span *= MERGE_FACTOR
        while span:
            if self._versions.is_committed(n_batches + span - 1):
                n_batches += span
            else:
                span //= MERGE_FACTOR
        return list(_covering_versions(0, n_batches))


class AppendTable(FoldedTable):
    """An append-only table whose batches are periodically compacted into fewer, larger files."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root, schema, fold=lambda df: df)


class KeyedAppendTable(AppendTable):
    """An append-only table that supports key lookups without a full scan.

    A version's bucket count scales with the batches it covers, so bucket size is roughly constant.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str):
        super().__init__(spark, root, schema)
        self._key = key

    def read(self, keys: Keys | None = None) -> DataFrame:
        """Read the current snapshot, or look up ``keys`` by scanning only their buckets."""
        return self._parts(self._current_versions(), keys)

    def _store(self, df: DataFrame, version: int) -> None:
        n_batches = version + 1 - _first_covered_batch(version)
        n_buckets = min(n_batches * _BUCKETS_PER_BATCH, _MOST_BUCKETS)
        output_df = df.select(*self._parts([]).columns)
        bucket_by(
            output_df,
            self._key,
            self._versions.folder(version),
            n_buckets,
            mode="overwrite",
        )

    def _parts(self, versions: Iterable[int], keys: Keys | None = None) -> DataFrame:
        parts = (
            KeyedTable(self._spark, self._versions.folder(v)).rows(keys)
            for v in versions
        )
        return reduce(DataFrame.unionByName, parts, super()._parts([]))


class UpsertTable(FoldedTable):
    """A table that keeps the latest row for each key, ordered by batch ID."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        schema = f"{schema}, batch_id bigint"
        super().__init__(
            spark, root, schema, lambda df: latest_rows(df, keys, ["batch_id"])
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        super().write(
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return super().read().drop("batch_id")


def _first_covered_batch(batch_id: int) -> int:
    """Return the ID of the earliest batch compacted into version ``batch_id``."""
    span = 1
    while (batch_id + 1) % (span * MERGE_FACTOR) == 0:
        span *= MERGE_FACTOR
    return batch_id + 1 - span


def _covering_versions(start: int, stop: int) -> Iterator[int]:
    """Yield the versions that together cover each batch in ``[start, stop)`` exactly once."""
    while stop > start:
        yield stop - 1
        stop = _first_covered_batch(stop - 1)
