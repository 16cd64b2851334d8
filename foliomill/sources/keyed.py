"""Hash-bucketed tables that support key lookups without a full scan.

Rows are partitioned into one folder per hash bucket and sorted by key within each file. A lookup
reads one folder, and Parquet statistics prune the scan to a few pages. No metastore is needed.
"""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.operators.frames import create_literal_df
from foliomill.operators.joins import join_lookup
from foliomill.sources import filesystem

_LAYOUT_FILE = "_layout.json"
# The hash function Spark uses to assign rows to shuffle partitions.
_SHUFFLE_HASH = "hash"

# A small in-memory collection of keys, or a materialized DataFrame of any number of distinct keys.
Keys = Collection[str] | DataFrame


def _bucket_id(key: str, n_buckets: int, hash_function: str) -> Column:
    return F.pmod(F.call_function(hash_function, key), F.lit(n_buckets)).cast("int")


class KeyedTable:
    """Reader for a table written by :func:`bucket_by`."""

    def __init__(self, spark: SparkSession, path: str):
        layout = json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
        self.spark = spark
        self.path = path
        self.key: str = layout["key"]
        self.buckets: int = layout["buckets"]
        # Older layout files do not record a hash function; those tables use xxhash64.
        self.hash_function: str = layout.get("hash_function", "xxhash64")
        self.file_format: str = layout["format"]
        self.schema = StructType.fromJson(layout["schema"])

    def rows(self, keys: Keys | None = None) -> DataFrame:
        """Read the whole table, or look up ``keys`` by scanning only their buckets."""
        if keys is None:
            return self._load([self.path])
        bucket = _bucket_id(self.key, self.buckets, self.hash_function)
        if isinstance(keys, DataFrame):
            candidates_df = self._load_buckets(keys.select(bucket).distinct())
            return join_lookup(candidates_df, keys.select(self.key), [self.key], "semi")
        keys_df = create_literal_df(
            self.spark, [(key,) for key in keys], f"{self.key} string"
        )
        return self._load_buckets(keys_df.select(bucket)).filter(
            F.col(self.key).isin(list(keys))
        )

    def _load_buckets(self, bucket_ids_df: DataFrame) -> DataFrame:
        folders = {f"bucket={bucket_id}" for (bucket_id,) in bucket_ids_df.collect()}
        folders &= set(filesystem.list_child_names(self.spark, self.path))
        return self._load([f"{self.path}/{folder}" for folder in sorted(folders)])

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load([filesystem.escape_glob(p) for p in paths]).select(
            *self.schema.names
        )


def bucket_by(
    df: DataFrame,
    key: str,
    path: str,
    n_buckets: int,
    file_format: str = "parquet",
    mode: str = "errorifexists",
) -> KeyedTable:
    """Write ``df`` to the folder ``path``, bucketed by the string column ``key``.

    Each bucket maps to one shuffle partition, so the bucket ID does not need to be shuffled.
    Rebalancing lets Spark split a bucket with a skewed key across several tasks.
    """
    (
        df.hint("rebalance", n_buckets, key)
        .withColumn("bucket", _bucket_id(key, n_buckets, _SHUFFLE_HASH))
        .sortWithinPartitions("bucket", key)
        .write.partitionBy("bucket")
        .format(file_format)
        .save(path, mode=mode)
    )
    layout = {
        "key": key,
        "buckets": n_buckets,
        "hash_function": _SHUFFLE_HASH,
        "format": file_format,
        "schema": df.schema.jsonValue(),
    }
    filesystem.write_text(df.sparkSession, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
    return KeyedTable(df.sparkSession, path)


def bucket_by_identifier(
    df: DataFrame, path: str, n_buckets: int, file_format: str = "parquet"
) -> KeyedTable:
    """Write ``df`` to the new folder ``path``, bucketed by ``identifier``."""
    return bucket_by(df, "identifier", path, n_buckets, file_format)


def lookup_by_identifier(spark: SparkSession, path: str, ids: Keys) -> DataFrame:
    """Return the rows of the keyed table at ``path`` whose identifier is in ``ids``."""
    return KeyedTable(spark, path).rows(ids)
