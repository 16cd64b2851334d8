"""Compact directories of small files into one table, which is far cheaper to list, copy and scan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.paths import is_hidden
from foliomill.sources.file_trees import read_tree_batches
from foliomill.sources.tables import read_parquet
from foliomill.sources.versions import Versions

_TABLE = "files"
_SCHEMA = "collection string, file_name string, n_bytes bigint, content binary"


def pack_directories(
    spark: SparkSession, source_dirs: Mapping[str, str], target: str
) -> DataFrame:
    """Overwrite the table in ``target`` with one row per file under ``source_dirs``.

    ``source_dirs`` maps collection names to root directories. Paths may be URIs on any file system
    the session can access. Empty files and files with a path segment starting with ``_`` or ``.``
    are skipped. Content is stored unchanged, and a failed run leaves the previous table intact.
    """
    if not source_dirs:
        raise ValueError("name at least one tree to pack")
    with Versions(spark, target).publishing() as folder:
        for collection, root in source_dirs.items():
            for batch_df in read_tree_batches(spark, root):
                visible_df = batch_df.filter(~is_hidden(F.col("file_name")))
                output_df = visible_df.select(
                    F.lit(collection).alias("collection"), "*"
                )
                output_df.write.mode("append").parquet(f"{folder}/{_TABLE}")
    return read_packed_files(spark, target)


def read_packed_files(spark: SparkSession, target: str) -> DataFrame:
    """Read ``(collection, file_name, n_bytes, content)`` from the latest committed version."""
    return read_parquet(spark, _SCHEMA, Versions(spark, target).current(_TABLE))


def compute_checksums(packed_df: DataFrame) -> DataFrame:
    """Compute each packed file's size and SHA-256 checksum from its stored content."""
    return packed_df.select(
        "collection",
        "file_name",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
