"""SparkSession setup and the configuration used by operators."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_LIMIT_KEY = "spark.foliomill.broadcastLimitBytes"
IN_MEMORY_LIMIT_KEY = "spark.foliomill.inMemoryLimitRows"
PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A row may hold a whole page or volume, so the default 4096-row batch could take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the Python call site of each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "foliomill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Query results do not depend on them."""
    options = {**_SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(64 * 2**20)))


def get_in_memory_limit(spark: SparkSession) -> int:
    """Return how many distinct values a task may hold in memory to compute an exact quartile."""
    return int(spark.conf.get(IN_MEMORY_LIMIT_KEY, "200000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if executors have not started yet."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def half_size_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve the advisory shuffle partition size.

    Spark sizes partitions by compressed bytes, so highly compressible rows need more task memory.
    """
    original_size = spark.conf.get(PARTITION_BYTES_KEY, None)
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(
        PARTITION_BYTES_KEY, max(as_bytes(spark.conf.get(PARTITION_BYTES_KEY)) // 2, 1)
    )
    try:
        yield
    finally:
        if original_size is None:
            spark.conf.unset(PARTITION_BYTES_KEY)
        else:
            spark.conf.set(PARTITION_BYTES_KEY, original_size)
