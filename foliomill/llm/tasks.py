"""Helpers for running kernels inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable
from functools import partial
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.kernels.arrays import SLICE_BYTES
from foliomill.sources.filesystem import qualify_path, write_bytes
from foliomill.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_kernels: WeakSet[SparkContext] = WeakSet()
_ship_kernels_lock = Lock()


def map_batches(df: DataFrame, kernel: Callable, schema: str, **kwargs) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition of ``df``."""
    _prepare(df.sparkSession)
    return df.mapInArrow(partial(kernel, **kwargs), schema)


def map_column(
    spark: SparkSession, values: Column, kernel: Callable, data_type: str, **kwargs
) -> Column:
    """Apply ``kernel`` to ``values`` as an Arrow UDF, one array at a time."""
    _prepare(spark)
    kernel_udf = F.arrow_udf(lambda array: kernel(array, **kwargs), data_type)
    return kernel_udf(values)


def _prepare(spark: SparkSession) -> None:
    """Ship the kernels and cap Arrow batches near the slice size, unless already configured.

    Larger batches would only use more off-heap memory, in both the JVM and Python.
    """
    _ship_kernels(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def _ship_kernels(spark: SparkSession) -> None:
    """Make the kernels importable on executors that do not have this package installed.

    Unlike code that is pickled with each task, an imported module keeps its caches between tasks.
    """
    with _ship_kernels_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if spark.sparkContext in _contexts_with_kernels or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = qualify_path(
            spark, f"{scratch_folder(spark, 'code')}/foliomill_kernels.zip"
        )
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_kernels.add(spark.sparkContext)
