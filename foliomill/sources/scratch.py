"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from foliomill.session import defaults_applied, is_local
from foliomill.sources.filesystem import TemporaryFolder
from foliomill.sources.tables import read_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a table has been materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folder_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a session inside one JVM may leave that setting unset; it then uses the machine's
    temporary folder.
    """
    return _create_temp_folder(spark, label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives later steps column pruning and accurate size statistics.
    """
    return materialize_parts([df])


def materialize_parts(
    parts: Iterable[DataFrame], **write_options: str | int
) -> DataFrame:
    """Like :func:`materialize`, but append one or more ``parts`` sequentially to a single table."""
    folder = None
    for part_df in parts:
        spark = part_df.sparkSession
        if folder is None:
            folder = _create_temp_folder(spark, "step")
            if (folders := _scope.get()) is not None:
                folders.append(folder)
        with defaults_applied(spark, _SHUFFLE_CLEANUP_CONF):
            part_df.write.mode("append").options(**write_options).parquet(folder.path)
    materialized_df = read_parquet(spark, part_df.schema, folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _folder_by_df.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that this thread materialized inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    folders: list[TemporaryFolder] = []
    outer_context = copy_context()
    token = _scope.set(folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = f"file:{Path(tempfile.gettempdir()).as_posix()}"
    return TemporaryFolder(spark, root, f"foliomill-{label}")
