"""Lightweight metadata operations on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme and authority."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it is missing."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def iter_hidden_entries(
    spark: SparkSession, folder: str, levels: int
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` for hidden entries up to ``levels`` deep in ``folder``.

    Hidden entries start with ``_`` or ``.`` and are skipped by Spark's readers.
    """
    filesystem, hadoop_path = _resolve_path(spark, folder)
    parents = hadoop_path
    hidden_filter = _hadoop_fs_class(spark, "GlobFilter")("[_.]*")
    for level in range(levels):
        if level:
            parents = _hadoop_fs_class(spark, "FileUtil").stat2Paths(
                filesystem.listStatus(parents)
            )
        for status in filesystem.listStatus(parents, hidden_filter):
            yield status.getPath().toString(), status.isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
