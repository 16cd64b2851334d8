"""Unpack a DataFrame of file contents into a directory tree.

Spark's writers generate their own file names, so tasks write through ``pyarrow.fs`` instead: to a
mounted file system, to HDFS with ``libhdfs``, or to S3 or GCS with credentials in the environment.
"""

import posixpath
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.shipping import task
from foliomill.sources.filesystem import make_folder, qualify_path
from foliomill.sources.scratch import scratch_folder

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def unpack_files(files_df: DataFrame, root: str | None = None) -> str:
    """Write each ``(file_name, content)`` row as a UTF-8 file under ``root``, and return ``root``.

    ``root`` defaults to a new scratch folder. Path traversal in a file name fails the job.
    """
    spark = files_df.sparkSession
    root = root or scratch_folder(spark, "files")
    make_folder(spark, root)
    file_counts_df = files_df.select(
        "file_name", F.col("content").cast("binary")
    ).mapInArrow(
        task(_write_contents, root=qualify_path(spark, root)), "n_files bigint"
    )
    file_counts_df.write.format("noop").mode("append").save()
    return root


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path prefix for the fully qualified path ``root``."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        filesystem, path = fs.LocalFileSystem(), rest
    else:
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/") + "/"


def _write_contents(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each (name, bytes) row as a file. Task retries overwrite the same files."""
    filesystem, prefix = _resolve_filesystem(root)
    for batch in batches:
        created_folders = set()
        for name, content in zip(*(column.to_pylist() for column in batch.columns)):
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"not a plain relative path: {name!r}")
            folder = posixpath.dirname(prefix + name)
            if folder not in created_folders:
                filesystem.create_dir(folder)
                created_folders.add(folder)
            with filesystem.open_output_stream(
                prefix + name, compression=None
            ) as stream:
                stream.write(content)
        yield pa.record_batch({"n_files": [batch.num_rows]})
