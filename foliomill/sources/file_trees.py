"""Read directory trees of many small files from any file system the session can access.

An archive has hundreds of millions of files, so listings are kept in DataFrames. Tasks list a tree
breadth-first and read the files using the session's config and credentials. Files are read in
bounded batches, and each batch is reduced to what the job needs and materialized before the next
one is read.

Following Spark's convention, files whose names start with ``_`` or ``.`` are skipped.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.numbers import total
from foliomill.functions.paths import ISSUE_DEPTH, base_name, is_xml_at_depth
from foliomill.sources import filesystem
from foliomill.sources.file_access import FileAccess
from foliomill.sources.scratch import (
    discard,
    materialize,
    materialize_parts,
    scratch_folder,
)
from foliomill.sources.tables import read_parquet

FILES_PER_PORTION = 500_000

# Transforms files into rows. It runs once per batch, so it must process each file independently.
Reduction = Callable[[DataFrame], DataFrame]

_SLICES_PER_PORTION = 250
_FOLDERS_PER_TASK = 2000
_BYTES_PER_TASK = 128 * 2**20
_OPEN_COST_BYTES = 64 * 2**10


def read_tree_batches(
    spark: SparkSession, root: str, hidden_levels: int = 0, keep_empty: bool = False
) -> Iterator[DataFrame]:
    """Read the files under ``root`` as one or more batches of ``(file_name, n_bytes, content)``.

    Paths are relative to ``root`` and ``content`` is binary. Directories starting with ``_`` or
    ``.`` are traversed only in the first ``hidden_levels``. Set ``keep_empty`` to read empty files.
    """
    return _portions(spark, root, _walk(spark, root, hidden_levels, keep_empty))


def split_listing_into_batches(
    listing_df: DataFrame, files_per_portion: int
) -> list[DataFrame]:
    """Deduplicate file names and hash-partition them into even batches, each stored separately."""
    names_df = materialize(listing_df.select("file_name").distinct())
    n_batches = math.ceil(names_df.count() / files_per_portion)
    batch_id = F.pmod(F.xxhash64("file_name"), F.lit(max(n_batches, 1)))
    output_dir = f"{scratch_folder(listing_df.sparkSession, 'listing')}/names"
    partitioned_df = names_df.withColumn("portion", batch_id).repartition("portion")
    partitioned_df.write.partitionBy("portion").parquet(output_dir)
    discard(names_df)
    child_names = sorted(
        filesystem.list_child_names(listing_df.sparkSession, output_dir)
    )
    return [
        read_parquet(
            listing_df.sparkSession, "file_name string", f"{output_dir}/{name}"
        )
        for name in child_names
        if name.startswith("portion=")
    ]


def read_file_batch(names_df: DataFrame, root: str) -> DataFrame:
    """Read one batch from :func:`split_listing_into_batches` as ``(file_name, content)``."""
    files_df = _read_files(
        FileAccess(names_df.sparkSession, root), names_df.filter(~_is_hidden_file())
    )
    return as_text(files_df.filter(F.octet_length("content") > 0))


def read_listed_files(listing_df: DataFrame, root: str, reduce: Reduction) -> DataFrame:
    """Read only the listed files under ``root``, apply ``reduce`` and materialize the result."""
    batches = split_listing_into_batches(listing_df, FILES_PER_PORTION) or [
        listing_df.select("file_name").limit(0)
    ]
    return _stored((read_file_batch(names_df, root) for names_df in batches), reduce)


def as_text(files: DataFrame) -> DataFrame:
    """Return ``(file_name, content)`` decoded as UTF-8, replacing invalid bytes with U+FFFD."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files.select("file_name", text.alias("content"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``(file_name, n_bytes)`` for the non-empty files under ``root`` without opening them."""
    return materialize_parts(_walk(spark, root))


def list_xml_files(
    spark: SparkSession, root: str, depth: int | None = ISSUE_DEPTH
) -> DataFrame:
    """List non-empty ``.xml`` files ``depth`` directories below ``root`` (any depth if ``None``)."""
    return materialize_parts(_walk_xml(spark, root, depth))


def scan_xml_files(
    spark: SparkSession,
    root: str,
    depth: int | None = ISSUE_DEPTH,
    reduce: Reduction | None = None,
) -> DataFrame:
    """Materialize ``(file_name, content)`` for :func:`list_xml_files`, optionally reduced."""
    return _stored(
        map(as_text, _portions(spark, root, _walk_xml(spark, root, depth))), reduce
    )


def read_volume_files(
    spark: SparkSession,
    root: str,
    reduce: Reduction | None = None,
    keep_empty: bool = True,
) -> DataFrame:
    """Materialize ``(file_name, content)`` for the book texts under ``root``, optionally reduced."""
    batches = read_tree_batches(spark, root, hidden_levels=1, keep_empty=keep_empty)
    return _stored(map(as_text, batches), reduce)


def _portions(
    spark: SparkSession, root: str, levels: Iterable[DataFrame]
) -> Iterator[DataFrame]:
    """Read files in batches. The listing is stored in slices so each batch scans only its own."""
    rows_per_slice = math.ceil(FILES_PER_PORTION / _SLICES_PER_PORTION)
    listing_df = materialize_parts(levels, maxRecordsPerFile=rows_per_slice)
    slice_paths = sorted(map(unquote, listing_df.inputFiles()))
    slices_per_batch = FILES_PER_PORTION // rows_per_slice
    file_access = FileAccess(spark, root)
    n_bytes = F.octet_length("content").cast("bigint")
    for start in range(0, len(slice_paths) or 1, slices_per_batch):
        batch_listing_df = read_parquet(
            spark, listing_df.schema, *slice_paths[start : start + slices_per_batch]
        )
        files_df = _read_files(file_access, batch_listing_df, F.col("n_bytes"))
        yield files_df.select("file_name", n_bytes.alias("n_bytes"), "content")


def _walk(
    spark: SparkSession, root: str, hidden_levels: int = 0, keep_empty: bool = False
) -> Iterator[DataFrame]:
    """Yield ``(file_name, n_bytes)`` per tree level, discarding each once the next is listed."""
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"no such folder: {root}")
    file_access = FileAccess(spark, root)
    entries_df = materialize(file_access.entries(spark.sql("SELECT '' AS file_name")))
    for level in itertools.count():
        files_df = entries_df.filter(~F.col("is_folder") & ~_is_hidden_file()).drop(
            "is_folder"
        )
        yield files_df if keep_empty else files_df.filter(F.col("n_bytes") > 0)
        dirs_df = entries_df.filter("is_folder")
        parent_entries_df = entries_df
        if level >= hidden_levels:
            dirs_df = dirs_df.filter(~_is_hidden_file())
        if n_dirs := dirs_df.count():
            entries_df = materialize(
                file_access.entries(
                    _repartition_file_names(dirs_df, n_dirs / _FOLDERS_PER_TASK)
                )
            )
        discard(parent_entries_df)
        if not n_dirs:
            return


def _walk_xml(spark: SparkSession, root: str, depth: int | None) -> Iterator[DataFrame]:
    for files_df in _walk(spark, root, hidden_levels=depth or ISSUE_DEPTH):
        yield files_df.filter(is_xml_at_depth(F.col("file_name"), depth))


def _is_hidden_file() -> Column:
    """Check whether Spark's readers treat ``file_name`` as hidden; ``_key=value`` is not hidden."""
    return base_name(F.col("file_name")).rlike(r"\A(?:\.|_[^=]*\z)")


def _read_files(
    file_access: FileAccess, listing_df: DataFrame, n_bytes: Column | int = 0
) -> DataFrame:
    """Read the listed files, deriving the task count from the file count and any known sizes."""
    (total_cost_bytes,) = listing_df.agg(
        total(F.lit(n_bytes) + _OPEN_COST_BYTES)
    ).first()
    return file_access.contents(
        _repartition_file_names(listing_df, total_cost_bytes / _BYTES_PER_TASK)
    )


def _repartition_file_names(listing_df: DataFrame, n_tasks: float) -> DataFrame:
    """Repartition just the file names into at least ``n_tasks`` partitions, covering all cores."""
    cores = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.select("file_name").repartition(
        max(math.ceil(n_tasks), cores), "file_name"
    )


def _stored(batches: Iterable[DataFrame], reduce: Reduction | None) -> DataFrame:
    return materialize_parts(map(reduce, batches) if reduce else batches)
