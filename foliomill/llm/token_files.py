"""Read and write a tokenized corpus as Simple-8b encoded binary files.

The output folder contains ``files``, whose names sort in document order, and an ``index`` with the
starting token offset of each file. Each file, and each block within it, can be decoded
independently. See ``kernels.token_files`` for the file format and a reader that needs no Spark.
"""

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.columns import valid_text
from foliomill.llm.kernels import token_files as kernels
from foliomill.llm.tasks import map_batches, map_column
from foliomill.operators.joins import join_lookup
from foliomill.operators.ranking import with_running_total
from foliomill.sources.filesystem import escape_glob
from foliomill.sources.scratch import discard, materialize
from foliomill.sources.tables import read_parquet

# Stored in place of a null key. Like null, it sorts first.
_NULL_KEY_SENTINEL = -(2**63)
_FILE_NAME_PATTERN = r"^part-(\d+)-.*c(\d+)\.txt$"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: Broadcast,
    end_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    file_ids: int = 2**22,
    block_ids: int = 2048,
    escape_bits: int = 15,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``key_col`` order.

    ``folder`` must not already contain token files. Each file holds about ``file_ids`` token ids,
    and documents never span files. A null or empty text is encoded as just ``end_id``. Null keys
    sort first, and rows with duplicate keys are all kept, ordered by text hash. Other columns are
    ignored.

    Files are committed by Spark's own writer, so a failed task leaves no partial output. The index
    is written last, so an incomplete folder cannot be read.
    """
    if not (
        file_ids > 0 and block_ids > 0 and 0 < escape_bits <= 32 and 0 <= end_id < 2**31
    ):
        raise ValueError(
            "sizes must be positive, escape_bits at most 32 and end_id an id"
        )
    keyed_df = docs_df.select(
        F.coalesce(F.col(key_col).cast("bigint"), F.lit(_NULL_KEY_SENTINEL)).alias(
            "key"
        ),
        valid_text(text_col).alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = ["key", F.xxhash64("text"), "origin"]
    files_df = map_batches(
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("key", "text"),
        kernels.pack_files,
        "content binary",
        tokenizer=tokenizer,
        end_id=end_id,
        file_ids=file_ids,
        block_ids=block_ids,
        escape_bits=escape_bits,
    )
    # Spark has no binary sink, but its text sink writes a value's bytes unchanged.
    writer = files_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{folder}/files", compression="none", lineSep="\n")
    _write_index(docs_df.sparkSession, folder)


def read_token_files(
    spark: SparkSession, folder: str, key_col: str = "doc_id", packed: bool = False
) -> DataFrame:
    """Read ``(<key_col>, start, n_tokens, ids)`` for each document.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed`` is set,
    a binary value of little-endian unsigned 32-bit integers. A file that is corrupt, or listed in
    the index but missing, raises an error.
    """
    index_df = read_parquet(spark, "file string, start bigint", f"{folder}/index")
    files_df = _files(spark, folder)
    if missing := index_df.join(files_df.select("file"), "file", "anti").first():
        raise FileNotFoundError(f"{missing.file} is missing from {folder}")
    docs_df = map_batches(
        join_lookup(files_df, index_df, ["file"]).select("file", "start", "content"),
        kernels.unpack_files,
        f"key bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}",
        packed=packed,
    )
    return docs_df.select(
        F.nullif("key", F.lit(_NULL_KEY_SENTINEL)).alias(key_col),
        "start",
        "n_tokens",
        "ids",
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(escape_glob(f"{folder}/files"))
    return files_df.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _write_index(spark: SparkSession, folder: str) -> None:
    """Write the offset index from committed file headers, ordered by task and file counter."""
    header = F.substring("content", 1, kernels.HEADER_BYTES)
    token_counts_df = materialize(
        _files(spark, folder)
        .select("file", header.alias("header"))
        .select(
            "file",
            F.regexp_extract("file", _FILE_NAME_PATTERN, 1).cast("int").alias("task"),
            F.regexp_extract("file", _FILE_NAME_PATTERN, 2).cast("int").alias("count"),
            map_column(spark, F.col("header"), kernels.count_ids, "bigint").alias(
                "n_ids"
            ),
        )
    )
    offsets_df = with_running_total(
        token_counts_df, "n_ids", (), block="task", order="count"
    )
    offsets_df.select("file", F.col("before").alias("start"), "n_ids").write.parquet(
        f"{folder}/index"
    )
    discard(token_counts_df)
