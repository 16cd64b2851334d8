"""BPE encoding and decoding, with divide-and-conquer encoding for long texts.

A long text is recursively halved into short chunks (leaves), which are distributed across the
cluster and encoded independently. Adjacent chunks are then merged bottom-up by re-encoding a
growing window around each boundary until it matches both sides. The token IDs are identical to
those of the unsplit text, even if a split falls inside a word, a run of spaces or a special token.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from foliomill.llm.columns import valid_text
from foliomill.llm.kernels import bpe as kernels
from foliomill.llm.tasks import map_batches, map_column

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_CHARS = 65_536


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a byte-level BPE definition in the ``tokenizers`` library's format.

    ``path`` only needs to exist on the driver. It defaults to ``DEFAULT_TOKENIZER`` under the
    ``TOKENIZER_DIR`` environment variable. Tokenizers that modify their input or use a different
    pre-tokenizer are rejected, because their chunks could not be merged exactly.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


def encode(
    docs: DataFrame,
    tokenizer: Broadcast,
    key_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = CHUNK_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Encode ``docs`` as ``(key_col, ids)``, without added special tokens, truncation or padding.

    Null or empty text yields no IDs, and invalid UTF-8 is replaced with U+FFFD. Keys may be null or
    duplicated: each input row yields one output row. Other columns are ignored. Texts of up to
    ``leaf_chars`` bytes are encoded as a single chunk, without a shuffle.

    ``decoded`` adds the same column as :func:`decode`, without a second Python worker per task.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    df = docs.select(F.col(key_col).alias("key"), valid_text(text_col).alias("text"))
    is_short = F.octet_length("text") <= leaf_chars
    short_df = _add_token_ids(
        df.filter(is_short), kernels.encode_last_column, tokenizer, decoded
    )
    long_df = _encode_in_chunks(df.filter(~is_short), tokenizer, leaf_chars, decoded)
    return short_df.unionByName(long_df).withColumnRenamed("key", key_col)


def decode(
    df: DataFrame,
    tokenizer: Broadcast,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_col`` with text decoded from ``ids_col``, including special tokens.

    A null array decodes to an empty string. Null and unknown IDs are skipped, and incomplete UTF-8
    sequences decode to U+FFFD.
    """
    non_null_ids = F.array_compact(F.col(ids_col).cast("array<int>"))
    decoded = map_column(
        df.sparkSession,
        non_null_ids,
        kernels.decode_column,
        "string",
        tokenizer=tokenizer,
    )
    return df.withColumn(output_col, decoded)


def encode_with_digests(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Encode ``docs`` and add SHA-256 digests of the comma-separated IDs and the decoded text."""
    return encode(docs, tokenizer, decoded=True).select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _encode_in_chunks(
    df: DataFrame, tokenizer: Broadcast, leaf_chars: int, decoded: bool
) -> DataFrame:
    """Split each text into chunks, encode them in parallel and merge the results.

    Chunks are grouped by key and text digest, both of which are stable across task retries.
    Duplicate rows are encoded once, so no group is larger than a single text.
    """
    hashed_df = df.select("key", F.sha2("text", 256).alias("digest"), "text")
    schema = f"{hashed_df.schema[:-1].toDDL()}, leaf int, text string"
    chunks = map_batches(hashed_df, kernels.halve_texts, schema, leaf_chars=leaf_chars)
    distinct_chunks = (
        chunks.groupBy(*chunks.columns).count().select("count", *chunks.columns)
    )
    grouped_df = (
        _add_token_ids(
            distinct_chunks, kernels.encode_last_column, tokenizer, decoded=False
        )
        .groupBy("key", "digest", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"].alias("leaves")
        )
    )
    merged_df = _add_token_ids(
        grouped_df.drop("digest"), kernels.join_last_column, tokenizer, decoded
    )
    return merged_df.withColumn("count", F.explode(F.sequence(F.lit(1), "count"))).drop(
        "count"
    )


def _add_token_ids(
    df: DataFrame, kernel: Callable, tokenizer: Broadcast, decoded: bool
) -> DataFrame:
    schema = f"{df.schema[:-1].toDDL()}, ids array<int>{', decoded string' if decoded else ''}"
    return map_batches(df, kernel, schema, tokenizer=tokenizer, decoded=decoded)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    has_context_sensitive_tokens = any(
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or {*" \n"} & {*token["content"]}
        for token in definition.get("added_tokens", [])
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in ("dropout", "ignore_merges"))
        and not any(
            model.get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not has_context_sensitive_tokens
    )
