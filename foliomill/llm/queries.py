"""Predefined queries that take ``(spark, data_dir)`` and run one operator over a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm import bpe, licenses, sharding, token_files
from foliomill.llm.columns import text_or_empty
from foliomill.llm.decontamination import Decontaminator
from foliomill.llm.jaccard import JaccardJoin
from foliomill.llm.tables import (
    read_corpus_table,
    is_held_out,
    train_corpus_ranker,
    build_quality_rules,
)
from foliomill.sources.scratch import scratch_folder

N_SHARDS = 16
PASSING_SCORE = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoded_df = bpe.encode_with_digests(
        _read_documents(spark, data_dir), bpe.load_tokenizer(spark)
    )
    return encoded_df.drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and locate the closest match in each."""
    decontaminator = Decontaminator(read_corpus_table(spark, data_dir, "benchmark"))
    leaks_by_distance = F.transform(
        "leaks",
        lambda leak: F.struct(leak["distance"].alias("distance"), leak.alias("leak")),
    )
    closest = F.array_min(leaks_by_distance)["leak"]
    return decontaminator.with_leaks(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.array_size("leaks") > 0).alias("contaminated"),
        F.array_size("leaks").alias("n_items"),
        closest["item"].alias("item_id"),
        closest["distance"].alias("edit_distance"),
        closest["first_word"].alias("first_word"),
        closest["n_words"].alias("passage_words"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate component."""
    return JaccardJoin().components(_read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by byte size and return their shard assignments.

    ``slot`` is a document's position within its shard. The sharding strategy (``law``) depends on
    byte sizes as well as the key, so the assignment after adding a shard (``grown_shard``) is not
    predetermined.
    """
    docs_df = _read_documents(spark, data_dir)
    folder = scratch_folder(spark, "shards")
    store = sharding.SlotMapStore(spark, f"{folder}/maps")
    slot_map = store.load(store.rebalance(docs_df, N_SHARDS))
    return sharding.write_shards(docs_df, slot_map, f"{folder}/shards").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's token offset and checksum."""
    folder = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir), folder, bpe.load_tokenizer(spark)
    )
    tokens_df = token_files.read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses as one SPDX expression, or null if it has none."""
    scanned_df = licenses.scan_licenses(
        _read_documents(spark, data_dir), licenses.get_builtin_licenses(spark)
    )
    return scanned_df.select(
        "doc_id",
        F.nullif(F.array_join("licenses", " AND "), F.lit("")).alias("license"),
        F.array_size("licenses").alias("n_licenses"),
        "is_license_text",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, likelihood ratio against trusted text, and filter result."""
    docs_df = _read_documents(spark, data_dir).select("doc_id", "text")
    return build_quality_rules(docs_df, data_dir).judge(docs_df).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the pairwise ranker, scaled so the decision threshold is 0.3."""
    docs_df = _read_documents(spark, data_dir)
    ranker, threshold = train_corpus_ranker(spark, data_dir)
    return ranker.score(docs_df, threshold, at_cut=PASSING_SCORE).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= PASSING_SCORE).cast("int").alias("predicted"),
    )
