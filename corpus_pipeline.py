"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. ``sf_dir`` contains the
labelled documents and the benchmark. Every stage except the last returns a subset of ``docs`` and
preserves its columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from foliomill.llm import bpe
from foliomill.llm.decontamination import Decontaminator
from foliomill.llm.jaccard import JaccardJoin
from foliomill.llm.tables import (
    read_corpus_table,
    train_corpus_ranker,
    build_quality_rules,
)
from foliomill.session import build_session
from foliomill.sources.scratch import discard, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or dissimilar to the trusted set."""
    return build_quality_rules(docs, sf_dir).keep_passing(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty text."""
    ranker, threshold = train_corpus_ranker(spark, sf_dir)
    return ranker.keep_strong(docs, threshold)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return JaccardJoin().drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return Decontaminator(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Null text has no ids."""
    return bpe.encode_with_digests(docs, bpe.load_tokenizer(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with scratch_scope() as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline over a corpus folder, and write its result to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("target")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.target)


if __name__ == "__main__":
    main()
