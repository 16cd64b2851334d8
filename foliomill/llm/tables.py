"""Schemas and readers for corpus tables, and helpers that train models on the corpus labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.quality_ranker import Threshold, Preferences, Ranker
from foliomill.llm.quality_rules import LikelihoodRatio, QualityRules
from foliomill.operators.joins import join_lookup
from foliomill.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_parquet(spark, SCHEMAS[name], f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the ranker's 20% test split, based on a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled documents as ``(doc_id, text, quality)``, using each one's lowest label."""
    labels_df = read_corpus_table(spark, data_dir, "labels").dropna(
        subset=["doc_id", "quality"]
    )
    min_labels_df = labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return join_lookup(docs_df, min_labels_df, ["doc_id"])


def build_quality_rules(docs_df: DataFrame, data_dir: str) -> QualityRules:
    """Fit rules for ``docs_df``, using corpus documents labelled as good as the trusted set."""
    trusted_df = read_labelled_documents(docs_df.sparkSession, data_dir).filter(
        "quality = 1"
    )
    return QualityRules(LikelihoodRatio.fit(trusted_df, docs_df))


def train_corpus_ranker(spark: SparkSession, data_dir: str) -> tuple[Ranker, Threshold]:
    """Fit a ranker and its decision threshold on the labelled documents that are not held out."""
    train_df = read_labelled_documents(spark, data_dir).filter(~is_held_out())
    ranker = Ranker.fit(Preferences.from_labels(train_df, "quality"))
    return ranker, ranker.cut_by_labels(train_df, "quality")
