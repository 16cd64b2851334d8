"""Full-text indexing and search of the books, ranked by BM25 (Robertson and Walker, 1994)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.frames import create_literal_df
from foliomill.operators.joins import join_lookup
from foliomill.operators.words import explode_words
from foliomill.session import half_size_partitions
from foliomill.sources.keyed import KeyedTable, bucket_by
from foliomill.sources.scratch import materialize, scratch_scope
from foliomill.sources.tables import read_parquet, replace_table
from foliomill.sources.versions import Versions

# K1 controls term frequency saturation, and B controls document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

_POSTINGS_PER_BUCKET = 20_000_000
_MIN_BUCKETS = 8


class SearchIndex:
    """An inverted index in ``root`` that maps each word to its books and term frequencies."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def replace(self, pages: DataFrame) -> None:
        """Rebuild the index from ``pages``. Searches use the old index until the rebuild commits.

        Book length is denormalised into each posting to avoid a lookup at query time.
        """
        with scratch_scope(), self._versions.publishing() as folder:
            words = explode_words(pages, "identifier")
            counts = materialize(words.groupBy("word", "identifier").count())
            lengths = materialize(
                counts.groupBy("identifier").agg(F.sum("count").alias("n_words"))
            )
            totals = lengths.selectExpr(
                "count(*) AS n_books", "avg(n_words) AS mean_words"
            )
            replace_table(totals, f"{folder}/totals")
            n_buckets = max(counts.count() // _POSTINGS_PER_BUCKET, _MIN_BUCKETS)
            # Postings are clustered by book, so shuffle data compresses better with its ID first.
            counts_by_book = counts.select("identifier", "word", "count")
            postings = join_lookup(counts_by_book, lengths, ["identifier"])
            with half_size_partitions(self._spark):
                bucket_by(postings, "word", f"{folder}/postings", n_buckets)

    def search(self, query: str) -> DataFrame:
        """Return ``(identifier, n_words, n_terms, n_hits, score)`` for books with any query term.

        Only the buckets for those terms are read. Case, term order and duplicates are ignored.
        """
        folder = self._versions.current("totals").removesuffix("/totals")
        totals = read_parquet(
            self._spark, "n_books bigint, mean_words double", f"{folder}/totals"
        )
        n_books, mean_words = totals.first()
        query_words = explode_words(
            create_literal_df(self._spark, [(query,)], "text string")
        )
        terms = {word for (word,) in query_words.collect()}
        postings = KeyedTable(self._spark, f"{folder}/postings").rows(terms)

        term_stats = F.broadcast(
            postings.groupBy("word").agg(F.count("*").alias("holders"))
        )
        doc_freq = F.col("holders")
        term_freq = F.col("count")
        idf = F.log(1 + (n_books - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1 - BM25_B + BM25_B * F.col("n_words") / F.lit(mean_words)
        term_score = (
            idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)
        )
        return (
            postings.join(term_stats, "word")
            .groupBy("identifier", "n_words")
            .agg(
                F.count("*").alias("n_terms"),
                F.sum(term_freq).alias("n_hits"),
                F.sum(term_score).alias("score"),
            )
        )
