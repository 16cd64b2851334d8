"""Quality filtering in pure Spark SQL: two fixed thresholds and a likelihood ratio score.

The ratio compares two multinomials over hashed n-grams, one fitted on trusted documents and one on
the whole raw corpus (Xie et al., 2023). Each word yields three n-grams: its unigram, its bigram
with the next word, and the byte pair at the boundary between them, which captures markup and
all-caps patterns regardless of vocabulary. A document's score is its mean log ratio per n-gram:
about 0 or above for text resembling the trusted set, and far below for text specific to the raw
corpus.

Every text is counted, but exact and near duplicates share a single unit of weight. Otherwise a
clean text would inflate its own n-grams in the raw multinomial and score lower the more often it
was duplicated.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.expressions import let
from foliomill.llm.columns import constant_array, text_or_empty, split_on_whitespace
from foliomill.operators.frames import unique_column_name
from foliomill.operators.joins import join_lookup
from foliomill.sources.scratch import materialize, scratch_scope

# Near-duplicate detection: words per shingle, and shingle hashes per bottom-k MinHash sketch.
_RUN_WORDS, _SKETCH_RUNS = 5, 15


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted to raw probability for each n-gram hash bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        raw_df: DataFrame,
        text_col: str = "text",
        hash_bits: int = 15,
        smoothing: float = 2.0,
    ) -> "LikelihoodRatio":
        """Fit on both tables, weighting each text by its inverse duplicate count in its table.

        Raw counts are scaled to the trusted total and ``smoothing`` is added to both, so sparse
        buckets have a ratio near 1. If either table has no words, all ratios are 1.
        """
        n_buckets = 2**hash_bits
        text = text_or_empty(text_col).alias("text")
        texts_df = trusted_df.select(text, F.lit(True).alias("trusted")).union(
            raw_df.select(text, F.lit(False))
        )
        global_window = Window.partitionBy()
        scale = F.try_divide(
            F.sum("seen").over(global_window), F.sum("raw").over(global_window)
        )
        log_ratio = F.log(
            (F.col("seen") + smoothing) / (F.col("raw") * scale + smoothing)
        )
        with scratch_scope():
            counts_df = _count_ngrams_by_bucket(_add_weights(texts_df), n_buckets)
            log_ratios = dict(
                counts_df.select("bucket", F.round(log_ratio, 4)).collect()
            )
        return cls(tuple(log_ratios.get(bucket) or 0.0 for bucket in range(n_buckets)))

    def score(self, words: Column) -> Column:
        """Return the mean log ratio over the n-grams of ``words``, or 0 if there are none."""
        log_ratios = constant_array(self.log_ratios)

        def score_word(word: Column, index: Column) -> Column:
            buckets = _ngram_buckets(
                word, F.get(words, index + 1), len(self.log_ratios)
            )
            unigram, bigram, boundary = (
                F.get(log_ratios, bucket) for bucket in buckets
            )
            return unigram + bigram + boundary

        total = F.aggregate(
            F.transform(words, score_word), F.lit(0.0), lambda acc, x: acc + x
        )
        return total / F.greatest(3.0 * F.size(words), F.lit(1.0))


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Applied per row, so identical texts get identical results."""

    ratio: LikelihoodRatio
    min_score: float = -0.25
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the quality metric and flag columns. All counts are 0 for a null text.

        - ``n_words``: number of words.
        - ``word_chars``: number of code points in words.
        - ``n_symbols``: number of ``#*$%&|<>`` characters.
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: number of words in trigrams that occur more than once.
        - ``base_failed``: true if there are too few words or too many repeated words.
        - ``log_ratio``: the likelihood ratio score.
        - ``kept``: true if the base checks pass and the score is at least ``min_score``.
        """
        metrics_col = unique_column_name(docs_df, "measures")
        # A generator stops Catalyst from inlining the expression into each field and later filter.
        metrics_df = docs_df.withColumn(
            metrics_col, F.explode(F.array(self._measures(text_or_empty(text_col))))
        )
        metrics = {
            field: F.col(metrics_col)[field]
            for field in metrics_df.schema[metrics_col].dataType.names
        }
        score = metrics.pop("log_ratio")
        base_failed = (metrics["n_words"] < self.min_words) | (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        passed = ~base_failed & (score >= self.min_score)
        result_cols = {"base_failed": base_failed, "kept": passed, "log_ratio": score}
        return metrics_df.withColumns(metrics | result_cols).drop(metrics_col)

    def keep_passing(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter ``docs_df`` to the rows that pass, preserving the original columns."""
        wrapped_df = docs_df.select(
            F.struct("*").alias("row"), F.col(text_col).alias("text")
        )
        return self.judge(wrapped_df).filter("kept").select("row.*")

    def _measures(self, text: Column) -> Column:
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        )

        def build_metrics(words: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.concat_ws("", words)),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
                "n_dup_lines": let(
                    lines, lambda x: F.size(x) - F.size(F.array_distinct(x))
                ),
                "n_repeat_words": _count_repeated_words(words),
            }
            fields = [
                count.cast("bigint").alias(name) for name, count in counts.items()
            ]
            return F.struct(*fields, self.ratio.score(words).alias("log_ratio"))

        return let(split_on_whitespace(text), build_metrics)


def _add_weights(texts_df: DataFrame) -> DataFrame:
    """Add ``weight``, the inverse duplicate count, to each ``(trusted, text)`` row."""
    keyed_df = texts_df.withColumn("text_id", F.xxhash64("trusted", "text"))
    joined_df = join_lookup(
        keyed_df, materialize(_count_duplicates(keyed_df)), ["text_id"], "left"
    )
    return joined_df.select(
        "trusted", "text", (1 / F.coalesce("copies", F.lit(1))).alias("weight")
    )


def _count_duplicates(texts_df: DataFrame) -> DataFrame:
    """Return ``(text_id, copies)`` for texts with exact or near duplicates.

    ``copies`` includes the text itself. Exact duplicates are counted. Near duplicates are estimated
    as the median, over the shingles in a text's sketch, of the number of rows whose sketch contains
    that shingle. The median makes the estimate robust to small edits and shared boilerplate lines.
    """
    sketches_df = materialize(
        texts_df.select(
            "trusted", "text_id", _minhash_sketch(F.col("text")).alias("runs")
        )
        .groupBy("trusted", "text_id", "runs")
        .agg(F.count("*").alias("copies"))
    )
    median_index = F.shiftright(F.size("runs"), 1).alias("middle")
    shingles_df = sketches_df.withColumn("run", F.explode("runs")).select(
        "text_id", "copies", median_index, F.xxhash64("trusted", "run").alias("run")
    )
    shared_shingles_df = materialize(
        shingles_df.groupBy("run")
        .agg(F.sum("copies").alias("holders"), F.count("*").alias("n_texts"))
        .filter("n_texts > 1")
        .drop("n_texts")
    )
    near_duplicates_df = (
        join_lookup(shingles_df.drop("copies"), shared_shingles_df, ["run"])
        .groupBy("text_id", "middle")
        .agg(F.sort_array(F.collect_list("holders"), asc=False).alias("holders"))
        .select("text_id", F.get("holders", F.col("middle")).alias("copies"))
    )
    counts_df = near_duplicates_df.union(
        sketches_df.select("text_id", "copies")
    ).filter("copies > 1")
    return counts_df.groupBy("text_id").agg(F.max("copies").alias("copies"))


def _minhash_sketch(text: Column) -> Column:
    """Return the bottom-k MinHash sketch of ``text``: its smallest distinct shingle hashes."""
    # Sort outside ``let`` so that Spark uses codegen and sorts unboxed primitives.
    hashes = F.sort_array(let(split_on_whitespace(text), _hash_shingles))
    return F.slice(F.array_distinct(hashes), 1, _SKETCH_RUNS)


def _hash_shingles(words: Column) -> Column:
    """Hash each shingle of ``words``. A text shorter than the shingle size is a single shingle."""

    def hash_shingle(word: Column, start: Column) -> Column:
        return F.xxhash64(
            word, *(F.get(words, start + offset) for offset in range(1, _RUN_WORDS))
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_RUN_WORDS - 1), F.lit(1))
    )
    return F.transform(first_words, hash_shingle)


def _count_ngrams_by_bucket(weighted_df: DataFrame, n_buckets: int) -> DataFrame:
    """Return ``(bucket, seen, raw)``: the weighted trusted and raw n-gram counts per bucket."""
    words_df = weighted_df.select(
        "trusted", "weight", split_on_whitespace(F.col("text")).alias("words")
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams_df = words_df.select(
        "trusted",
        "weight",
        F.inline(F.arrays_zip("words", next_words)).alias("word", "next"),
    )
    buckets = F.array(*_ngram_buckets(F.col("word"), F.col("next"), n_buckets))
    trusted_count, raw_count = (
        F.sum(F.when(condition, F.col("weight")).otherwise(0.0))
        for condition in (F.col("trusted"), ~F.col("trusted"))
    )
    return (
        bigrams_df.select("trusted", "weight", F.explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(trusted_count.alias("seen"), raw_count.alias("raw"))
    )


def _ngram_buckets(word: Column, next_word: Column, n_buckets: int) -> list[Column]:
    """Return the buckets of a word's three n-grams. ``next_word`` is null for the last word."""
    boundary_bytes = (
        F.substring(word.cast("binary"), -1, 1),
        F.substring(next_word.cast("binary"), 1, 1),
    )
    hashes = (F.hash(word), F.hash(word, F.lit(0), next_word), F.hash(*boundary_bytes))
    return [value.bitwiseAND(n_buckets - 1) for value in hashes]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes duplicate trigrams adjacent. Primitives sort much faster than structs, so a first
    pass packs 32 bits of each trigram's hash and its start index into one long. Only the duplicate
    candidates from that pass are then compared by their full hash.
    """

    def hash_trigram(word: Column, start: Column) -> Column:
        return F.xxhash64(word, F.get(words, start + 1), F.get(words, start + 2))

    def pack_trigram(word: Column, start: Column) -> Column:
        return F.shiftleft(hash_trigram(word, start), 32).bitwiseOR(start)

    def build_trigram_struct(start: Column) -> Column:
        return F.struct(
            hash_trigram(F.get(words, start), start).alias("hash"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(3))
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _keep_duplicates_by_key(
        F.transform(first_words, pack_trigram), lambda x: F.shiftright(x, 32)
    )
    trigrams = F.transform(
        candidates, lambda x: build_trigram_struct(x.bitwiseAND(2**31 - 1).cast("int"))
    )
    return let(
        F.sort_array(_keep_duplicates_by_key(trigrams, lambda x: x["hash"])["start"]),
        count_covered_words,
    )


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the ``values`` whose ``key`` occurs more than once. Values must sort by key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
