"""Tokenization and word-level analysis of book text.

A word is a maximal sequence of letters and marks, lower-cased but not normalised. It is known if
it appears in the lexicon. ``pages`` follows the output schema of ``book_pages``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.expressions import to_named_columns
from foliomill.functions.numbers import floor_to_decade, percentage
from foliomill.functions.text import split_words
from foliomill.operators.frames import with_pushdown_barrier
from foliomill.operators.joins import join_lookup, join_lookup_materialized
from foliomill.operators.pages import explode_pages, join_to_books
from foliomill.session import half_size_partitions
from foliomill.sources.scratch import materialize


def explode_words(pages: DataFrame, *keep_cols: str, outer: bool = False) -> DataFrame:
    """Return one ``(keep_cols..., word)`` row per word occurrence.

    With ``outer``, a page without words produces one row with a null ``word``.
    """
    explode = F.explode_outer if outer else F.explode
    tokenized = pages.select(*keep_cols, split_words(F.col("text")).alias("runs"))
    words = with_pushdown_barrier(tokenized, "runs").select(
        *keep_cols, explode("runs").alias("word")
    )
    return words.withColumn("word", F.lower("word"))


def distinct_lexicon_words(lexicon: DataFrame, *keep_cols: str) -> DataFrame:
    """Lower-case and deduplicate the lexicon. ``keep_cols`` must have one value per word."""
    return lexicon.select(F.lower("word").alias("word"), *keep_cols).distinct()


def with_known_flag(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a boolean ``known`` column indicating whether ``word`` is in the lexicon."""
    known_words = distinct_lexicon_words(lexicon).withColumn("known", F.lit(True))
    return join_lookup_materialized(words, known_words, ["word"], "left").fillna(
        False, ["known"]
    )


def filter_known_words(
    words: DataFrame, lexicon: DataFrame, *lexicon_cols: str
) -> DataFrame:
    """Keep rows whose ``word`` is in the lexicon, adding the columns ``lexicon_cols``."""
    return join_lookup_materialized(
        words, distinct_lexicon_words(lexicon, *lexicon_cols), ["word"]
    )


def volume_ocr_quality(
    catalogue: DataFrame, files: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the percentage of unknown words per volume, since books have no OCR metrics."""
    word_count = F.count("word")
    suspicious_count = F.count_if(F.isnotnull("word") & ~F.col("known"))
    counts = (
        with_known_flag(
            explode_words(explode_pages(files), "file_name", outer=True), lexicon
        )
        .groupBy("file_name")
        .agg(
            word_count.alias("word_count"),
            suspicious_count.alias("suspicious_word_count"),
            percentage(suspicious_count, word_count).alias("suspicious_pct"),
        )
    )
    volumes = join_to_books(counts, catalogue)
    return volumes.select("identifier", "file_name", "year", *counts.columns[1:])


def word_trends(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count occurrences and distinct books for each known word per decade.

    Rates are per million known words, so poorer OCR in a decade does not lower them.
    """
    dated_pages = pages.filter(F.isnotnull("year")).withColumn(
        "decade", floor_to_decade(F.col("year"))
    )
    # Counting distinct books shuffles one row per book and word; integer word IDs make that shuffle
    # much smaller. Materialize the IDs so that both joins see the same values.
    word_id = F.monotonically_increasing_id()
    indexed_lexicon = materialize(
        distinct_lexicon_words(lexicon).withColumn("word_id", word_id)
    )
    # Each window partition has at most one row per lexicon word.
    decade_total = F.sum("occurrences").over(Window.partitionBy("decade"))
    trends = (
        filter_known_words(
            explode_words(dated_pages, "decade", "identifier"),
            indexed_lexicon,
            "word_id",
        )
        .groupBy("decade", "word_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("identifier").alias("n_books"),
        )
        .withColumn("per_million", F.col("occurrences") * 1e6 / decade_total)
    )
    with half_size_partitions(pages.sparkSession):
        trends = materialize(trends)
    trends_with_words = join_lookup(trends, indexed_lexicon, ["word_id"])
    return trends_with_words.select(
        "decade", "word", "occurrences", "n_books", "per_million"
    )


def keyword_in_context(
    catalogue: DataFrame, files: DataFrame, keyword: str, context_size: int = 5
) -> DataFrame:
    """Return each ``keyword`` match with up to ``context_size`` same-page words on either side."""

    def fold_case(text: Column) -> Column:
        # Sigma is the only letter whose lower-case form depends on what follows it.
        return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))

    def extract_context(word_no: Column) -> Column:
        start = F.greatest(word_no - context_size, F.lit(1))
        return F.struct(
            word_no.alias("word_no"),
            F.array_join(F.slice("words", start, word_no - start), " ").alias(
                "left_context"
            ),
            F.array_join(F.slice("words", word_no + 1, context_size), " ").alias(
                "right_context"
            ),
        )

    search_term = F.lower(F.lit(keyword))
    match_positions = F.transform(
        "words", lambda word, index: F.when(word == search_term, index + 1)
    )
    exploded_contexts = F.inline(
        F.transform(F.array_compact(match_positions), extract_context)
    )
    matches = (
        explode_pages(files)
        .filter(fold_case(F.col("text")).contains(fold_case(search_term)))
        .withColumn(
            "words", F.transform(split_words(F.col("text")), lambda word: F.lower(word))
        )
        .select("file_name", "position", "page", exploded_contexts)
    )
    location_cols = ["identifier", "file_name", "position", "word_no"]
    return join_to_books(matches, catalogue).select(
        *location_cols, "page", "year", "left_context", "right_context"
    )


def misreading_candidates(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Match each unknown word to the most frequent known word at edit distance 1, if there is one.

    Two words are one edit apart if and only if they share a deletion pattern: a word with one code
    point deleted, plus the deletion position. Candidates can therefore be found with an equi-join,
    in which the number of matches per pattern is bounded by the alphabet size.
    """
    corpus_words = explode_words(pages).selectExpr(
        "word", "1 AS seen", "false AS known"
    )
    lexicon_words = distinct_lexicon_words(lexicon).selectExpr(
        "word", "0 AS seen", "true AS known"
    )
    vocabulary = materialize(
        corpus_words.unionByName(lexicon_words)
        .groupBy("word")
        .agg(F.sum("seen").alias("occurrences"), F.bool_or("known").alias("known"))
    )
    known_words = vocabulary.filter("known")
    max_length = known_words.agg(F.max(F.length("word"))).scalar()
    unknown_words = vocabulary.filter(
        ~F.col("known") & (F.length("word") <= max_length + 1)
    )

    # Position 0 means no deletion. The union covers, in order, substitution, deletion and insertion.
    deletions = _single_char_deletions(known_words).filter("place > 0")
    insertions = known_words.withColumns(
        {
            "rest": F.col("word"),
            "place": F.explode(F.sequence(F.lit(1), F.length("word") + 1)),
        }
    )
    patterns = (
        deletions.unionByName(deletions.withColumn("place", F.lit(0)))
        .unionByName(insertions)
        .selectExpr("rest", "place", "word AS candidate", "occurrences AS frequency")
    )
    return (
        _single_char_deletions(unknown_words)
        .join(patterns, ["rest", "place"])
        .select("word", "occurrences", "candidate", "frequency")
        .distinct()
        .groupBy("word", "occurrences")
        .agg(
            F.count("*").alias("n_candidates"),
            F.min_by("candidate", F.struct(-F.col("frequency"), "candidate")).alias(
                "correction"
            ),
        )
    )


def letter_confusions(misreadings: DataFrame) -> DataFrame:
    """Count OCR code point confusions, using only misreadings with a single candidate correction.

    ``printed`` is empty for an OCR insertion, and ``read_as`` is empty for a deletion.
    """
    mismatch_sql = "substr(word, i, 1) != substr(correction, i, 1)"
    edit_position_sql = f"array_position(transform(sequence(1, length(word) + 1), i -> {mismatch_sql}), true)"
    edit_cols = to_named_columns(
        printed="if(length(word) > length(correction), '', substr(correction, place, 1))",
        read_as="if(length(word) < length(correction), '', substr(word, place, 1))",
    )
    return (
        misreadings.filter(F.col("n_candidates") == 1)
        .withColumn("place", F.expr(edit_position_sql))
        .groupBy(*edit_cols)
        .agg(
            F.count("*").alias("n_words"),
            F.sum("occurrences").alias("occurrences"),
            F.min_by("word", F.struct(-F.col("occurrences"), "word")).alias("example"),
        )
    )


def _single_char_deletions(words: DataFrame) -> DataFrame:
    """Explode words into variants (``rest``) with the code point at ``place`` deleted (0: none)."""
    return words.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length("word")))
    ).withColumn(
        "rest", F.expr("concat(left(word, place - 1), substr(word, place + 1))")
    )
