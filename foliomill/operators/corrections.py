"""Correct OCR errors in book text that have exactly one candidate in the lexicon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.expressions import let
from foliomill.functions.numbers import percentage, total
from foliomill.functions.text import split_words, split_words_and_separators
from foliomill.operators.joins import join_lookup_materialized
from foliomill.operators.words import (
    misreading_candidates,
    explode_words,
    with_known_flag,
)
from foliomill.sources.scratch import materialize

_PAGE_KEY_COLUMNS = ["identifier", "file_name", "position"]


def correct_pages(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each page's ``corrected_text`` and its suspicious word counts before and after.

    An unknown word is replaced if exactly one lexicon word is at edit distance 1. All other text is
    preserved. Only unknown words are joined to the corrections table; the text is shuffled once.
    """
    pages = materialize(pages.select(*_PAGE_KEY_COLUMNS, "text"))
    unambiguous = misreading_candidates(pages, lexicon).filter("n_candidates = 1")
    corrections = materialize(unambiguous.select("word", "correction"))
    unknown_words = with_known_flag(
        explode_words(pages, *_PAGE_KEY_COLUMNS), lexicon
    ).filter("NOT known")
    correction_entry = F.when(F.isnotnull("correction"), F.struct("word", "correction"))
    page_corrections = (
        join_lookup_materialized(unknown_words, corrections, ["word"], "left")
        .groupBy(*_PAGE_KEY_COLUMNS)
        .agg(
            F.count("correction").alias("n_corrected"),
            F.count("*").alias("suspicious_before"),
            F.map_from_entries(F.collect_set(correction_entry)).alias("fixes"),
        )
    )

    def correct_token(token: Column) -> Column:
        correction = F.try_element_at("fixes", F.lower(token))
        return F.coalesce(
            let(correction, lambda replacement: _match_case(token, replacement)), token
        )

    corrected_pages = (
        pages.join(page_corrections, _PAGE_KEY_COLUMNS, "left")
        .fillna(0, ["n_corrected", "suspicious_before"])
        .select(
            *_PAGE_KEY_COLUMNS,
            F.array_join(
                F.transform(split_words_and_separators(F.col("text")), correct_token),
                "",
            ),
            F.size(split_words(F.col("text"))).cast("bigint"),
            "n_corrected",
            "suspicious_before",
        )
        .toDF(
            *_PAGE_KEY_COLUMNS,
            "corrected_text",
            "word_count",
            "n_corrected",
            "suspicious_before",
        )
    )
    return _with_suspicious_percentages(corrected_pages)


def correction_report(corrected_pages: DataFrame) -> DataFrame:
    """Return one row with the overall suspicious word percentage before and after correction."""
    count_cols = ("word_count", "n_corrected", "suspicious_before")
    return _with_suspicious_percentages(
        corrected_pages.agg(*[total(name).alias(name) for name in count_cols])
    )


def _with_suspicious_percentages(counts: DataFrame) -> DataFrame:
    word_count = F.col("word_count")
    before = F.col("suspicious_before")
    after = before - F.col("n_corrected")
    return counts.withColumns(
        {
            "suspicious_after": after,
            "pct_before": percentage(before, word_count),
            "pct_after": percentage(after, word_count),
        }
    )


def _match_case(word: Column, correction: Column) -> Column:
    """Uppercase or capitalise ``correction`` to match the case of ``word``."""
    is_uppercase = word.rlike(r"\p{Lu}.*\p{Lu}") & ~word.rlike(r"\p{Ll}")
    capitalised = F.concat(
        F.upper(F.substring(correction, 1, 1)), F.substr(correction, F.lit(2))
    )
    return (
        F.when(correction.isNull(), None)
        .when(is_uppercase, F.upper(correction))
        .when(word.rlike(r"\A\p{Lu}"), capitalised)
        .otherwise(correction)
    )
