"""Extract words, word confidences and plain text from the body of ALTO pages.

Each page is aggregated within its own row, so individual words are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions import markup
from foliomill.functions.numbers import parse_decimal
from foliomill.operators.audit import (
    ALTO_KINDS,
    audit_files,
    filter_page_files,
    has_metrics,
)
from foliomill.operators.frames import with_pushdown_barrier
from foliomill.schemas import ACCURACY_COLUMN

LOW_CONFIDENCE_THRESHOLD = 0.5


def _alto_pages(files: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Return audited ALTO pages with ``expr`` added as ``col_name``.

    The column is computed before the audit so that the raw XML can be dropped early.
    """
    extracted = with_pushdown_barrier(
        filter_page_files(files).withColumn(col_name, expr), col_name
    )
    return audit_files(extracted).filter(F.col("kind").isin(*ALTO_KINDS))


def word_confidence(files: DataFrame) -> DataFrame:
    """Compute OCR quality per ALTO page from its word confidence (``WC``) attributes.

    ``header_words`` and ``header_accuracy`` come from the header and are null if it has no usable
    metrics. ``counts_agree`` is true if the header's word count matches the actual count.
    """
    raw_scores = markup.attribute_values(F.col("content"), "String", "WC")
    parsed_scores = F.transform("ratings", lambda score: parse_decimal(score))
    valid_scores = F.col("rated")
    confidence_sum = F.aggregate(
        valid_scores, F.lit(0.0), lambda acc, score: acc + score
    )
    low_scores = F.filter(valid_scores, lambda score: score < LOW_CONFIDENCE_THRESHOLD)
    header_words = F.when(has_metrics(), F.col("word_count"))
    return (
        _alto_pages(files, "ratings", raw_scores)
        .withColumn("rated", F.filter(parsed_scores, lambda score: score.between(0, 1)))
        .select(
            "file_name",
            F.size("ratings").cast("bigint").alias("layout_words"),
            F.size(valid_scores).cast("bigint").alias("rated_words"),
            F.try_divide(confidence_sum, F.size(valid_scores)).alias("mean_confidence"),
            F.size(low_scores).cast("bigint").alias("doubtful_words"),
            header_words.alias("header_words"),
            (header_words == F.size("ratings")).alias("counts_agree"),
            F.when(has_metrics(), F.col(ACCURACY_COLUMN)).alias("header_accuracy"),
        )
    )


def page_text(files: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return each ALTO page's text, one line per ``TextLine``, and its predicted accuracy.

    ``extra_columns`` are additional named expressions to select from the audited page.
    """

    def extract_line_text(line: Column) -> Column:
        words = markup.attribute_values(line, "String", "CONTENT")
        return F.array_join(F.array_remove(words, ""), " ")

    lines = F.transform(
        markup.non_empty_elements(F.col("content"), "TextLine"), extract_line_text
    )
    return _alto_pages(files, "text_lines", F.array_remove(lines, "")).select(
        "file_name",
        markup.decode_entities(F.array_join("text_lines", "\n")).alias("text"),
        F.size("text_lines").cast("bigint").alias("n_lines"),
        F.when(has_metrics(), F.col(ACCURACY_COLUMN)).alias(ACCURACY_COLUMN),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
