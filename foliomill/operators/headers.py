"""Provenance of the OCR metrics in page headers: software, settings layout and source image."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions import markup
from foliomill.functions.numbers import percentage
from foliomill.functions.paths import folder_of
from foliomill.functions.text import strip
from foliomill.operators.audit import (
    ALTO_KINDS,
    SETTINGS_TAG,
    STEP_TAG,
    audit_files,
    has_metrics,
    parse_headers,
)
from foliomill.operators.frames import with_pushdown_barrier
from foliomill.operators.joins import join_lookup
from foliomill.schemas import ACCURACY_COLUMN, METRIC_COLUMNS
from foliomill.sources.scratch import materialize

# The labels of the nine settings lines, in the order that the audit assumes.
STANDARD_LABELS = (
    "Character Count",
    "Predicted Word Accuracy",
    "Suspicious Character Count",
    "Word Count",
    "Suspicious Word Count",
    "width",
    "height",
    "xdpi",
    "ydpi",
)


def software_columns() -> dict[str, Column]:
    """Extract ``software_name`` and ``software_version`` from a page's first OCR ``step``.

    Missing values default to ``''``.
    """

    def extract_step_field(element: str) -> Column:
        text = markup.text_of(markup.first_element(F.col("step"), element))
        return F.coalesce(strip(text), F.lit(""))

    return {
        "software_name": extract_step_field("softwareName"),
        "software_version": extract_step_field("softwareVersion"),
    }


def missing_settings_by_software(files: DataFrame) -> DataFrame:
    """Count pages with no settings in their first OCR step, per software name and version."""
    is_missing_settings = F.col("kind") == "alto_no_settings"
    any_step_has_settings = F.exists(
        markup.non_empty_elements(F.col("content"), STEP_TAG),
        lambda step: markup.has_element(step, SETTINGS_TAG),
    )
    return (
        parse_headers(files)
        .filter(F.col("kind").isin(*ALTO_KINDS))
        .groupBy(*[field.alias(name) for name, field in software_columns().items()])
        .agg(
            F.count("*").alias("alto_files"),
            F.count_if(is_missing_settings).alias("without_settings"),
            F.count_if(is_missing_settings & any_step_has_settings).alias(
                "in_later_step"
            ),
        )
        .withColumn("missing_share", F.col("without_settings") / F.col("alto_files"))
    )


def _settings_labels() -> Column:
    """Extract the labels from an audited page's settings lines."""
    return F.transform("lines", lambda line: strip(F.substring_index(line, ":", 1)))


def label_layouts(files: DataFrame) -> DataFrame:
    """Summarise the distinct label orderings found in settings blocks.

    The audit parses by position, so a non-standard layout may put metrics in the wrong columns.
    """
    labels = F.slice(_settings_labels(), 1, len(METRIC_COLUMNS))
    return (
        audit_files(files)
        .filter(F.col("kind") == "alto")
        .groupBy(F.array_join(labels, "|").alias("layout"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(has_metrics()).alias("n_records"),
            F.count_distinct("title_code").alias("n_titles"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("is_standard", F.col("layout") == "|".join(STANDARD_LABELS))
    )


def find_misplaced_metrics(files: DataFrame) -> DataFrame:
    """Return the stored metrics that were parsed from the wrong line, with their correct values.

    A metric is misplaced if its standard label (case-insensitive) appears on another line instead
    of the expected one.
    """

    def build_label_check(line_no: int, metric: str, label: str) -> Column:
        actual_line_no = F.nullif(
            F.array_position("labels", label.lower()), F.lit(0)
        ).cast("int")
        return F.struct(
            F.lit(metric).alias("figure"),
            F.col(metric).cast("string").alias("stored_value"),
            F.when(F.get("labels", line_no - 1) != label.lower(), actual_line_no).alias(
                "labelled_line"
            ),
        )

    checks = map(build_label_check, itertools.count(1), METRIC_COLUMNS, STANDARD_LABELS)
    return (
        audit_files(files)
        .filter(has_metrics())
        .withColumn(
            "labels", F.transform(_settings_labels(), lambda label: F.lower(label))
        )
        .select("file_name", "values", F.inline(F.array(*checks)))
        .filter(F.isnotnull("labelled_line"))
        .withColumn("labelled_value", F.get("values", F.col("labelled_line") - 1))
        .drop("values")
    )


def _pages_with_source_image(files: DataFrame) -> DataFrame:
    """Return pages that have metrics, adding ``source_image`` from the line after the metrics."""
    records = audit_files(files).filter(has_metrics())
    return with_pushdown_barrier(
        records.withColumn("source_image", F.get("values", len(METRIC_COLUMNS))),
        "source_image",
    )


def scan_batch_quality(files: DataFrame) -> DataFrame:
    """Aggregate OCR quality per scan batch, identified by the folder of a page's source image."""
    accuracy = F.col(ACCURACY_COLUMN).cast("double")
    return (
        _pages_with_source_image(files)
        .groupBy(F.coalesce(folder_of(F.col("source_image")), F.lit("")).alias("batch"))
        .agg(
            F.count("*").alias("n_pages"),
            F.count_distinct("title_code").alias("n_titles"),
            F.avg(accuracy).alias("mean_accuracy"),
            F.min(accuracy).alias("min_accuracy"),
            percentage(F.sum("suspicious_word_count"), F.sum("word_count")).alias(
                "suspicious_pct"
            ),
        )
    )


def shared_source_images(files: DataFrame) -> DataFrame:
    """Return pages that share a source image. ``is_best`` flags the duplicate to keep."""
    pages = materialize(
        _pages_with_source_image(files)
        .filter(F.col("source_image") != "")
        .select("file_name", "source_image", ACCURACY_COLUMN)
    )
    best_file = F.min_by("file_name", F.struct(-F.col(ACCURACY_COLUMN), "file_name"))
    shared_images = (
        pages.groupBy("source_image")
        .agg(F.count("*").alias("n_copies"), best_file.alias("best_file"))
        .filter(F.col("n_copies") > 1)
    )
    is_best = F.col("file_name") == F.col("best_file")
    return join_lookup(pages, materialize(shared_images), ["source_image"]).select(
        "file_name",
        "source_image",
        "n_copies",
        ACCURACY_COLUMN,
        is_best.alias("is_best"),
    )
