"""Tests for extracting OCR metrics from pages. The malformed pages are synthetic."""

import pytest
from pyspark.errors import PySparkException

from foliomill.operators import audit
from foliomill.operators.metrics import word_proportions
from tests.building import (
    DEFAULT_SETTINGS_VALUES,
    make_alto_xml,
    make_audit_row,
    make_files_df,
    make_page,
    make_settings_text,
    make_ocr_step,
    table,
)
from tests.comparing import assert_same_rows


def test_classifies_files_and_builds_report(spark):
    cases = {
        "notes.txt": (make_page(), "non_xml"),
        "a_mets.xml": (make_page(), "mets"),
        "mets.xml": (make_page(), "alto"),
        "faulty.xml": (make_page(width="wide"), "alto"),
        "upper.xml": (make_page().upper(), "alto"),
        "old.xml": ("<BL_newspaper/>", "bl_newspaper"),
        "old_with_step.xml": (
            f"<BL_newspaper>{make_ocr_step(make_settings_text())}",
            "alto",
        ),
        "second_step.xml": (
            make_alto_xml(make_ocr_step(None) + make_ocr_step(make_settings_text())),
            "alto_no_settings",
        ),
        "prefixed.xml": (
            make_page().replace("ocrProcessingStep", "a:ocrProcessingStep"),
            "other",
        ),
        "commented.xml": (f"<!--{make_page()}-->", "other"),
    }
    files_df = make_files_df(
        spark, {name: content for name, (content, _) in cases.items()}
    )
    classified_df = audit.classify_files(files_df).drop("content")
    assert_same_rows(classified_df, [(name, kind) for name, (_, kind) in cases.items()])
    report_df = audit.build_ocr_report(files_df)
    assert report_df.collect() == report_df.collect() == [(10, 5, 1, 1, 3)]
    assert tuple(report_df.columns) == audit.REPORT_COLUMNS


def test_settings_formatting_does_not_affect_metrics(spark):
    clean_text = make_settings_text()
    variants = [
        clean_text.replace("\n", " \r\n\r\n\t"),
        clean_text.replace("\n", "&#10;"),
        clean_text.replace("xdpi: 300", "Resolution:  300 : nominal"),
        clean_text.replace("200", "<b>200</b><!-- checked -->"),
        f"<![CDATA[{clean_text}]]>",
        f"{clean_text}\nchecked by hand",
        make_settings_text(source=None),
    ]
    pages = {
        f"{i}.xml": make_alto_xml(make_ocr_step(text))
        for i, text in enumerate(variants)
    }
    pages["cut.xml"] = make_page().partition("source-image")[0]
    assert_same_rows(
        audit.extract_ocr_metrics(make_files_df(spark, pages)),
        [(name, *DEFAULT_SETTINGS_VALUES) for name in pages],
    )


def test_metrics_are_parsed_by_position(spark):
    swapped_page = make_page().replace(
        "width: 4000\nheight: 6000", "height: 6000\nwidth: 4000"
    )
    row = audit.extract_ocr_metrics(
        make_files_df(spark, {"a.xml": swapped_page})
    ).first()
    assert (row.width, row.height) == (6000, 4000)


def test_deduplicates_pages(spark):
    pages_df = make_files_df(spark, {"a.xml": make_page(), "b.xml": make_page()})
    assert audit.extract_ocr_metrics(pages_df.union(pages_df)).count() == 2


def test_reports_first_parse_error_per_page(spark):
    pages = {
        "empty.xml": make_alto_xml(make_ocr_step("")),
        "short.xml": make_alto_xml(
            make_ocr_step(make_settings_text(source=None).rpartition("\n")[0])
        ),
        "joined.xml": make_page().replace("\nWord Count: ", "\nWord Count:"),
        "comma.xml": make_page(character_count="1,204", xdpi="300.5"),
        "endless.xml": make_page(predicted_word_accuracy="1e99"),
        "none.xml": make_alto_xml(make_ocr_step(None)),
    }
    assert_same_rows(
        audit.select_parse_errors(audit.audit_files(make_files_df(spark, pages))),
        [
            ("empty.xml", 1, "character_count", "missing_line"),
            ("short.xml", 9, "ydpi", "missing_line"),
            ("joined.xml", 4, "word_count", "no_separator"),
            ("comma.xml", 1, "character_count", "not_a_number"),
            ("endless.xml", 2, "predicted_word_accuracy", "not_a_number"),
        ],
    )


def test_strict_parse_error_includes_file_name(spark):
    pages_df = make_files_df(
        spark, {"good.xml": make_page(), "bad.xml": make_page(word_count="many")}
    )
    with pytest.raises(PySparkException, match="bad.xml.*word_count"):
        audit.extract_ocr_metrics(pages_df).count()
    assert_same_rows(
        audit.extract_ocr_metrics(pages_df, strict=False),
        [("good.xml", *DEFAULT_SETTINGS_VALUES)],
    )


def test_word_proportions_are_unclamped_and_never_null(spark):
    counts = [(200, 25), (0, 0), (0, 3), (10, 15), (None, 1), (5, None)]
    rows = [
        make_audit_row("p", word_count=w, suspicious_word_count=s) for w, s in counts
    ]
    proportions_df = word_proportions(table(spark, "page_metrics", rows))
    assert_same_rows(
        proportions_df.select("fine_pct", "suspicious_pct"),
        [(87.5, 12.5), (-50.0, 150.0), *[(0.0, 0.0)] * 4],
    )
