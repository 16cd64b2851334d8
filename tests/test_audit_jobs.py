"""Tests for the audit jobs: full runs, resumable batched runs and delivery merges."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from foliomill.errors import PageParseError
from foliomill.jobs.audit import MetricsStore, run_audit, write_audit, read_audit
from foliomill.jobs.resumable_audit import ResumableAudit
from foliomill.operators.audit import extract_ocr_metrics
from tests.building import (
    DEFAULT_SETTINGS_VALUES,
    utc_timestamp,
    make_files_df,
    make_manifest,
    make_page,
    table,
    write_tree,
)
from tests.comparing import assert_same_rows
from tests.running import measure_result_bytes


def test_failed_strict_audit_preserves_previous_output(spark, tmp_path):
    data_dir = write_tree(
        tmp_path / "data",
        {"T/1/1/a.xml": make_page(), "T/1/1/i_mets.xml": make_manifest()},
    )
    export_dir = str(tmp_path / "exports")
    run_audit(spark, data_dir, export_dir, "ocr", strict=True)

    write_tree(
        tmp_path / "data",
        {"T/1/1/b.xml": make_page(), "T/1/1/c.xml": make_page(xdpi="fine")},
    )
    with pytest.raises(PageParseError, match="xdpi.*T/1/1/c.xml"):
        run_audit(spark, data_dir, export_dir, "ocr", strict=True)
    assert_same_rows(
        spark.read.parquet(f"{export_dir}/ocr"),
        [("T/1/1/a.xml", *DEFAULT_SETTINGS_VALUES)],
    )

    result = run_audit(spark, data_dir, export_dir, "ocr")
    assert list(result.report.values()) == [4, 3, 1, 0, 2]
    assert spark.read.parquet(f"{export_dir}/ocr").count() == 2
    errors_df = spark.read.parquet(f"{export_dir}/ocr_faults")
    assert_same_rows(errors_df, [("T/1/1/c.xml", 8, "xdpi", "not_a_number")])


def test_read_audit_rejects_partially_overwritten_output(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    write_audit(
        make_files_df(spark, {"a.xml": make_page(width="?")}), str(tmp_path), "ocr"
    )
    result = read_audit(spark, str(tmp_path), "ocr")
    assert (
        result.metrics.count(),
        result.faults.count(),
        result.report["alto_files"],
    ) == (0, 1, 1)
    monkeypatch.setattr("foliomill.jobs.audit.replace_table", interrupt)
    with pytest.raises(InterruptedError):
        write_audit(make_files_df(spark, {"a.xml": make_page()}), str(tmp_path), "ocr")
    with pytest.raises(FileNotFoundError, match="no finished audit"):
        read_audit(spark, str(tmp_path), "ocr")


@pytest.mark.parametrize("output", ["", ".", "../elsewhere"])
def test_output_cannot_overwrite_export_dir(spark, tmp_path, output):
    with pytest.raises(ValueError):
        write_audit(make_files_df(spark, {}), str(tmp_path), output)


def test_resumed_audit_skips_committed_batches(spark, tmp_path):
    file_names = [f"{title}/1850/0101/p{n}.xml" for title in "AB" for n in range(10)]
    data_dir = write_tree(
        tmp_path / "data", dict.fromkeys(file_names, make_page(word_count=1))
    )
    interrupted_audit = ResumableAudit(spark, data_dir, str(tmp_path / "audit"))
    first_batch_df, second_batch_df, _ = interrupted_audit.pending_portions(
        files_per_portion=7
    )
    assert not set(first_batch_df.inputFiles()) & set(second_batch_df.inputFiles())
    interrupted_audit.record_portion(interrupted_audit.write_portion(first_batch_df))
    interrupted_audit.write_portion(second_batch_df)
    committed_files = {row.file_name for row in first_batch_df.collect()}
    assert {
        row.file_name for row in interrupted_audit.metrics().collect()
    } == committed_files

    # Change the word count to detect which pages are read after the restart.
    updated_pages = dict.fromkeys(file_names, make_page(word_count=2)) | {
        "C/1/1/new.xml": make_page(width="?")
    }
    write_tree(tmp_path / "data", updated_pages)
    resumed_audit = ResumableAudit(spark, data_dir, str(tmp_path / "audit"))
    assert resumed_audit.run(files_per_portion=100) == 1
    assert resumed_audit.run() == 0
    assert_same_rows(
        resumed_audit.metrics().select("file_name", "word_count"),
        [(name, 1 if name in committed_files else 2) for name in file_names],
    )
    assert resumed_audit.faults().first().file_name == "C/1/1/new.xml"
    assert list(resumed_audit.report().values()) == [21, 21, 0, 0, 20]


def test_resumable_audit_does_not_collect_file_names_to_driver(spark, tmp_path):
    file_names = [f"T{n % 40}/1850/0101/p{n}.xml" for n in range(2000)]
    data_dir = write_tree(tmp_path / "data", dict.fromkeys(file_names, make_page()))
    audit = ResumableAudit(spark, data_dir, str(tmp_path / "audit"))
    assert measure_result_bytes(spark, audit.run) < len(file_names)
    assert_same_rows(
        audit.metrics(), [(name, *DEFAULT_SETTINGS_VALUES) for name in file_names]
    )


def test_delivery_merge_is_atomic_idempotent_and_order_independent(spark, tmp_path):
    def make_deliveries_df(*deliveries):
        columns = ("delivery_id", "file_name", "content", "delivered_at")
        rows = [
            dict(zip(columns, (n, f"T/1/1/{name}.xml", text, utc_timestamp(n))))
            for n, name, text in deliveries
        ]
        return table(spark, "xml_deliveries", rows)

    def read_stored_metrics():
        return store.metrics().select(
            F.substring("file_name", 7, 1), "width", "delivery_id"
        )

    store = MetricsStore(spark, str(tmp_path))
    store.replace(
        extract_ocr_metrics(
            make_files_df(
                spark, {f"T/1/1/{name}.xml": make_page(width=1) for name in "abc"}
            )
        )
    )
    newer_df = make_deliveries_df(
        (5, "a", make_page(width=2)), (6, "b", None), (7, "d", make_page(width=3))
    )

    with pytest.raises(PySparkException, match="stopped"):
        store.merge(
            newer_df.withColumn("delivery_id", F.raise_error("stopped").cast("bigint"))
        )
    assert_same_rows(read_stored_metrics(), [(name, 1, None) for name in "abc"])

    for batch_df in (
        newer_df,
        newer_df,
        make_deliveries_df((1, "a", None), (2, "b", make_page())),
    ):
        store.merge(batch_df)
        assert_same_rows(
            read_stored_metrics(), [("a", 2, 5), ("c", 1, None), ("d", 3, 7)]
        )
