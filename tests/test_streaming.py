"""Streaming jobs give the batch answer whatever the order, the batches and the restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from foliomill.operators.frames import create_literal_df
from foliomill.plans import streams_sql
from foliomill.sources.tables import read_table, stream_table
from foliomill.sources.unpacking import unpack_files
from foliomill.sources.versions import Versions
from foliomill.streaming import tables
from foliomill.streaming.catalogue import CatalogueSync
from foliomill.streaming.deliveries import (
    DailyReport,
    DeliveryAudit,
    LatestMetrics,
    QualityWindows,
)
from foliomill.streaming.histogram import AccuracyHistogram
from foliomill.streaming.issues import IssueCompletion
from foliomill.streaming.job import ROCKSDB_STATE_STORE_CONF
from foliomill.streaming.volumes import VolumeIngest
from tests import odd_tables
from tests.building import make_arrow_table, make_audit_row
from tests.comparing import assert_same_rows, run_sql

JOBS = [
    (DeliveryAudit, "xml_deliveries", streams_sql.STREAM_OCR_AUDIT),
    (DailyReport, "xml_deliveries", streams_sql.STREAM_AUDIT_REPORT),
    (LatestMetrics, "xml_deliveries", streams_sql.STREAM_LATEST_METRICS),
    (QualityWindows, "xml_deliveries", streams_sql.STREAM_QUALITY_WINDOWS),
    (IssueCompletion, "xml_deliveries", streams_sql.STREAM_ISSUE_COMPLETION),
    (AccuracyHistogram, "page_metrics", streams_sql.STREAM_ACCURACY_HISTOGRAM),
    (VolumeIngest, "volume_files", streams_sql.STREAM_VOLUME_INGEST),
    (CatalogueSync, "catalogue_updates", streams_sql.STREAM_BOOK_STORE),
]
STATIC_TABLES = {
    VolumeIngest: ["book_catalogue"],
    CatalogueSync: ["book_catalogue", "volume_files"],
}


@pytest.mark.parametrize(
    "job_type, source, sql", JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_shuffled_batches_with_crashes(
    spark, odd_folder, tmp_path, monkeypatch, job_type, source, sql
):
    rows = odd_tables.build_tables()[source]
    random.Random(13).shuffle(rows)
    inbox = tmp_path / f"{source}.parquet"
    inbox.mkdir()
    extra = [
        read_table(spark, odd_folder, name) for name in STATIC_TABLES.get(job_type, [])
    ]
    commit = Versions.commit

    def deliver(part):
        pq.write_table(
            make_arrow_table(source, rows[part::3]), inbox / f"{part}.parquet"
        )

    def run():
        job = job_type(spark, str(tmp_path / "job"), *extra)
        return job.catch_up(
            stream_table(spark, str(tmp_path), source, files_per_batch=1)
        )

    def crash_before_marking(versions, batch_id):
        if batch_id == 1:
            raise InterruptedError
        commit(versions, batch_id)

    def crash_after_marking(versions, batch_id):
        commit(versions, batch_id)
        raise InterruptedError

    deliver(0)
    deliver(1)
    for crash in (crash_before_marking, crash_after_marking):
        with monkeypatch.context() as patch:
            patch.setattr(Versions, "commit", crash)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run()
    deliver(2)
    assert_same_rows(run(), run_sql(sql, odd_folder))
    assert_same_rows(run(), run_sql(sql, odd_folder))


def test_the_whole_histogram_is_published_after_every_batch(spark, tmp_path):
    batches = [
        (
            [make_audit_row("a", 10), make_audit_row("b", 20)],
            [(5, 1, 0.25), (10, 1, 0.25)],
        ),
        (
            [make_audit_row("a", 100, run=2), make_audit_row("b", 20)],
            [(49, 1, 0.25), (10, 1, 0.25)],
        ),
        (
            [make_audit_row("a", 50, run=1), make_audit_row("b", None, run=1)],
            [(49, 1, 0.5)],
        ),
    ]
    inbox = tmp_path / "page_metrics.parquet"
    inbox.mkdir()
    for number, (rows, expected) in enumerate(batches):
        pq.write_table(
            make_arrow_table("page_metrics", rows), inbox / f"{number}.parquet"
        )
        job = AccuracyHistogram(spark, str(tmp_path / "job"))
        job.catch_up(stream_table(spark, str(tmp_path), "page_metrics"))
        assert_same_rows(spark.read.parquet(str(tmp_path / "job/histogram")), expected)


def test_the_catalogue_stream_can_take_its_volumes_from_a_folder(
    spark, odd_folder, tmp_path
):
    texts = unpack_files(read_table(spark, odd_folder, "volume_files"))
    catalogue = read_table(spark, odd_folder, "book_catalogue")
    job = CatalogueSync(spark, str(tmp_path), catalogue, texts)
    result = job.catch_up(stream_table(spark, odd_folder, "catalogue_updates"))
    assert_same_rows(result, run_sql(streams_sql.STREAM_BOOK_STORE, odd_folder))


def test_faulty_deliveries_are_listed_once(spark, odd_folder, tmp_path):
    job = DeliveryAudit(spark, str(tmp_path))
    job.catch_up(stream_table(spark, odd_folder, "xml_deliveries"))
    assert_same_rows(
        job.faults.read(), [("A/1850/0102/p1.xml", 4, "word_count", "not_a_number")]
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_rejected_volume_files_are_listed(spark, odd_folder, tmp_path):
    job = VolumeIngest(
        spark, str(tmp_path), read_table(spark, odd_folder, "book_catalogue")
    )
    job.catch_up(stream_table(spark, odd_folder, "volume_files"))
    assert_same_rows(
        job.rejects.read(),
        [
            ("0001/000100002_3_text.json", "undecodable"),
            ("0001/000100002_4_text.json", "undecodable"),
            ("0001/000100002_5_text.json", "unmatched"),
            ("0001/000200003_text.json", "unmatched"),
            ("0002/sub/000200004_text.json", "unmatched"),
            ("0009/000900009_text.json", "unmatched"),
        ],
    )


def test_streamed_volumes_are_fetched_from_their_buckets(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    files = odd_tables.build_tables()["volume_files"]
    inbox = tmp_path / "volume_files.parquet"
    inbox.mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table("volume_files", files[part::3]), inbox / f"{part}.parquet"
        )
    catalogue = read_table(spark, odd_folder, "book_catalogue")
    job = VolumeIngest(spark, str(tmp_path / "job"), catalogue)
    assert job.volumes.read(["000100002"]).count() == 0
    counts = job.catch_up(
        stream_table(spark, str(tmp_path), "volume_files", files_per_batch=1)
    )

    stored = job.volumes.read()
    expected = [
        tuple(row) for row in counts.select("identifier", "number_of_volumes").collect()
    ]
    assert_same_rows(stored.groupBy("identifier").count(), expected)
    fetched = job.volumes.read(["000100002"])
    assert fetched.count() == dict(expected)["000100002"]
    assert_same_rows(fetched, stored.filter("identifier = '000100002'").toArrow())
    opened = {tuple(path.split("/")[-3:-1]) for path in fetched.inputFiles()}
    assert (
        len(opened)
        == len({version for version, _ in opened})
        < len(stored.inputFiles())
    )
    assert job.volumes.read(["unknown"]).count() == 0


def test_merging_versions_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    def add_up(rows):
        return rows.groupBy("key").agg(F.sum("value").alias("value"))

    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    schema = "key int, value bigint"
    latest = tables.UpsertTable(spark, str(tmp_path / "latest"), schema, ["key"])
    sums = tables.FoldedTable(spark, str(tmp_path / "sums"), schema, add_up)
    appended = tables.AppendTable(spark, str(tmp_path / "appended"), schema)
    assert_same_rows(latest.read(), [])
    for batch_id in range(11):
        batch = create_literal_df(spark, [(-1, 2**batch_id), (batch_id, None)], schema)
        for stored in (latest, sums, appended):
            stored.write(batch, batch_id)

    written_once = [(batch_id, None) for batch_id in range(11)]
    assert_same_rows(latest.read(), [(-1, 2**10), *written_once])
    assert_same_rows(sums.read(), [(-1, 2**11 - 1), *written_once])
    assert_same_rows(appended.read(), [*[(-1, 2**n) for n in range(11)], *written_once])
    opened = {path.split("/")[-2] for path in appended.read().inputFiles()}
    assert opened == {"version=7", "version=9", "version=10"}
    assert [folder[-1] for folder in appended.superseded_folders()] == list("01234568")
