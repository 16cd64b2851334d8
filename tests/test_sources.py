"""Tests for readers and writers using real files."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from foliomill.errors import InputError, UnreadableCatalogueError
from foliomill.jobs.audit import run_audit
from foliomill.jobs.books import ingest_books
from foliomill.jobs.packing import pack_directories, read_packed_files
from foliomill.schemas import METRICS_SCHEMA
from foliomill.sources import file_trees
from foliomill.sources.catalogue import read_catalogue, write_catalogue
from foliomill.sources.file_trees import list_files, read_volume_files, scan_xml_files
from foliomill.sources.metrics import read_metrics_csv, write_metrics
from foliomill.sources.scratch import CHECKPOINT_DIR, materialize, scratch_folder
from foliomill.sources.tables import read_table
from foliomill.sources.unpacking import unpack_files
from foliomill.sources.versions import Versions
from tests.building import (
    make_audit_row,
    make_files_df,
    make_page,
    settings_applied,
    table,
    make_volume_json,
    write_tree,
)
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.running import measure_result_bytes


def test_scan_supports_fixed_or_any_depth(spark, tmp_path):
    expected_paths = ["a/b/2.xml", "a/b/c/3.xml", "a/b/c/d/e/5.xml"]
    ignored_files = {
        "a/b/c/empty.xml": "",
        "a/b/c/_x.xml": "x",
        "a/b/c/.x.xml": "x",
        "a/b/c/x.XML": "x",
    }
    root = write_tree(
        tmp_path / "an [odd] 100% root",
        dict.fromkeys(expected_paths, "x") | ignored_files,
    )
    assert_same_rows(scan_xml_files(spark, root), [("a/b/c/3.xml", "x")])
    assert_same_rows(
        scan_xml_files(spark, root + "/", None),
        [(name, "x") for name in expected_paths],
    )


def test_scan_includes_hidden_directories(spark, tmp_path):
    file_names = [
        "_a/b/c/1.xml",
        "a/.b/c/2.xml",
        "a/_b/_c/3.xml",
        "a/b/_c=1/4.xml",
        "a/b/c/5.xml",
    ]
    root = write_tree(tmp_path, dict.fromkeys(file_names, "x"))
    assert_same_rows(scan_xml_files(spark, root), [(name, "x") for name in file_names])


def test_skewed_directory_tree_is_read_in_bounded_batches(spark, tmp_path, monkeypatch):
    contents = {f"hot/{n}": str(n) for n in range(12)} | {
        "a/b/c": "c",
        "a/empty": "",
        "top": "t",
    }
    root = write_tree(tmp_path, contents)
    batch_sizes = []
    monkeypatch.setattr(file_trees, "FILES_PER_PORTION", 5)

    def record_batch_size(batch_df):
        batch_sizes.append(len(batch_df.inputFiles()))
        return batch_df

    assert_same_rows(
        read_volume_files(spark, root, record_batch_size), list(contents.items())
    )
    assert sum(batch_sizes) == len(contents) and max(batch_sizes) <= 5


def test_batch_size_is_bounded_with_multiple_files_per_slice(
    spark, tmp_path, monkeypatch
):
    contents = {f"hot/{n}": str(n) for n in range(50)}
    monkeypatch.setattr(file_trees, "FILES_PER_PORTION", 20)
    monkeypatch.setattr(file_trees, "_SLICES_PER_PORTION", 7)
    monkeypatch.setattr("foliomill.sources.scratch.CHECKPOINT_DIR", "scratch.dir")
    with settings_applied(
        spark, {"scratch.dir": str(tmp_path / "an odd+ 100% scratch")}
    ):
        batches = file_trees.read_tree_batches(
            spark, write_tree(tmp_path / "tree", contents)
        )
        names_by_batch = [
            [row.file_name for row in batch.collect()] for batch in batches
        ]
    assert sorted(name for batch in names_by_batch for name in batch) == sorted(
        contents
    )
    assert max(map(len, names_by_batch)) <= 20


def test_packing_does_not_collect_file_names_to_driver(spark, tmp_path):
    contents = {f"{n % 40}/{n}.txt": str(n).encode() for n in range(2000)}
    source_dirs = {"all": write_tree(tmp_path / "tree", contents)}
    output_dir = str(tmp_path / "packed")
    assert measure_result_bytes(
        spark, lambda: pack_directories(spark, source_dirs, output_dir)
    ) < len(contents)
    expected = [
        ("all", name, len(content), content) for name, content in contents.items()
    ]
    assert_same_rows(read_packed_files(spark, output_dir), expected)


def test_reads_files_across_viewfs_mount_points(spark, tmp_path):
    root = write_tree(tmp_path, {"one/a": "1", "two/b/c": "2"})
    mount_conf = {
        f"fs.viewfs.mounttable.joined.link./{n}": f"file:{root}/{n}"
        for n in ("one", "two")
    }
    with settings_applied(spark, mount_conf):
        files_df = read_volume_files(spark, "viewfs://joined/")
    assert_same_rows(files_df, [("one/a", "1"), ("two/b/c", "2")])


def test_jobs_resolve_uris_using_session_config(spark, tmp_path):
    contents = {
        "xml/T/1/1/a b.xml": make_page(),
        "xml/T/_old/1/a.xml.bak": "left out",
        "books.json": '[{"identifier": "00011"}]',
        "texts/0001/00011_text.json": make_volume_json("x"),
        "texts/0001/scan.bin": b"\xff\x00\r\n",
    }
    mount_conf = {
        "fs.viewfs.mounttable.archive.link./data": f"file:{write_tree(tmp_path, contents)}"
    }
    root = "viewfs://archive/data"
    with settings_applied(spark, mount_conf):
        audit_result = run_audit(spark, f"{root}/xml", f"{root}/exports", "ocr")
        assert audit_result.metrics.first().file_name == "T/1/1/a b.xml"
        report = ingest_books(
            spark, f"{root}/books.json", f"{root}/texts", f"{root}/store"
        )
        assert report == {"n_books": 1, "n_volumes": 1}

        pack_directories(spark, {"replaced": f"{root}/xml"}, f"{root}/packed")
        source_dirs = {name: f"{root}/{name}" for name in ("xml", "texts")}
        expected_paths = [
            "xml/T/1/1/a b.xml",
            "texts/0001/00011_text.json",
            "texts/0001/scan.bin",
        ]
        assert_same_rows(
            pack_directories(spark, source_dirs, f"{root}/packed").drop("n_bytes"),
            [
                (*name.split("/", 1), (tmp_path / name).read_bytes())
                for name in expected_paths
            ],
        )


def test_missing_file_raises_unless_ignore_missing_files_is_enabled(spark, tmp_path):
    root = write_tree(tmp_path, {"a/here": "x", "a/empty": "", "a/unlisted": "y"})
    names_df = make_files_df(
        spark, dict.fromkeys(["a/here", "a/empty", "a/gone"], "")
    ).select("file_name")
    with pytest.raises(Exception, match="a/gone"):
        file_trees.read_file_batch(names_df, root).collect()
    with settings_applied(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        assert_same_rows(file_trees.read_file_batch(names_df, root), [("a/here", "x")])


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    root = write_tree(tmp_path, {"a/b/c/p.xml": b"caf\xe9!"})
    assert scan_xml_files(spark, root).first().content == "caf\ufffd!"


def test_listing_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "nowhere"))


def test_unpacked_files_round_trip(spark, tmp_path):
    contents = {
        "top": "\ufeffa\r\n",
        "a/empty.gz": "",
        "_a/b: c/%20+é*.json.gz": "𝔄" * 3_000_000,
    }
    root = unpack_files(make_files_df(spark, contents), str(tmp_path / "tree"))
    assert_same_rows(read_volume_files(spark, root), list(contents.items()))


def test_unpacking_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain relative path"):
        unpack_files(make_files_df(spark, {"../escaped": "x"}), str(tmp_path / "tree"))
    assert not (tmp_path / "escaped").exists()


def test_catalogue_round_trips_through_multiple_json_files(spark, odd_folder, tmp_path):
    catalogue_df = read_table(spark, odd_folder, "book_catalogue")
    write_catalogue(catalogue_df, str(tmp_path / "json"), records_per_file=2)
    assert len(list(tmp_path.glob("json/part-*"))) == 5
    reloaded_df = read_catalogue(spark, str(tmp_path / "json"))
    assert_same_rows(
        reloaded_df, [(*row, None) for row in to_sorted_rows(catalogue_df)]
    )


def test_large_json_array_is_read_in_linear_space(spark, tmp_path):
    records = [{"identifier": f"{n:09}", "title": ["x" * 200]} for n in range(100_000)]
    catalogue_dir = write_tree(tmp_path, {"books.json": json.dumps(records)})
    assert read_catalogue(spark, catalogue_dir).select(
        "identifier"
    ).distinct().count() == len(records)


def test_catalogue_reads_mixed_json_and_jsonl_and_rejects_malformed_files(
    spark, tmp_path
):
    contents = {
        "a.jsonl": '{"identifier": "01"}\n\n{"identifier": "02"}\n',
        "b.json": '\ufeff[\n{"identifier": "03"},\n{"identifier": "04"}\n]\n',
        "c.json": "[]",
        "d.jsonl": "",
    }
    catalogue_df = read_catalogue(spark, write_tree(tmp_path, contents))
    assert_same_rows(
        catalogue_df.select("identifier"), [("01",), ("02",), ("03",), ("04",)]
    )
    for name, malformed in (
        ("e.json", ""),
        ("a.jsonl", '{"identifier": "1"}{"identifier": "2"}'),
    ):
        with pytest.raises(UnreadableCatalogueError, match=name):
            read_catalogue(spark, write_tree(tmp_path, {name: malformed}))


@pytest.mark.parametrize("hidden", ["_a.csv", "older/.b.csv"])
def test_hidden_csv_export_raises_instead_of_being_skipped(spark, tmp_path, hidden):
    export_dir = write_tree(
        tmp_path, dict.fromkeys(["older/a.csv", "._a.csv", "_SUCCESS"], "h\n0,p")
    )
    assert read_metrics_csv(spark, export_dir).count() == 1
    with pytest.raises(InputError, match=hidden):
        read_metrics_csv(spark, write_tree(tmp_path, {hidden: "h\n0,q"}))
    assert read_metrics_csv(spark, f"{export_dir}/older/a.csv").count() == 1


def test_write_metrics_overwrites_output_with_declared_schema(spark, tmp_path):
    metrics_df = table(
        spark, "page_metrics", [make_audit_row(f"p{n}") for n in range(8)]
    ).repartition(4)
    write_metrics(metrics_df.union(metrics_df), str(tmp_path))
    write_metrics(metrics_df, str(tmp_path), max_files=2)
    stored_df = spark.read.parquet(str(tmp_path))
    assert (stored_df.schema, stored_df.count(), len(stored_df.inputFiles())) == (
        METRICS_SCHEMA,
        8,
        2,
    )


def test_version_is_visible_only_after_commit(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current("table")
    with versions.publishing() as committed_dir:
        Path(committed_dir, "table").touch()
    with pytest.raises(InterruptedError), versions.publishing() as uncommitted_dir:
        Path(uncommitted_dir, "table").touch()
        raise InterruptedError
    assert versions.current("table") == f"{committed_dir}/table"
    assert (versions.committed(), versions.begin()) == ([0], 2)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
