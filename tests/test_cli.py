"""End-to-end CLI tests, from input files to stored tables."""

import json

import pytest

from foliomill.cli import main
from foliomill.jobs.audit import MetricsStore
from foliomill.sources.metrics import write_metrics
from tests.building import make_page, table, make_volume_json, write_tree
from tests.comparing import to_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return invoke_cli


def test_builds_quality_plots_from_xml(spark, run, tmp_path):
    pages = {
        f"T/1850/0101/{n}.xml": make_page(predicted_word_accuracy=n)
        for n in range(60, 70)
    }
    report = run(
        "audit", write_tree(tmp_path / "xml", pages), tmp_path, "ocr", "--strict"
    )
    assert json.loads(report)["output_records"] == 10
    assert run("audit-in-portions", tmp_path / "xml", tmp_path / "portions") == report

    run("export", tmp_path / "ocr", tmp_path / "csv")
    run("analyse", tmp_path / "csv", "--save", tmp_path / "plots")
    plots_df = spark.read.parquet(str(tmp_path / "plots"))
    assert plots_df.filter("figure = 'accuracy' AND layer = 'kde'").count() == 100


def test_ingests_looks_up_and_updates_books(run, odd_folder, tmp_path):
    write_tree(
        tmp_path, {"books.json": '[{"identifier": "000100001"}, {"identifier": "1"}]'}
    )
    texts_dir = write_tree(
        tmp_path / "texts", {"0001/000100001_text.json": make_volume_json("Steam")}
    )
    assert "bad_identifier" in run("check-books", tmp_path / "books.json", texts_dir)
    report = run("ingest", tmp_path / "books.json", texts_dir, tmp_path / "store")
    assert json.loads(report) == {"n_books": 2, "n_volumes": 1}
    lookup_output = run("lookup", tmp_path / "store", "000100001", "--table", "volumes")
    assert json.loads(lookup_output)["text_lines"] == [{"page": 1, "text": "Steam"}]

    write_tree(
        tmp_path / "texts",
        {"0009/000900009_text.json": "[]", "0009/000900009_empty": ""},
    )
    updates_path = f"{odd_folder}/catalogue_updates.parquet"
    report = run("update-catalogue", updates_path, texts_dir, tmp_path / "store")
    assert json.loads(report) == {"n_books": 3, "n_volumes": 2}


def test_ingest_warns_about_undeclared_fields(spark, capsys, tmp_path):
    write_tree(
        tmp_path, {"books.json": '[{"identifier": "1", "title": 5}]', "texts/x": "x"}
    )
    paths = [str(tmp_path / name) for name in ("books.json", "texts", "store")]
    assert main(["ingest", *paths, "--fields", "identifier string"]) == 0
    assert "undeclared field 'title'" in capsys.readouterr().err


def test_corrects_indexes_and_searches_pages(run, odd_folder, tmp_path):
    pages_path = tmp_path / "pages"
    lexicon_path = f"{odd_folder}/lexicon.parquet"
    run("query", "book_pages", odd_folder, "--save", pages_path)
    report = json.loads(
        run("correct", pages_path, lexicon_path, tmp_path / "corrected")
    )
    assert report["n_corrected"] > 0 and report["pct_after"] < report["pct_before"]
    run("index", pages_path, tmp_path / "index")
    assert "000200003" in run("search", tmp_path / "index", "Steam")


def test_packs_directory_tree(run, tmp_path):
    source_dir = write_tree(tmp_path / "tree", {"a": "x", "b/c": "y"})
    assert json.loads(run("pack", tmp_path / "packed", "--tree", "t", source_dir)) == {
        "n_files": 2
    }


def test_batch_and_streaming_delivery_results_match(spark, run, odd_folder, tmp_path):
    write_metrics(table(spark, "page_metrics", []), str(tmp_path / "none"))
    deliveries_path = f"{odd_folder}/xml_deliveries.parquet"
    report = run(
        "merge-deliveries",
        deliveries_path,
        tmp_path / "m",
        "--start-from",
        tmp_path / "none",
    )
    assert json.loads(report) == {"output_records": 2}
    run(
        "stream",
        "--job",
        "latest",
        odd_folder,
        tmp_path / "job",
        "--save",
        tmp_path / "saved",
    )
    streamed_df = spark.read.parquet(str(tmp_path / "saved")).drop("delivered_at")
    assert to_sorted_rows(streamed_df) == to_sorted_rows(
        MetricsStore(spark, str(tmp_path / "m")).metrics()
    )


def test_lists_and_runs_queries_by_name(run, odd_folder):
    assert "ocr_audit_report: How many files" in run("queries")
    assert "total_files" in run("query", "ocr_audit_report", odd_folder)
    assert "no query" in run("query", "nonsense", odd_folder, status=1)


def test_missing_input_prints_error_message(run, tmp_path):
    assert "nowhere" in run("audit", tmp_path / "nowhere", tmp_path, "ocr", status=1)
