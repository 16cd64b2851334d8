"""Tests for book ingestion, refreshes, merges and lookups. The corrupt files are synthetic."""

import json
import math
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from foliomill.errors import UndecodableVolumeError, UnreadableCatalogueError
from foliomill.jobs.books import BookStore, ingest_books
from foliomill.jobs.search import SearchIndex
from foliomill.operators.frames import create_literal_df
from foliomill.operators.leaves import flatten_json
from foliomill.schemas import CATALOGUE_SCHEMA, STRING, build_schema
from foliomill.sources.catalogue import record_to_json, undeclared_fields
from foliomill.sources.file_trees import list_files
from foliomill.sources.keyed import bucket_by_identifier, lookup_by_identifier
from foliomill.sources.tables import read_table
from foliomill.sources.versions import Versions
from tests.building import (
    utc_timestamp,
    get_physical_plan,
    settings_applied,
    table,
    make_volume_json,
    write_tree,
)
from tests.comparing import assert_same_rows, to_sorted_rows

TWO_VOLUME_RECORD = {
    "identifier": "000100001",
    "title": ["Engines"],
    "binding": "cloth",
}
MISSING_FOLDER_RECORD = {"identifier": "009900002"}
VOLUME_FILES = {
    "0001/000100001_01_text.json": make_volume_json("one"),
    "0001/000100001_02_text.json": make_volume_json("", "two"),
    "0001/000100009_text.json": "an orphan, and not JSON",
}
VALID_CATALOGUE = json.dumps([TWO_VOLUME_RECORD, MISSING_FOLDER_RECORD])
MALFORMED_CATALOGUES = [
    VALID_CATALOGUE[:-5],
    VALID_CATALOGUE + VALID_CATALOGUE,
    f"{VALID_CATALOGUE},{VALID_CATALOGUE}",
    VALID_CATALOGUE + " trailing text",
    VALID_CATALOGUE + "}",
    json.dumps(TWO_VOLUME_RECORD),
    '{"error": "not found"}',
    '[{"identifier": "1"}, {"title": ["No identifier"]}]',
    '[{"identifier": "1", "title": 7}]',
    '[{"identifier": "1"}, null]',
    '[{"identifier": "1"}, 5]',
    "null",
    "",
    " \n",
]


@pytest.fixture
def load(spark, tmp_path):
    def run_ingest(catalogue, **options):
        catalogue_json = (
            catalogue if isinstance(catalogue, str) else json.dumps(catalogue)
        )
        (tmp_path / "books.json").write_text(catalogue_json)
        texts_dir = write_tree(tmp_path / "texts", VOLUME_FILES)
        store_dir = str(tmp_path / "store")
        return ingest_books(
            spark, str(tmp_path / "books.json"), texts_dir, store_dir, **options
        )

    return run_ingest


@pytest.fixture
def store(spark, tmp_path):
    return BookStore(spark, str(tmp_path / "store"))


def test_duplicate_record_produces_duplicate_volumes(load, store):
    report = load(
        [TWO_VOLUME_RECORD, TWO_VOLUME_RECORD, MISSING_FOLDER_RECORD],
        schema=build_schema(CATALOGUE_SCHEMA, binding=STRING),
    )
    assert report == {"n_books": 3, "n_volumes": 4}
    assert_same_rows(
        store.books().select("identifier", "binding", "number_of_volumes"),
        [("000100001", "cloth", 2), ("000100001", "cloth", 2), ("009900002", None, 0)],
    )
    volume_numbers_df = store.fetch("volumes", "000100001").select("number")
    assert_same_rows(volume_numbers_df, [(1,), (1,), (2,), (2,)])


def test_undeclared_fields_are_preserved_and_reported(load, store):
    records = [
        TWO_VOLUME_RECORD | {"Loans": [{"days": 2.5, "late": True}, None, [7]]},
        MISSING_FOLDER_RECORD,
    ]
    load(records)
    books_df = store.books()
    json_records = [
        text for (text,) in to_sorted_rows(books_df.select(record_to_json(books_df)))
    ]
    assert list(map(json.loads, json_records)) == [
        record | {"number_of_volumes": count} for record, count in zip(records, (2, 0))
    ]
    assert_same_rows(undeclared_fields(books_df), [("binding", 1), ("Loans", 1)])
    assert_same_rows(
        flatten_json(books_df, "identifier", F.col("undeclared")).drop("identifier"),
        [
            ("/binding", "string", "cloth"),
            ("/Loans/0/days", "number", "2.5"),
            ("/Loans/0/late", "boolean", "true"),
            ("/Loans/2/0", "number", "7"),
        ],
    )


def test_load_replaces_tables_only_on_success(load, store, tmp_path):
    load([TWO_VOLUME_RECORD], strict=True)
    for malformed_catalogue in MALFORMED_CATALOGUES:
        with pytest.raises(UnreadableCatalogueError, match="books.json"):
            load(malformed_catalogue)
    with pytest.raises(UndecodableVolumeError, match="000100009_text.json"):
        load([{"identifier": "000100009"}], strict=True)
    assert (store.books().count(), store.volumes().count()) == (1, 2)
    assert [folder.name for folder in (tmp_path / "store").iterdir()] == ["version=0"]

    assert load([{"identifier": "000100009"}, MISSING_FOLDER_RECORD]) == {
        "n_books": 2,
        "n_volumes": 1,
    }
    assert_same_rows(
        store.volumes(), [("000100009", 0, None, "0001/000100009_text.json")]
    )
    assert_same_rows(store.undecodable_files(), [("0001/000100009_text.json",)])
    assert [folder[-9:] for folder in store.superseded_folders()] == ["version=0"]


def test_merge_is_atomic_and_idempotent(spark, odd_folder, store, monkeypatch):
    catalogue_df, updates_df, files_df = (
        read_table(spark, odd_folder, name)
        for name in ("book_catalogue", "catalogue_updates", "volume_files")
    )
    store.load(catalogue_df, files_df)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "commit", interrupt)
        store.merge(updates_df, files_df)
    assert_same_rows(
        store.books().select(*CATALOGUE_SCHEMA.names), to_sorted_rows(catalogue_df)
    )

    store.merge(updates_df, files_df)
    merged_rows = to_sorted_rows(store.books())
    store.merge(updates_df, files_df)
    assert_same_rows(store.books(), merged_rows)
    inserted_row = store.fetch("books", "000900009").first()
    assert (inserted_row.publisher, inserted_row.number_of_volumes) == ("Quill", 1)
    assert [folder[-9:] for folder in store.superseded_folders()] == ["version=1"]


@pytest.mark.parametrize("seed", [None, 1], ids=["newest first", "shuffled"])
def test_merge_result_is_independent_of_batching(spark, load, store, tmp_path, seed):
    history = [
        ("000100001", 9, None),
        ("000100009", 8, "Newest"),
        ("000100009", 8, "Tied"),
        ("000100001", 7, "Stays deleted"),
        ("000100009", 6, None),
        ("000100", 5, "Shares all files"),
    ]
    updates = [
        {
            "update_id": -n,
            "identifier": book_id,
            "updated_at": utc_timestamp(hour),
            "is_deleted": not publisher,
        }
        | {"publisher": publisher}
        for n, (book_id, hour, publisher) in enumerate(history)
    ]
    if seed:
        random.Random(seed).shuffle(updates)
    load([TWO_VOLUME_RECORD, TWO_VOLUME_RECORD, MISSING_FOLDER_RECORD])
    texts_dir = str(tmp_path / "texts")
    listing_df = list_files(spark, texts_dir)
    for start in (0, 2, 4):
        store.merge(
            table(spark, "catalogue_updates", updates[start : start + 2]),
            listing_df,
            texts_dir,
        )

    assert_same_rows(
        store.books().select("identifier", "publisher", "number_of_volumes"),
        [
            ("009900002", None, 0),
            ("000100009", "Newest", 1),
            ("000100", "Shares all files", 3),
        ],
    )
    assert_same_rows(
        store.volumes().select("identifier", "file_name"),
        [
            ("000100009", "0001/000100009_text.json"),
            *[("000100", name) for name in VOLUME_FILES],
        ],
    )
    assert_same_rows(store.fetch("volumes", "000100001"), [])
    active_versions = {
        Path(path).parents[2].name for path in store.volumes().inputFiles()
    }
    superseded_versions = {Path(folder).name for folder in store.superseded_folders()}
    assert (
        "version=0" in active_versions
        and superseded_versions == {"version=1"}
        and not superseded_versions & active_versions
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_lookup_scans_single_bucket(spark, tmp_path, file_format):
    df = spark.range(500).select(
        F.format_string("%09d", "id").alias("identifier"), "id"
    )
    path = str(tmp_path / "table")
    assert len(bucket_by_identifier(df, path, 8, file_format).rows().inputFiles()) == 8
    result_df = lookup_by_identifier(spark, path, ["000000042"])
    assert_same_rows(result_df, [("000000042", 42)])
    assert len(
        result_df.inputFiles()
    ) == 1 and "EqualTo(identifier,000000042)" in get_physical_plan(result_df)
    assert_same_rows(
        lookup_by_identifier(spark, path, df.filter("id = 42")),
        to_sorted_rows(result_df),
    )
    assert_same_rows(lookup_by_identifier(spark, path, ["42"]), [])
    assert_same_rows(lookup_by_identifier(spark, path, []), [])


def test_each_bucket_maps_to_one_shuffle_partition(spark, tmp_path):
    df = spark.range(0, 500, numPartitions=4).selectExpr(
        "string(nullif(id, 7)) AS identifier"
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = bucket_by_identifier(df, str(tmp_path / "table"), 11).rows()
    bucket_task_pairs = [
        re.search(r"bucket=(\d+)/part-(\d+)", path).groups()
        for path in stored_df.inputFiles()
    ]
    assert sorted((int(bucket), int(task)) for bucket, task in bucket_task_pairs) == [
        *enumerate(range(11))
    ]
    assert_same_rows(stored_df, to_sorted_rows(df))


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_key_expr = "string(if(id % 5 = 0, 0, id)) AS identifier"
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(skewed_key_expr, "id")
    with settings_applied(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        result_df = bucket_by_identifier(df, str(tmp_path / "table"), 8).rows(["0"])
    assert result_df.count() == 4000 and len(result_df.inputFiles()) > 1


def test_lookup_defaults_to_xxhash64_when_layout_omits_hash(spark, tmp_path):
    df = spark.range(100).selectExpr("string(id) AS identifier")
    table_dir = tmp_path / "table"
    bucketed_df = df.withColumn("bucket", F.expr("pmod(xxhash64(identifier), 8)"))
    bucketed_df.write.partitionBy("bucket").parquet(str(table_dir))
    schema = df.schema.jsonValue()
    layout = {"key": "identifier", "buckets": 8, "format": "parquet", "schema": schema}
    (table_dir / "_layout.json").write_text(json.dumps(layout))
    for key in ("1", "42", "99"):
        assert_same_rows(lookup_by_identifier(spark, str(table_dir), [key]), [(key,)])


def test_postings_shuffle_excludes_bucket_column(spark, tmp_path, monkeypatch):
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    pages_df = create_literal_df(
        spark, [("1", "steam engine")], "identifier string, text string"
    )
    SearchIndex(spark, str(tmp_path)).replace(pages_df)
    [plan] = plans
    [_, shuffle_subplan] = plan.split("Exchange hashpartitioning")
    assert "bucket#" not in shuffle_subplan


def test_index_handles_null_empty_and_duplicate_pages(spark, either_size, tmp_path):
    rows = [("1", "steam Steam")] * 2 + [
        (None, "steam mill"),
        ("2", None),
        ("3", ""),
        ("4", "a"),
    ]
    index = SearchIndex(spark, str(tmp_path))
    index.replace(create_literal_df(spark, rows, "identifier string, text string"))

    def compute_bm25(term_freq, n_words):
        return (
            math.log(1.6)
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * n_words / (7 / 3)))
        )

    expected = [("1", 4, 1, 4, compute_bm25(4, 4)), (None, 2, 1, 1, compute_bm25(1, 2))]
    assert_same_rows(index.search("steam"), expected)


def test_search_reads_only_query_terms_from_latest_index(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    for rows in (
        [("old", "steam")],
        [("1", "Steam " + " ".join("abcdefghij")), ("2", "a")],
    ):
        index.replace(create_literal_df(spark, rows, "identifier string, text string"))
    result_df = index.search("STEAM, steam")
    assert_same_rows(result_df.drop("score"), [("1", 11, 1, 1)])
    assert len(result_df.inputFiles()) == 1
    assert_same_rows(index.search("?"), [])
