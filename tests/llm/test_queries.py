"""Test the built-in queries on sample tables against reference implementations and held-out labels.

Shuffle-heavy queries run with simulated loss of shuffle output.
"""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foliomill.llm import queries, queries_sql
from tests.comparing import assert_same_rows, to_sorted_rows, get_sample_dir
from tests.llm import plain
from tests.llm.building import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="module")
def folder():
    return get_sample_dir("sf0.01")


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


@pytest.fixture(scope="module")
def ids(texts):
    return {doc_id: plain.token_ids(text) for doc_id, text in texts.items()}


@pytest.fixture(scope="module")
def labels(folder):
    return read_column_by_id(folder, "labels", "quality")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_round_trip(spark, folder, texts, ids):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)


def test_token_file_round_trip(spark, folder, ids, losing_shuffle_output):
    token_arrays = [np.array([*token_ids, 0], "<u4") for token_ids in ids.values()]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = list(
        zip(ids, offsets, map(len, token_arrays), map(zlib.crc32, token_arrays))
    )
    assert_same_rows(queries.token_file_round_trip(spark, folder), expected)


def test_near_duplicate_components(spark, folder, texts, losing_shuffle_output):
    assert_same_rows(
        queries.near_duplicate_components(spark, folder), plain.components(texts)
    )


def test_near_duplicate_components_match_sql(spark, folder, tmp_path):
    edge_case_dir = write_corpus(
        spark, tmp_path, {"documents": list(enumerate([*EDGE_CASE_TEXTS, "ONE"]))}
    )
    for data_dir in (folder, edge_case_dir):
        with duckdb.connect() as connection:
            connection.register(
                "documents", pq.read_table(f"{data_dir}/documents.parquet")
            )
            expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATE_COMPONENTS))
        assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)


def test_benchmark_leaks(spark, folder, texts):
    benchmark_items = read_column_by_id(folder, "benchmark", "text")
    rows = queries.benchmark_leaks(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        if row.contaminated:
            word_lists = (
                re.findall(r"\w+", text.lower())
                for text in (benchmark_items[row.item_id], texts[row.doc_id])
            )
            assert plain.min_passage_edit_distance(*word_lists) == row.edit_distance
        else:
            assert not any(
                item in texts[row.doc_id] for item in benchmark_items.values()
            )


def test_balanced_shards(spark, folder, texts, losing_shuffle_output):
    sharded_df = queries.balanced_shards(spark, folder)
    assert_same_rows(
        sharded_df.select("doc_id", "size", "text_crc32"),
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
            for doc_id, text in texts.items()
        ],
    )
    shard_sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    row_counts = Counter(row.shard for row in sharded_df.collect())
    expected_slots = [
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    ]
    assert_same_rows(sharded_df.select("shard", "slot"), expected_slots)


def test_document_licenses(spark, folder, texts):
    licenses = dict(
        queries.document_licenses(spark, folder).select("doc_id", "license").collect()
    )
    for doc_id, text in texts.items():
        assert (licenses[doc_id] is not None) == bool(
            re.search("(?i)license|rights reserved", text)
        )
        assert (licenses[doc_id] == "MIT") == ("MIT License" in text)


def test_quality_rule_verdicts(spark, folder, texts, labels):
    rows = queries.quality_rule_verdicts(spark, folder).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: plain.compute_base_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept for row in rows if row.base_failed)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, folder, texts, labels, tmp_path
):
    scored_rows = to_sorted_rows(queries.quality_scores(spark, folder))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {
        doc_id for doc_id, is_held_out, _, _ in scored_rows if is_held_out
    } == held_out_ids
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in scored_rows)
    is_correct = [
        row[3] == labels[row[0]]
        for row in scored_rows
        if row[0] in held_out_ids & labels.keys()
    ]
    assert np.mean(is_correct) > 0.97

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    flipped_dir = write_corpus(
        spark, tmp_path, {"documents": list(texts.items()), "labels": flipped_labels}
    )
    assert_same_rows(queries.quality_scores(spark, flipped_dir), scored_rows)
