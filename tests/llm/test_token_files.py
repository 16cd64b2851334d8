"""Test that token files round-trip exactly. All texts and file corruption are synthetic."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from foliomill.llm.kernels import simple8b
from foliomill.llm.kernels.token_files import TokenFile, serialise_token_file
from foliomill.llm.token_files import read_token_files, write_token_files
from tests.building import settings_applied
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_clean_text,
    with_conflicting_columns,
)
from tests.llm.plain import token_ids

id_runs_strategy = st.lists(
    st.tuples(
        st.integers(0, 32), st.sampled_from([1, 2, 7, 61, 250]), st.integers(0, 99)
    ),
    max_size=12,
)


@given(
    id_runs_strategy,
    st.sampled_from([1, 5, 256, 2048]),
    st.sampled_from([1, 12, 15, 32]),
    st.data(),
)
@settings(deadline=None, max_examples=200)
def test_decodes_arbitrary_ids_and_ranges(runs, block_ids, escape_bits, data):
    id_arrays = [
        np.random.default_rng(seed).integers(2**bits, size=n) for bits, n, seed in runs
    ]
    ids = np.concatenate([[0, 2**32 - 1], *id_arrays]).astype(np.uint32)
    token_file = TokenFile(
        serialise_token_file(
            np.array([7]), np.array([len(ids)]), ids, block_ids, escape_bits
        )
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert token_file.ids(0, len(ids)).tolist() == ids.tolist()
    assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_decodes_file_with_over_a_million_ids():
    ids = np.random.default_rng(0).integers(50_257, size=1_200_001, dtype=np.uint32)
    token_file = TokenFile(
        serialise_token_file(np.array([7]), np.array([len(ids)]), ids, 1000, 15)
    )
    assert np.array_equal(token_file.ids(0, len(ids)), ids)
    assert np.array_equal(
        token_file.ids(1_100_500, 1_100_600), ids[1_100_500:1_100_600]
    )


def test_simple8b_packs_maximum_values_per_word():
    values = [0] * 240 + [1] * 60 + [2**15 - 1] * 4 + [2**15, 1, 1] + [2**31] + [3, 3]
    words, offsets = simple8b.pack(
        np.array(values, np.uint32), np.array([0, len(values)])
    )
    assert (words >> np.uint64(60)).tolist() == [0, 2, 12, 13, 15, 14]
    assert int(words[-1]) == 14 << 60 | 3 << 30 | 3 and offsets.tolist() == [0, 6]


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    ids = np.array([1] * 14 + [2**30] + [1] * 15, np.uint32)
    codes, escaped = simple8b.encode(ids, block_ids=2048, escape_bits=15)
    assert (len(codes.words), simple8b.unpack(escaped.words).tolist()) == (1, [2**30])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_clean_text(rng, 60_000),
        *(generate_clean_text(rng) for _ in range(150)),
    ]
    return sorted(zip(rng.sample(range(-500, 10**6), len(texts)), texts))


def test_documents_round_trip_in_key_order(
    spark, tokenizer, rows, tmp_path, either_size
):
    output_dir = str(tmp_path / "odd [name]")
    docs_df = with_conflicting_columns(make_documents_df(spark, rows[::-1]))
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs_df, output_dir, tokenizer, file_ids=2000, block_ids=100)

    ids_per_doc = [[*token_ids(text), 0] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (key, offset, len(ids), ids)
        for (key, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected)
    expected_packed = [
        (*row[:3], np.array(row[3], "<u4").tobytes()) for row in expected
    ]
    assert_same_rows(read_token_files(spark, output_dir, packed=True), expected_packed)

    paths = sorted((tmp_path / "odd [name]/files").glob("part-*"))
    keys = [key for path in paths for key in TokenFile(path.read_bytes()).keys]
    assert len(paths) > 15 and keys == [key for key, _ in rows]


def test_preserves_null_and_duplicate_keys(spark, tokenizer, tmp_path):
    docs_df = make_documents_df(spark, [(3, "a"), (None, "b"), (3, "a"), (1, None)])
    write_token_files(docs_df, str(tmp_path), tokenizer, end_id=9)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        [(None, 0, 2, [65, 9]), (1, 2, 1, [9]), (3, 3, 2, [64, 9]), (3, 5, 2, [64, 9])],
    )


def test_empty_table(spark, tokenizer, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer)
    assert_same_rows(read_token_files(spark, str(tmp_path)), [])


def test_raises_on_corrupted_or_missing_files(spark, tokenizer, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, "a"), (2, "b")]),
        str(tmp_path),
        tokenizer,
        file_ids=1,
    )
    first_path, _ = sorted(tmp_path.glob("files/part-*"))
    first_path.with_name(f".{first_path.name}.crc").unlink()
    first_path.write_bytes(first_path.read_bytes()[:-20] + b"x" * 20)
    with pytest.raises(PySparkException, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    first_path.unlink()
    with pytest.raises(FileNotFoundError, match=first_path.name):
        read_token_files(spark, str(tmp_path))
