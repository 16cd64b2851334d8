"""Test BPE encoding and decoding against the tokenizers library, using synthetic texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm import bpe
from foliomill.llm.kernels.bpe import Codec
from foliomill.operators.frames import create_literal_df
from tests.building import get_physical_plan
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_clean_text,
    with_conflicting_columns,
)
from tests.llm.plain import library_tokenizer, token_ids

FRAGMENTS = [
    *" \n\t\r'!<|>a1é漢𝔄\u00a0\u0085\u2003\u3000\u1680\x1c",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "endoftext",
        "aaaaaaa",
        "====",
        "000",
    ],
]
run_strategy = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 150])
)
text_strategy = st.lists(run_strategy, max_size=60).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@pytest.fixture(scope="module")
def codec():
    return Codec(library_tokenizer().to_str())


@given(st.lists(text_strategy, max_size=4))
@settings(deadline=None, max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(codec, batch):
    ids, offsets = codec.encode(pa.array(batch, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(token_ids, batch)
    )
    assert codec.decode(ids, offsets) == batch


@given(text_strategy, st.lists(st.floats(0, 1), min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_join_tree_matches_full_text_encoding_for_any_split(
    codec, text, split_fractions
):
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    leaves = [
        np.array(token_ids(text[a:b]), np.int32) for a, b in zip(offsets, offsets[1:])
    ]
    assert codec.join_tree(leaves).tolist() == token_ids(text)


def test_join_expands_reencoding_window_only_when_needed(codec, monkeypatch):
    def measure_window_sizes(text, split_at):
        sizes, original_encode = [], codec.encode
        with monkeypatch.context() as patch:
            patch.setattr(
                codec,
                "encode",
                lambda x: sizes.append(len(x[0].as_py())) or original_encode(x),
            )
            halves = [
                np.array(token_ids(half), np.int32)
                for half in (text[:split_at], text[split_at:])
            ]
            assert codec.join(*halves).tolist() == token_ids(text)
        return sizes

    assert (
        sum(measure_window_sizes(generate_clean_text(random.Random(1), 10_000), 20_001))
        < 2000
    )
    window_sizes = measure_window_sizes("a" * 40_000, 20_001)
    assert len(window_sizes) > 3 and window_sizes == sorted(window_sizes)


def test_encode_decode_round_trips_every_row(spark, tokenizer):
    rng = random.Random(2)
    long_text = (
        generate_clean_text(rng, 3000)
        + "<|endoftext|>" * 300
        + "漢" * 2000
        + " " * 1500
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a")]
    rows += [(20, long_text), (20, long_text), (20, long_text[1:]), (None, long_text)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer, leaf_chars=700), tokenizer)
    assert_same_rows(
        result_df, [(doc_id, token_ids(text), text or "") for doc_id, text in rows]
    )


def test_computes_digests_for_very_long_text(spark, tokenizer):
    text = generate_clean_text(random.Random(3), 150_000)
    ids = token_ids(text)
    digests = [
        hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text)
    ]
    result_df = bpe.encode_with_digests(
        make_documents_df(spark, [(1, text)]), tokenizer
    ).drop("ids")
    assert_same_rows(result_df, [(1, len(ids), *digests)])


def test_replaces_invalid_utf8_bytes(spark, tokenizer):
    docs_df = spark.sql("SELECT 'a' AS doc_id, string(X'61FF62') AS text")
    assert_same_rows(bpe.encode(docs_df, tokenizer), [("a", token_ids("a\ufffdb"))])


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(4)
    id_lists = [[rng.randrange(size) for _ in range(50)] for size in (256, 50_300) * 20]
    rows = [
        (ids, library_tokenizer().decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ]
    rows += [(None, ""), ([], ""), ([64, None, -1, 50256], "a<|endoftext|>")]
    ids_df = create_literal_df(spark, rows, "ids array<int>")
    assert_same_rows(bpe.decode(ids_df, tokenizer), rows)


def test_handles_empty_input(spark, tokenizer):
    assert_same_rows(
        bpe.encode_with_digests(make_documents_df(spark, []), tokenizer), []
    )


def test_short_texts_are_not_shuffled(spark, tokenizer):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(bpe.encode(docs_df, tokenizer))
    assert "Exchange" not in plan[: plan.index("Range")]


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
