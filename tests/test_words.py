"""Tests for word frequency trends by decade. All test data is synthetic."""

import re

import pytest

from foliomill.operators.frames import create_literal_df
from foliomill.operators.words import word_trends
from tests.building import lexicon, settings_applied, number_to_word
from tests.comparing import assert_same_rows

PAGES_SCHEMA = "identifier string, year int, text string"


@pytest.mark.parametrize("name", ["word_trends_by_decade"])
def test_trends_do_not_use_word_strings_as_shuffle_keys(
    runner, request, odd_folder, name
):
    _, plans = runner.outcome(request.node, lambda _: odd_folder)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((decade#.*?)\)", "".join(plans)
    )
    assert shuffle_keys and not any("word#" in key for key in shuffle_keys)


def test_trends_handle_nulls_empty_strings_and_duplicates(spark, either_size):
    rows = [
        *[("1", 1851, "Steam steam stcam")] * 2,
        ("1", 1860, "steam"),
        ("2", 1859, "STEAM İz ΟΔΟΣ"),
        (None, 1850, "steam mill mill"),
        ("3", None, "steam"),
        ("4", 1850, None),
        ("5", 1870, ""),
    ]
    lexicon_df = lexicon(
        spark, ["steam", "Steam", "steam", "mill", "İz", "ΟΔΟΣ", "unused", "", None]
    )
    expected = [
        (1850, "steam", 6, 2, 600_000.0),
        (1850, "mill", 2, 0, 200_000.0),
        (1850, "İz".lower(), 1, 1, 100_000.0),
        (1850, "οδος", 1, 1, 100_000.0),
        (1860, "steam", 1, 1, 1_000_000.0),
    ]
    assert_same_rows(
        word_trends(
            create_literal_df(spark, rows, PAGES_SCHEMA).repartition(3), lexicon_df
        ),
        expected,
    )


def test_trends_have_no_word_id_collisions_across_lexicon_partitions(spark):
    words = [number_to_word(number) for number in range(1, 41)]
    rows = [("1", 1900, f"{word} " * n) for n, word in enumerate(words, start=1)]
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trends_df = word_trends(
            create_literal_df(spark, rows, PAGES_SCHEMA), lexicon(spark, words)
        )
        assert_same_rows(
            trends_df.select("occurrences", "word"), list(enumerate(words, start=1))
        )
