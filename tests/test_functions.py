"""Tests for the text, number, path and volume column functions."""

import sys

from foliomill.functions import numbers, paths, text, volumes
from tests.building import evaluate_column_function

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
NON_WHITESPACE_CHARS = ["\x00", "\u200b", "\u180e", "\ufeff"]


def test_whitespace_and_line_break_handling_matches_python(spark):
    texts = [
        f"{c}a{c}b {c}c{c}{c}" for c in WHITESPACE_CHARS + NON_WHITESPACE_CHARS
    ] + ["", "".join(WHITESPACE_CHARS)]
    assert evaluate_column_function(spark, text.strip, texts) == [
        t.strip() for t in texts
    ]
    assert evaluate_column_function(spark, text.is_blank, texts) == [
        not t.strip() for t in texts
    ]
    assert evaluate_column_function(spark, text.collapse_spaces, texts) == [
        " ".join(t.split()) for t in texts
    ]
    expected_lines = [
        [line.strip() for line in t.splitlines() if line.strip()] for t in texts
    ]
    assert evaluate_column_function(spark, text.filled_lines, texts) == expected_lines


def test_second_field(spark):
    texts = ["a: b: c", "a: b:", "a: : c", "a:", ": b", ""]
    expected = [[*t.split(": "), ""][1] for t in texts]
    assert (
        evaluate_column_function(spark, lambda t: text.second_field(t, ": "), texts)
        == expected
    )


def test_numbers_are_parsed_strictly(spark):
    texts = [
        "+7",
        "-007",
        "3.0",
        "2.5",
        "1e2",
        "1,204",
        "٣",
        "1f",
        "NaN",
        "",
        "7\n",
        "9" * 20,
    ]
    assert (
        evaluate_column_function(spark, numbers.parse_integer, texts)
        == [7, -7] + [None] * 10
    )
    assert (
        evaluate_column_function(spark, numbers.parse_count, texts)
        == [7, -7, 3] + [None] * 9
    )
    assert evaluate_column_function(spark, numbers.parse_decimal, texts) == [
        7,
        -7,
        3,
        2.5,
        100,
        *[None] * 6,
        1e20,
    ]


def test_extracts_year_and_folder_from_paths(spark):
    names = ["T/1850/0101/é.xml", "T/185/x", "T/1850", "1850", "T/١٨٥٠/x"]
    assert evaluate_column_function(spark, paths.publication_year, names) == [
        1850,
        None,
        1850,
        None,
        None,
    ]
    assert evaluate_column_function(spark, paths.folder_of, names) == [
        name.rpartition("/")[0] for name in names
    ]


def test_extracts_volume_number_from_file_names(spark):
    names = [
        "X_02_text.json",
        "X_text.json",
        "X_ii_text.json",
        "X_1_a_text.json",
        "X_4294967296_t",
    ]
    assert evaluate_column_function(spark, volumes.volume_number, names) == [
        2,
        0,
        0,
        0,
        0,
    ]


def test_decode_pages_accepts_only_lists_of_page_text_pairs(spark):
    valid_json = ' [[2, ""],\n[-1 , "\\"\\u00e9\\ud835\\udd04]"]] '
    decoded = evaluate_column_function(spark, volumes.decode_pages, [valid_json, "[]"])
    assert decoded == [[(2, ""), (-1, '"é𝔄]')], []]

    # Synthetic inputs with malformed JSON or the wrong schema.
    invalid_inputs = [
        "",
        "null",
        '{"1": "a"}',
        "[[1]]",
        "[[1, 2]]",
        "[[1, null]]",
        "[null]",
        '[["1", "a"]]',
        '[[1.0, "a"]]',
        '[[01, "a"]]',
        '[[2147483648, "a"]]',
        '[[1, "a", "b"]]',
        '[[1, "a"],]',
        '[[1, "a"]] more',
        "[[1, 'a']]",
        '[[1, "a"], [2, "bad \\x escape"]]',
        '[[1, "a"], [2, "bad \\\' escape"]]',
        '[[1, "a"], [2, "raw\nbreak"]]',
    ]
    assert dict(
        zip(
            invalid_inputs,
            evaluate_column_function(spark, volumes.decode_pages, invalid_inputs),
        )
    ) == dict.fromkeys(invalid_inputs)


def test_large_volume_is_decoded_without_truncation(spark):
    content = "[" + '[1, "a"],' * 50_000 + '[2, "' + "\\n" * 200_000 + '"]]'
    (pages,) = evaluate_column_function(spark, volumes.decode_pages, [content])
    assert len(pages) == 50_001 and pages[-1].text == "\n" * 200_000
