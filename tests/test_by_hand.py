"""Test queries against hand-computed results, covering boundary conditions and ties.

Each case is named after its query and returns synthetic tables and expected rows. No SQL is used.
"""

import json
import math

import pytest

from foliomill.operators.headers import STANDARD_LABELS
from foliomill.schemas import METRICS_SCHEMA
from tests.building import (
    make_alto_xml,
    utc_timestamp,
    make_audit_row,
    make_manifest,
    make_page,
    make_settings_text,
    make_ocr_step,
    make_volume_json,
    write_tables,
)
from tests.comparing import assert_same_rows

CASES = {}


def case(func):
    CASES[func.__name__] = func()
    return func


def make_xml_tables(contents):
    rows = [
        {"file_name": name, "content": text, "title_code": name[0]}
        for name, text in contents.items()
    ]
    return {"xml_files": rows}


def make_book_tables(records, contents, lexicon_words=()):
    return {
        "book_catalogue": [
            r if isinstance(r, dict) else {"identifier": r} for r in records
        ],
        "volume_files": [
            {"file_name": name, "content": text} for name, text in contents.items()
        ],
        "lexicon": [{"word": word} for word in lexicon_words],
    }


def make_software_xml(name, version="1"):
    return f"<softwareName>{name}</softwareName><softwareVersion>{version}</softwareVersion>"


def make_text_line(text):
    words_xml = "".join(f'<String CONTENT="{word}"/>' for word in text.split())
    return f"<TextLine>{words_xml}</TextLine>"


@case
def archive_census():
    samples = [
        "é",
        "<BL_newspaper/>",
        make_alto_xml(make_ocr_step(None)),
        make_page(width="?"),
        make_page(),
    ]
    contents = {f"A/1850/1/{n}.xml": text for n, text in enumerate(samples)}
    contents |= {
        "A/1850/2/i_mets.xml": "m",
        "A/undated/1/i_mets.xml": "m",
        "A/1850/1/no.xml": "",
    }
    n_bytes = 2 + sum(map(len, samples[1:])) + 1
    return make_xml_tables(contents), [
        ("A", "1850", 6, n_bytes, 1, 1, 1, 1, 1, 1, 0.2),
        ("A", "undated", 1, 1, 1, 0, 0, 0, 0, 0, None),
    ]


@case
def missing_settings_by_software():
    headers = [
        make_ocr_step(make_settings_text(), make_software_xml(" Q &amp; Co ")),
        make_ocr_step(None, make_software_xml("Q &amp; Co")),
        make_ocr_step(None, make_software_xml("Q &amp; Co"))
        + make_ocr_step("", make_software_xml("Later")),
        make_ocr_step("", make_software_xml("Q &amp; Co")) + make_ocr_step(""),
        make_ocr_step(None, make_software_xml("q &amp; co")),
        make_ocr_step(None),
    ]
    return make_xml_tables(
        {f"A/1/1/{n}.xml": make_alto_xml(text) for n, text in enumerate(headers)}
    ), [
        ("Q & Co", "1", 4, 2, 1, 0.5),
        ("q & co", "1", 1, 1, 0, 1.0),
        ("", "", 1, 1, 0, 1.0),
    ]


@case
def settings_label_layouts():
    standard_layout = "|".join(STANDARD_LABELS)
    contents = {
        "a/1/1/p.xml": make_page(source=None),
        "B/1/1/p.xml": make_page(width="?"),
        "B/1/1/q.xml": make_page().replace("xdpi", "XDPI"),
        "B/1/1/r.xml": make_alto_xml(make_ocr_step("\n no colon \n\n a : b: c")),
        "B/1/1/s.xml": make_alto_xml(make_ocr_step(" ")),
    }
    return make_xml_tables(contents), [
        (standard_layout, 2, 1, 2, "B/1/1/p.xml", True),
        (standard_layout.replace("xdpi", "XDPI"), 1, 1, 1, "B/1/1/q.xml", False),
        ("no colon|a", 1, 0, 1, "B/1/1/r.xml", False),
        ("", 1, 0, 1, "B/1/1/s.xml", False),
    ]


@case
def misplaced_figures():
    swapped_page = make_page().replace("xdpi: 300\nydpi: 400", "YDPI: 400\nxdpi: 300")
    contents = {
        "A/1/1/s.xml": swapped_page,
        "A/1/1/r.xml": make_page().replace("width", "breadth"),
    }
    return make_xml_tables(contents), [
        ("A/1/1/s.xml", "xdpi", "400", 9, "300"),
        ("A/1/1/s.xml", "ydpi", "300", 8, "400"),
    ]


@case
def scan_batch_quality():
    blank_page_metrics = {"word_count": 0, "suspicious_word_count": 5}
    contents = {
        "A/1/1/1.xml": make_page(source="x/y/1.tif", predicted_word_accuracy=90),
        "B/1/1/2.xml": make_page(
            source="x/y/2.tif", predicted_word_accuracy=10, **blank_page_metrics
        ),
        "A/1/1/3.xml": make_page(source="x/Y/3.tif", **blank_page_metrics),
        "A/1/1/4.xml": make_page(source="bare.tif"),
        "A/1/1/5.xml": make_page(source=None),
        "A/1/1/6.xml": make_page(source="x/y/6.tif", width="?"),
    }
    return make_xml_tables(contents), [
        ("x/y", 2, 2, 50.0, 10.0, 15.0),
        ("x/Y", 1, 1, 91.5, 91.5, 0.0),
        ("", 2, 1, 91.5, 91.5, 12.5),
    ]


@case
def shared_source_images():
    scans = {"a": ("s", 90), "B": ("s", 90), "A": ("s", 80), "c": ("S", 99)}
    scans |= {
        "d": ("", 1),
        "e": ("", 1),
        "f": (None, 1),
        "g": (None, 1),
        "h": ("S", "?"),
    }
    contents = {
        f"T/1/1/{name}.xml": make_page(source=source, predicted_word_accuracy=accuracy)
        for name, (source, accuracy) in scans.items()
    }
    return make_xml_tables(contents), [
        ("T/1/1/a.xml", "s", 3, 90.0, False),
        ("T/1/1/B.xml", "s", 3, 90.0, True),
        ("T/1/1/A.xml", "s", 3, 80.0, False),
    ]


@case
def issue_completeness():
    contents = {
        "A/1/whole/a_mets.xml": make_manifest("1.xml", "1.xml", "1.jp2"),
        "A/1/whole/b_mets.xml": make_manifest("1.xml", "cut.xml")[:-9],
        "A/1/whole/1.xml": "any kind",
        "A/1/whole/2.xml": make_page(),
        "A/1/short/a_mets.xml": make_manifest("P.xml", "empty.xml"),
        "A/1/short/p.xml": make_page(),
        "A/1/short/empty.xml": "",
        "A/1/bare/1.xml": make_page(),
    }
    return make_xml_tables(contents), [
        ("A/1/whole", 2, 2, 1, 0, 1, True),
        ("A/1/short", 1, 1, 2, 2, 1, False),
        ("A/1/bare", 0, 1, 0, 0, 1, False),
    ]


@case
def delivery_effects():
    def make_page_with_accuracy(accuracy, **metrics):
        return make_page(predicted_word_accuracy=accuracy, **metrics)

    path = "A/1/1/p.xml"
    history = [
        (9, 0, make_page_with_accuracy(50), "repeated", 50.0, 50.0, 0.0),
        (1, 1, make_page_with_accuracy(75), "improved", 50.0, 75.0, 25.0),
        (2, 1, make_page_with_accuracy(60), "worsened", 75.0, 60.0, -15.0),
        (3, 2, make_page_with_accuracy(60, width=1), "changed", 60.0, 60.0, 0.0),
        (4, 3, "", "lost", 60.0, None, None),
        (5, 4, None, "none", None, None, None),
        (6, 5, make_page_with_accuracy(10), "added", None, 10.0, None),
        (7, 6, None, "withdrawn", 10.0, None, None),
    ]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "file_name": path,
            "delivered_at": utc_timestamp(hour),
            "content": content,
        }
        for delivery_id, hour, content, *_ in history
    ]
    invalid_depth_delivery = deliveries[0] | {
        "delivery_id": 10,
        "file_name": f"B/{path}",
    }
    return make_xml_tables({path: make_page_with_accuracy(50)}) | {
        "xml_deliveries": [*deliveries, *deliveries, invalid_depth_delivery]
    }, [
        *[
            (delivery_id, path, utc_timestamp(hour), *expected)
            for delivery_id, hour, _, *expected in history
        ],
        (10, f"B/{path}", utc_timestamp(0), "none", None, None, None),
    ]


@case
def accuracy_calibration():
    pages = [
        (100, "The cat"),
        (90, "the xq xq xq"),
        (89.5, "xq"),
        (101, "cat"),
        (95, "12"),
    ]
    contents = {
        f"A/1/1/{n}.xml": make_alto_xml(
            make_ocr_step(
                make_settings_text(predicted_word_accuracy=accuracy),
                make_software_xml("Q"),
            ),
            make_text_line(text),
        )
        for n, (accuracy, text) in enumerate(pages)
    }
    return make_xml_tables(contents) | make_book_tables(
        [], {}, ["THE", "the", "cat"]
    ), [
        ("Q", "1", 90, 2, 6, 95.0, 62.5, 32.5),
        ("Q", "1", 80, 1, 1, 89.5, 0.0, 89.5),
    ]


@case
def metrics_csv_load():
    csv_bodies = {
        "_a.csv": '0," a, ""b"" ",1.0,2.5,3.5,x,5,6,7,8,9,surplus\r\n\r\n',
        ".b.csv": "0,short,1,inf\n1,short,1,inf",
        "c.gz": "",
    }
    header = ",".join(["", *METRICS_SCHEMA.names])
    rows = [
        {"export_name": name, "content": f"{header}\n{text}"}
        for name, text in csv_bodies.items()
    ]
    return {"metrics_csv": rows}, [
        (' a, "b" ', 1, 2.5, None, None, 5, 6, 7, 8, 9),
        *[("short", 1, *[None] * 8)] * 2,
    ]


@case
def metrics_rule_violations():
    count_columns = "character_count suspicious_character_count word_count suspicious_word_count".split()
    rows = [
        make_audit_row("blank", 0, **dict.fromkeys(count_columns, 0)),
        make_audit_row("full", 100, xdpi=1),
        *[make_audit_row("nan", math.nan)] * 2,
        make_audit_row("null", word_count=None),
        make_audit_row("high", 100.5, ydpi=0),
        make_audit_row("low", -0.5, suspicious_word_count=-1),
        make_audit_row("over", **dict(zip(count_columns, (1, 2, 2, 3)))),
    ]
    violations = {
        "nan": ["missing_figure"],
        "null": ["missing_figure"],
        "high": ["accuracy_range", "scan_size"],
        "low": ["accuracy_range", "negative_count"],
        "over": [
            "suspicious_words",
            "suspicious_characters",
            "words_exceed_characters",
        ],
    }
    expected = [
        (name, utc_timestamp(0), rule)
        for name, rules in violations.items()
        for rule in rules
    ]
    return {"page_metrics": rows}, expected


@case
def metrics_correlations():
    rows = [
        make_audit_row("a", 10, width=1, height=5, xdpi=3),
        make_audit_row("a", 20, width=2, height=5, xdpi=2),
        make_audit_row("a", 30, width=9, height=8, xdpi=1),
        make_audit_row("blank", 99, word_count=0),
        make_audit_row("gap", 99, ydpi=None),
    ]
    constant_columns = (
        "character_count suspicious_character_count word_count suspicious_word_count"
    )
    return {"page_metrics": rows}, [
        ("width", 3, 8 / math.sqrt(2 * 38), 1.0),
        ("height", 3, math.sqrt(3) / 2, math.sqrt(3) / 2),
        ("xdpi", 3, -1.0, -1.0),
        *[
            (name, 3, None, None)
            for name in (*constant_columns.split(), "ydpi", "suspicious_pct")
        ],
    ]


@case
def reaudit_changes():
    history = [
        (50, 1),
        (50, 1),
        (75, 2),
        (math.nan, 2),
        (math.nan, 2),
        (None, 2),
        (None, 2),
    ]
    rows = [
        make_audit_row("p", accuracy, run, width=width)
        for run, (accuracy, width) in enumerate(history)
    ]
    return {"page_metrics": [*rows[::-1], *rows, make_audit_row("once")]}, [
        (
            "p",
            utc_timestamp(2),
            utc_timestamp(1),
            "predicted_word_accuracy,width",
            25.0,
        ),
        ("p", utc_timestamp(3), utc_timestamp(2), "predicted_word_accuracy", None),
        ("p", utc_timestamp(5), utc_timestamp(4), "predicted_word_accuracy", None),
    ]


@case
def quality_rollup():
    rows = [
        make_audit_row("A/1850/a", 1, run=0),
        make_audit_row("A/1850/a", 50, run=1, word_count=100, suspicious_word_count=10),
        make_audit_row("A/1850/b", 90, word_count=300, suspicious_word_count=None),
        make_audit_row("A/185/c", 10, word_count=-1),
        make_audit_row("B/1850/d", math.nan, word_count=100, suspicious_word_count=50),
    ]
    return {"page_metrics": rows}, [
        ("year", "A", 1850, 2, 400, 70.0, 80.0, 10.0),
        ("year", "A", None, 1, 0, 10.0, None, None),
        ("year", "B", 1850, 1, 100, None, None, 50.0),
        ("title", "A", None, 3, 400, 50.0, 80.0, 10.0),
        ("title", "B", None, 1, 100, None, None, 50.0),
        ("all", None, None, 4, 500, 50.0, 80.0, 30.0),
    ]


@case
def accuracy_trend():
    pages = [
        (1850, 10),
        (1850, 20),
        (1852, 60),
        (1855, 80),
        (1854, math.nan),
        ("undated", 5),
    ]
    rows = [
        make_audit_row(f"A/{year}/{n}", accuracy)
        for n, (year, accuracy) in enumerate(pages)
    ]
    return {
        "page_metrics": [
            *rows,
            make_audit_row("A/1854/4", 99, run=-1),
            make_audit_row("B/1851/p", 1),
        ]
    }, [
        ("A", 1850, 2, 15.0, 30.0, None),
        ("A", 1852, 1, 60.0, 30.0, 45.0),
        ("A", 1855, 1, 80.0, 80.0, 20.0),
        ("B", 1851, 1, 1.0, 1.0, None),
    ]


@case
def poor_issue_runs():
    pages = [
        ("1850/1", 50),
        ("1850/1", 80),
        ("1850/2", 69.5),
        ("1899/1", 0.5),
        ("1899/2", 70),
    ]
    pages += [("1899/3", 1), ("1899/4", 1), ("undated/1", 1)]
    rows = [
        make_audit_row(f"A/{issue}/{n}", accuracy)
        for n, (issue, accuracy) in enumerate(pages)
    ]
    rows += [
        make_audit_row("A/1860/blank/p", 99, word_count=0),
        make_audit_row("B/1700/1/p", 1),
    ]
    return {"page_metrics": rows}, [("A", "A/1850/1", "A/1899/1", 3, 4, 50.0)]


@case
def book_ingest_validation():
    records = ["000100001", "000100001", "00010000", "000200002", "000300003"]
    contents = {
        "0001/000100001_text.json": "[]",
        "0002/000200002_1_text.json": "[]",
        "0002/000200002_01_text.json": "[",
        "0003/000300003_text.json": "",
        "0009/000300003_text.json": "[",
        "0009/000900009_text.json": "[",
    }
    return make_book_tables(records, contents), [
        ("repeated_identifier", "000100001"),
        ("bad_identifier", "00010000"),
        ("repeated_number", "000200002"),
        ("no_files", "000300003"),
        ("shared_file", "0001/000100001_text.json"),
        ("undecodable_file", "0002/000200002_01_text.json"),
        ("empty_file", "0003/000300003_text.json"),
        ("wrong_folder", "0009/000300003_text.json"),
        ("orphan_file", "0009/000900009_text.json"),
    ]


@case
def catalogue_date_check():
    expected = [
        ("1", "1903", "1898-03", 1898, 1903, False, False, True),
        ("1", "1904", "[1898-98?]", 1898, 1898, False, True, False),
        ("1", "1850", "1870, 1850-", 1850, 1870, True, False, True),
        ("1", "18--", "12345 1900-012--", 1900, 1900, False, False, None),
        ("1", "1900", None, None, None, False, False, None),
    ]
    records = [dict(zip(("identifier", "date", "datefield"), row)) for row in expected]
    return make_book_tables(records * 2, {}), expected


@case
def volume_coverage():
    records = [
        {"identifier": "00011", "pdf": {"01": "a", "x": "b", "1234567890": "c"}},
        {"identifier": "00011", "pdf": {"1": "a", "2": None}},
    ]
    file_names = [
        "0001/00011_1_a",
        "0001/00011_01_b",
        "0001/00011_text",
        "0001/00012_2_a",
    ]
    return make_book_tables(records, dict.fromkeys(file_names, "undecodable")), [
        ("00011", 1, 2, "both"),
        ("00011", 2, 0, "text_missing"),
        ("00011", 0, 1, "not_listed"),
    ]


@case
def volume_page_audit():
    pages = [[2, ""], [2, "x"], [5, "\u00a0"], [0, "\x1c "], [4, "x"], [-1, ""]]
    volumes = {"a": json.dumps(pages), "b": "[]", "c": make_volume_json("x")}
    contents = {f"0001/00011_{name}": text for name, text in volumes.items()}
    return make_book_tables(["00011"] * 2, contents), [
        ("00011", "0001/00011_a", 6, 4, 2, 2, 1, 2),
        ("00011", "0001/00011_c", 1, 0, 0, 0, 0, 0),
    ]


@case
def keyword_in_context():
    pages = [
        [7, "Engines"],
        [9, "a B c d e f Engine, g h i j k l"],
        [8, "steam-ENGINE2"],
    ]
    records = [{"identifier": "00011", "date": year} for year in ("1870", "1860")]
    return make_book_tables(
        records, {"0001/00011": json.dumps(pages), "0001/9": make_volume_json("engine")}
    ), [
        ("00011", "0001/00011", 2, 7, 9, 1860, "b c d e f", "g h i j k"),
        ("00011", "0001/00011", 3, 2, 8, 1860, "steam", ""),
    ]


OCR_ERROR_TABLES = make_book_tables(
    ["00011"] * 2,
    {
        "0001/00011": make_volume_json(
            "cot cxt, act bxg", "Stean  STEAN sTEAN\tstam steaam. Q", "12"
        )
    },
    ["cat", "cot", "bag", "big", "Steam", "steam", "i"],
)


@case
def ocr_misreading_candidates():
    return OCR_ERROR_TABLES, [
        ("cxt", 1, 2, "cot"),
        ("bxg", 1, 2, "bag"),
        ("stean", 3, 1, "steam"),
        ("stam", 1, 1, "steam"),
        ("steaam", 1, 1, "steam"),
        ("q", 1, 1, "i"),
    ]


@case
def ocr_letter_confusions():
    return OCR_ERROR_TABLES, [
        ("m", "n", 1, 3, "stean"),
        ("e", "", 1, 1, "stam"),
        ("", "a", 1, 1, "steaam"),
        ("i", "q", 1, 1, "q"),
    ]


@case
def corrected_page_text():
    return OCR_ERROR_TABLES, [
        ("00011", "0001/00011", 1, "cot cxt, act bxg", 4, 0, 3, 3, 75.0, 75.0),
        (
            "00011",
            "0001/00011",
            2,
            "Steam  STEAM steam\tsteam steam. I",
            6,
            6,
            6,
            0,
            100.0,
            0.0,
        ),
        ("00011", "0001/00011", 3, "12", 0, 0, 0, 0, 0.0, 0.0),
    ]


@case
def book_search_index():
    contents = {
        "0001/00011_1_a": make_volume_json("Engine engine"),
        "0001/00011_2_a": make_volume_json("engines"),
        "0001/00012": make_volume_json("engine"),
        "0001/00013": make_volume_json("en", "gine"),
        "0001/00014": make_volume_json("1234"),
    }
    common_idf = math.log(1 + 1.5 / 2.5)
    rare_idf = math.log(1 + 2.5 / 1.5)
    return make_book_tables(["00011", "00011", "00012", "00013", "00014"], contents), [
        ("00011", 3, 2, 3, common_idf * 4.4 / (2 + 1.65) + rare_idf * 2.2 / (1 + 1.65)),
        ("00012", 1, 1, 1, common_idf * 2.2 / (1 + 0.75)),
    ]


@case
def catalogue_undeclared_fields():
    book = {
        "identifier": "00011",
        "title": [None, "007"],
        "pdf": {"a/~": ""},
        "shelfmarks": [],
    }
    return make_book_tables([book, book | {"corporate": {}}], {"0001/00011": "[]"}), [
        ("00011", "/identifier", "string", "00011", 2),
        ("00011", "/title/1", "string", "007", 2),
        ("00011", "/pdf/a~1~0", "string", "", 2),
        ("00011", "/shelfmarks", "empty_array", "[]", 2),
        ("00011", "/corporate", "empty_object", "{}", 1),
        ("00011", "/number_of_volumes", "number", "1", 2),
    ]


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_rows(runner, request, tmp_path_factory, name):
    def write_case_tables(query_name):
        return write_tables(tmp_path_factory.mktemp(query_name), CASES[query_name][0])

    assert_same_rows(
        runner.outcome(request.node, write_case_tables).rows, CASES[name][1]
    )
