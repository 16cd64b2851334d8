"""A small test archive of mostly edge cases. All data, including the corruption, is synthetic."""

import json
import math
import random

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
)

_SOFTWARE_XML = (
    "<softwareName> Quill &amp; Co </softwareName><softwareVersion>2</softwareVersion>"
)
_REQUESTED_IDS = [
    "000100001",
    "000100001",
    " 000100001",
    "100001",
    None,
    "000200004",
    "",
    "000100002",
]
_TEXT_LINES_XML = (
    "<TextLine><String CONTENT=\"Fish\" WC=\"0.9\"/><SP/><String WC='0.25' CONTENT='&amp;amp;'/>"
    '<String SUBS_CONTENT="whole" CONTENT="caf&#233;" WC="1.5"></String></TextLine><TextLine/>'
    '<textline><String CONTENT="" WC="x"/></textline><!-- <TextLine><String CONTENT="no"/> -->'
    '<TextLine ID="3"><STRING CONTENT="it\'s &#x1D504;" WC=".5"/></TextLine>'
)


def build_tables() -> dict[str, list[dict]]:
    """Return the rows of each table, keyed by table name."""
    return {
        "xml_files": _build_xml_files(),
        "xml_deliveries": _build_deliveries(),
        "page_metrics": _build_page_metrics(),
        "metrics_csv": _build_exports(),
        "book_catalogue": _catalogue(),
        "catalogue_updates": _build_updates(),
        "volume_files": _build_volume_files(),
        "lookup_requests": [
            {
                "request_id": request_id,
                "identifier": identifier,
                "requested_at": utc_timestamp(request_id),
            }
            for request_id, identifier in enumerate(_REQUESTED_IDS)
        ],
        "lexicon": [
            {"word": word, "word_list": word_list}
            for word in "Engine the steam cat cot coat café a 𝔞b".split()
            for word_list in ("general", "names")
        ],
    }


def _build_xml_files() -> list[dict]:
    contents = {
        "A/1850/0101/p1.xml": make_page(_TEXT_LINES_XML),
        "A/1850/0101/p1 (2).xml": make_page(_TEXT_LINES_XML),
        "A/1850/0101/p2.xml": make_page(_TEXT_LINES_XML, predicted_word_accuracy=97)[
            :-70
        ],
        "A/1850/0101/i_mets.xml": make_manifest("p1.xml", "p1.xml", "p2.xml", "p1.jp2"),
        "A/1850/0101/._p1.xml": make_page(),
        "A/1850/0101/p3.xml": "",
        "A/1850/0101/p4.XML": make_page(),
        "A/1850/0101/p5.xml.bak": make_page(),
        "A/1850/0101/redo/p1.xml": make_page(),
        "A/1850/0102/a_mets.xml": make_manifest("p1.xml", "lost.xml"),
        "A/1850/0102/b_mets.xml": make_manifest("p2.xml", "cut.xml")[:-10],
        "A/1850/0102/mets.xml": make_page(
            source=None, word_count=0, suspicious_word_count=0
        ),
        "A/1850/0102/p1.xml": "\ufeff"
        + make_page(source="bare.tif").replace("\n", "\r\n\r\n  "),
        "A/1851/0101/only_mets.xml": make_page(),
        "A/1851/stray.xml": make_page(),
        "A/undated/x/p1.xml": make_alto_xml(
            make_ocr_step(None, _SOFTWARE_XML) + make_ocr_step(make_settings_text()),
            _TEXT_LINES_XML,
        ),
        "A/undated/x/p2.xml": make_alto_xml("<ocrProcessingStep/>"),
        "A/undated/x/p3.xml": make_alto_xml(
            make_ocr_step(make_settings_text(width=-4), _SOFTWARE_XML)
        ),
        "_B/1799/a:b [1]/100% #é.xml": make_page(
            predicted_word_accuracy=12.25, source="scans/2.tif"
        ),
        "C/1900/0101/swapped.xml": make_page().replace(
            "xdpi: 300\nydpi: 400", "YDPI: 400\nxdpi: 300"
        ),
        "C/1900/0101/words.xml": make_page(word_count="many"),
        "C/1900/0101/huge.xml": make_page(character_count=2**63),
        "C/1900/0101/nan.xml": make_page(predicted_word_accuracy="NaN"),
        "C/1900/0101/colon.xml": make_page().replace("xdpi: ", "xdpi:"),
        "C/1900/0101/short.xml": make_page()[:150],
        "C/1900/0101/blank.xml": make_alto_xml(make_ocr_step("")),
        "C/1900/0101/old.xml": "<bl_newspaper><pageText/></bl_newspaper>",
        "C/1900/0101/hidden.xml": make_alto_xml(
            f"<!--{make_ocr_step(make_settings_text())}-->"
        ),
        "C/1900/0101/notes.txt": "two pages",
        "top.xml": make_page(),
    }
    return [
        {
            "file_name": file_name,
            "content": content,
            "title_code": file_name.split("/")[0],
            "modified_at": utc_timestamp(0),
        }
        for file_name, content in contents.items()
    ]


def _build_deliveries() -> list[dict]:
    deliveries = [
        ("A/1850/0101/p1.xml", make_page(predicted_word_accuracy=50), 30),
        ("A/1850/0101/p1.xml", make_page(predicted_word_accuracy=60), 6),
        ("A/1850/0101/p2.xml", None, 48),
        ("A/1850/0101/p2.xml", make_page(), 23.99),
        ("A/1850/0101/i_mets.xml", make_manifest("p1.xml", "p2.xml", "p9.xml"), 12),
        ("A/1850/0101/i_mets.xml", make_manifest("p1.xml", "p2.xml"), 7),
        ("A/1850/0102/p1.xml", make_page(word_count="many"), 24),
        ("A/1850/0102/mets.xml", "", 24),
        ("A/1850/0102/i_mets.xml", make_manifest(), 25),
        ("D/1860/0101/p1.xml", make_page(word_count=0), 50),
        ("D/1860/0101/p1.xml", make_page(word_count=7), 50),
        ("D/1860/0101/p1.xml", make_page(word_count=7), -900),
        ("D/1860/0101/i_mets.xml", make_manifest("p1.xml", "p2.xml"), 51),
        ("D/1860/0101/p2.xml", None, 52),
        ("D/1860/0102/p1.xml", "<BL_newspaper/>", 1),
        ("D/1860/0102/i_mets.xml", make_manifest("p1.xml"), 70),
        ("D/1860/deep/er/p1.xml", make_page(), 3),
    ]
    rows = [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "content": content,
            "title_code": file_name[0],
            "delivered_at": utc_timestamp(hours),
        }
        for delivery_id, (file_name, content, hours) in enumerate(deliveries)
    ]
    return rows + rows[::3]


def _build_page_metrics() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for title, years in {
        "HOT": range(1847, 1853),
        "B": (1850, 1854),
        "C": (1799,),
    }.items():
        for year in years:
            for day in range(1, 6):
                mean_accuracy = rng.choice([55, 60, 65, 90])
                for page_number in range(3):
                    word_count = rng.randrange(1, 4000)
                    rows.append(
                        make_audit_row(
                            f"{title}/{year}/010{day}/p{page_number}.xml",
                            round(rng.gauss(mean_accuracy, 3), 1),
                            run=rng.randrange(3),
                            character_count=5 * word_count + rng.randrange(99),
                            word_count=word_count,
                            suspicious_word_count=rng.randrange(word_count),
                            width=rng.randrange(3000, 5000),
                            xdpi=rng.choice([200, 300]),
                        )
                    )
    accuracy_history = [80, math.nan, math.nan, None, None, 70, 75.5]
    return [
        *rows,
        *[rows[0]] * 40,
        *(
            make_audit_row("B/1850/0301/again.xml", accuracy, run)
            for run, accuracy in enumerate(accuracy_history)
        ),
        make_audit_row("B/1850/0301/lost.xml", 50, run=0, title_code="moved"),
        make_audit_row("B/1850/0301/lost.xml", None, run=1, word_count=None, xdpi=None),
        make_audit_row("B/1850/0301/low.xml", -3, width=0, character_count=-1),
        make_audit_row(
            "B/1850/0301/high.xml", 108, word_count=10, suspicious_word_count=15
        ),
        make_audit_row("B/1850/0301/full.xml", 100, suspicious_word_count=None, xdpi=0),
        make_audit_row("B/1850/0301/endless.xml", math.inf),
        make_audit_row(
            "B/1850/0301/blank.xml", 0, word_count=0, suspicious_word_count=3
        ),
        make_audit_row('B/undated/x/ a, "b"\\é\n𝔄 .xml ', 70),
        make_audit_row("B/18500/x/p.xml", 40),
        make_audit_row("B/1850", 40),
        make_audit_row("1850", math.nan),
    ]


def _build_exports() -> list[dict]:
    header = ",".join(["", *METRICS_SCHEMA.names])
    lines = [
        "0,a.xml,1200,91.5,40,200.0,25.00,4000,6000,300,400",
        '1,"b, ""late"" é.xml",1,nan,unknown,2.5,,-1,+7,1e3,9223372036854775808',
        "",
        "2, spaced.xml ,5,1e2,1,10,15",
        "3,,5,1e99,1,0,0,1,1,1,1,surplus",
        "4",
    ]
    contents = [
        "\n".join([header, *lines]),
        "\r\n".join([header, *lines, ""]),
        header + "\n",
    ]
    return [
        {"export_name": f"e{n}.csv", "content": content}
        for n, content in enumerate(contents)
    ]


def _catalogue() -> list[dict]:
    base_record = {
        "identifier": "000100001",
        "title": ["The Steam Engine.", "Engines"],
        "authors": {
            "creator": ["Marsh, Thomas.", "Marsh, Thomas.", "", None],
            "editor": None,
        },
        "corporate": {},
        "publisher": "",
        "place": "enk",
        "date": "1862",
        "datefield": "[1898-03?]",
        "shelfmarks": ["S1", "", None],
        "pdf": {"1": "h1", "01": "h2", "3": None, "x": "h3"},
        "imgs": {
            "01": {"000002": ["i1", None, "i1"], "9": ["i2"], "x": ["i3"]},
            "2": None,
        },
    }
    return [
        base_record,
        base_record,
        base_record
        | {"date": "1855", "place": "", "title": [None], "datefield": "1850-60, 1870-"},
        {
            "identifier": "00010000",
            "title": [],
            "date": "18--",
            "shelfmarks": ["S1", "S2"],
        },
        {
            "identifier": "000100002",
            "title": ["the steam-engine"],
            "authors": {"creator": ["MARSH Thomas"]},
            "corporate": {"editor": ["Cafe\u0301 Society"]},
            "date": "1901",
            "datefield": "12345 1900-012",
            "imgs": {"0": {"1": ["i4"], "2": None}},
        },
        {
            "identifier": "000200003",
            "shelfmarks": ["S2"],
            "date": "1869",
            "datefield": "1869]",
        },
        {
            "identifier": "000200004",
            "title": ["?"],
            "authors": {"creator": ["-"]},
            "shelfmarks": [""],
        },
        {
            "identifier": "000300005",
            "title": ["!"],
            "authors": {"creator": ["-"]},
            "place": "fr",
        },
        {"identifier": "07"},
    ]


def _build_updates() -> list[dict]:
    changes = [
        ("000100001", 5, {"title": ["Newer"], "date": "1870"}),
        ("000100001", 2, None),
        ("000100002", 3, {"title": ["Tied"]}),
        ("000100002", 3, None),
        ("000900009", 1, {"publisher": "Quill"}),
        ("999999999", 1, None),
    ]
    rows = [
        {
            "update_id": update_id,
            "updated_at": utc_timestamp(hours),
            "is_deleted": not fields,
            "identifier": identifier,
        }
        | (fields or {})
        for update_id, (identifier, hours, fields) in enumerate(changes)
    ]
    return rows + rows[:2]


def _build_volume_files() -> list[dict]:
    contents = {
        "0001/000100001_01_text.json": make_volume_json(
            "", "The ENGINE, the engines; engine", " \u00a0\x1c"
        ),
        "0001/000100001_1_text.json.bak": make_volume_json(
            "a b c d e f engine g h i j k l", "other"
        ),
        "0001/000100001_02_text.json": json.dumps(
            [[3, ""], [3, "\t"], [1, "x"], [7, ""], [-2, ""]]
        ),
        "0001/000100001_ii_text.json": "[]",
        "0001/000100002_text.json": make_volume_json(
            "", "cat ct cxt caat act cot cot cafe cafe\u0301 𝔞 st3am"
        ),
        "0001/000100002_9999999999_text.json": make_volume_json("12", "--"),
        "0001/000100002_3_text.json": make_volume_json("cut off")[:-4],
        "0001/000100002_4_text.json": '[["1", "page as text"]]',
        "0001/000100002_5_text.json": "",
        "0001/000200003_text.json": make_volume_json("wrong folder"),
        "0002/000200003_-1_a.json": '[\n [1, "a \\"b\\"\\u2003\\\\ steam"]\n]\n',
        "0002/sub/000200004_text.json": make_volume_json("too deep"),
        "0009/000900009_text.json": "not JSON",
        "07/07_text.json": make_volume_json("short identifier"),
    }
    return [
        {
            "file_name": file_name,
            "content": content,
            "modified_at": utc_timestamp(-hours),
        }
        for hours, (file_name, content) in enumerate(contents.items())
    ]
