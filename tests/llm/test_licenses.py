"""Test license detection on reformatted and modified texts. The copyright holders are fictional."""

import re
import textwrap

from foliomill.llm import queries
from foliomill.llm.license_texts import TEXTS, load_full_texts
from foliomill.llm.licenses import (
    canonical,
    get_builtin_licenses,
    find_license_matches,
    read_known_licenses,
    scan_licenses,
)
from foliomill.operators.frames import create_literal_df
from tests.building import evaluate_column_function, get_physical_plan
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    write_corpus,
)

MIT, BSD = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
LICENSE_NOTICE = "Released under the MIT License."


def wrap_as_comment(text):
    return "\n".join(f" * {line}" for line in textwrap.wrap(text, 37))


def test_canonical_normalizes_license_text(spark):
    cases = {
        "A Licence,  “sub-licensed” & HTTPS://x.example": "alicensesublicensedandhttpxexample",
        "# Copyright (c) 2020 Ann Example\r\n# All rights reserved.\r\nKept": "kept",
        "© Example Ltd\n(c) 1999 Example\nCopyright <year> <name>\nKept": "kept",
        "the above\ncopyright notice\n(c) You must": "theabovecopyrightnoticeyoumust",
        "1. One\n  (ii) Two\n* Three\n2.0 stays": "onetwothree20stays",
    }
    assert evaluate_column_function(spark, canonical, list(cases)) == list(
        cases.values()
    )


def test_matches_complete_passages_but_not_modified_ones(spark, either_size):
    header = "The MIT License (MIT)\n\nCopyright © 2031 Ann Example\n"
    cases = [
        (header + MIT.upper().replace('"', "”").replace("\n", "\r\n"), ["MIT"], True),
        (MIT.replace("sublicense", "sub-licence"), ["MIT"], True),
        (re.sub(r"\d\.", "*", BSD).replace("HOLDER", "OWNER"), ["BSD-3-Clause"], True),
        (f"/*\n{wrap_as_comment(MIT)}\n */\n\nint main() {{}}", ["MIT"], False),
        (
            f"A\n{LICENSE_NOTICE}\nLicensed under CC BY-NC 4.0.\n{LICENSE_NOTICE}",
            ["CC-BY-NC-4.0", "MIT"],
            False,
        ),
        (
            "A line.\n" * 100_000 + "// SPDX-License-Identifier: Apache-2.0",
            ["Apache-2.0"],
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        (MIT + "Not for military use.", [], False),
        ("It was never released under the MIT License.", [], False),
        *((text, [], False) for text in EDGE_CASE_TEXTS),
        *((text, [name], True) for name, text in TEXTS.items()),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(case[0] for case in cases))
    )
    result_df = scan_licenses(docs_df, get_builtin_licenses(spark))
    assert_same_rows(
        result_df, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    )


def test_matches_custom_licenses_across_scopes_with_null_and_duplicate_ids(spark):
    licenses_df = create_literal_df(
        spark,
        [
            ("A", "Do as you like"),
            ("B", "do as\nyou like!"),
            ("C", None),
            ("D", "?"),
            (None, "x"),
        ],
        "license string, text string",
    )
    rows = [(1, "Do as you like."), (1, "x")]
    rows += [(None, "x\nDo as you like"), (2, "x\n\nDo as\nyou like")]
    matches_df = find_license_matches(make_documents_df(spark, rows), licenses_df)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(matches_df)
    )
    scopes = [(1, "text"), (None, "line"), (2, "paragraph")]
    assert_same_rows(matches_df, [(*scope, name) for scope in scopes for name in "AB"])
    result_df = scan_licenses(make_documents_df(spark, rows), licenses_df)
    assert_same_rows(
        result_df, [(doc_id, ["A", "B"], doc_id == 1) for doc_id, _ in rows]
    )


def test_handles_empty_inputs(spark):
    licenses_df = get_builtin_licenses(spark)
    assert_same_rows(
        scan_licenses(make_documents_df(spark, []), licenses_df.limit(3)), []
    )
    assert_same_rows(
        scan_licenses(make_documents_df(spark, [(1, MIT)]), licenses_df.limit(0)),
        [(1, [], False)],
    )


def test_matches_full_licenses_loaded_from_directory(spark, tmp_path):
    # This license is fictional.
    clauses = [
        f"The licensee may copy part {number} of this work." for number in range(1, 60)
    ]
    numbered_text = "\n\n".join(
        f"{number}. {clause}" for number, clause in enumerate(clauses, start=1)
    )
    (tmp_path / "Made up-1.0+.txt").write_text(
        f"Copyright <year> <owner>\n\n{numbered_text}\n"
    )
    (tmp_path / "empty.txt").write_text("")
    reflowed_text = "Copyright (c) 2020 Nobody\n" + " ".join(clauses).upper()
    docs_df = make_documents_df(
        spark,
        enumerate([reflowed_text, reflowed_text.replace("MAY", "MAY NOT", 1), ""]),
    )
    licenses_df = get_builtin_licenses(spark).union(
        read_known_licenses(spark, str(tmp_path))
    )
    expected = [(0, ["Made up-1.0+"], True), (1, [], False), (2, [], False)]
    assert_same_rows(scan_licenses(docs_df, licenses_df), expected)


def test_ignores_notices_quoted_in_full_license_text(spark):
    # This license is fictional.
    license_text = f"Copy freely, but never add this line:\n{LICENSE_NOTICE}"
    custom_licenses_df = create_literal_df(
        spark, [("Quoting", license_text)], "license string, text string"
    )
    docs_df = make_documents_df(
        spark, [(1, license_text), (2, f"Other words.\n{LICENSE_NOTICE}")]
    )
    duplicate_id_df = make_documents_df(
        spark, [(3, license_text), (3, f"Other words.\n{LICENSE_NOTICE}")]
    )
    result_df = scan_licenses(
        docs_df.union(duplicate_id_df),
        get_builtin_licenses(spark).union(custom_licenses_df),
    )
    expected = [
        (1, ["Quoting"], True),
        (2, ["MIT"], False),
        *[(3, ["MIT", "Quoting"], True)] * 2,
    ]
    assert_same_rows(result_df, expected)


def test_matches_full_text_of_long_builtin_licenses(spark, tmp_path):
    texts = load_full_texts()
    apache = texts["Apache-2.0"]
    cases = [
        *((text, name) for name, text in texts.items()),
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Ann Example"),
            "Apache-2.0",
        ),
        (apache[: apache.index("APPENDIX")].upper(), "Apache-2.0"),
        (apache.replace("royalty-free", "royalty-bearing"), None),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    result_df = queries.document_licenses(
        spark, write_corpus(spark, tmp_path, {"documents": rows})
    )
    expected = [(doc_id, name) for doc_id, (_, name) in enumerate(cases) if name]
    assert_same_rows(
        result_df.where("is_license_text").select("doc_id", "license"), expected
    )
