"""Compare the audit on malformed pages against a character-by-character reference parser.

The page and all of its corrupted variants are synthetic.
"""

import html
import random
import re
from typing import NamedTuple

import pytest

from foliomill.operators import audit, layout
from tests.building import make_files_df, make_settings_text
from tests.comparing import assert_same_rows

PAGE = (
    '<?xml version="1.0"?><alto xmlns="urn:a"><!-- <ocrProcessingStep/> --><BL_newspaper/>'
    '<ocrProcessingStep ID="a>b"><x:processingStepSettings/><PROCESSINGSTEPSETTINGS >'
    + make_settings_text(
        word_count="<b>2</b>&#48;<!--1-->0", source="<![CDATA[a&amp;<b>]]>&lt;"
    )
    + "\r\n</processingStepSettings ></ocrProcessingStep>"
    '<ocrProcessingStep><processingStepSettings/></ocrProcessingStep><String CONTENT="loose"/>'
    '<TextLine><String WC="0.5" CONTENT="a &gt; b"/><!-- </TextLine> -->'
    """<String SUBS_CONTENT="no" CONTENT='"c">'></String></TextLine><TextLine/>"""
    '<TextLine V="1"><String CONTENT=""/><String CONTENT="d" WC="1"/></TextLine></alto>'
)
TAG_NAME = re.compile(r"<([/?!]?[^\W\d][^\s/>]*)")


class Token(NamedTuple):
    kind: str
    name: str
    raw: str


def find_tag_end(text, start):
    """Return the index of the ``>`` that closes the tag at ``start``, or None if it is unclosed."""
    quote = None
    for index in range(start + 1, len(text)):
        character = text[index]
        if quote:
            quote = None if character == quote else quote
        elif character in "\"'" and text[start:index].rstrip().endswith("="):
            quote = character
        elif character in "<>":
            return index if character == ">" else None
    return None


def tokenize(text):
    pos = 0
    while pos < len(text):
        if text.startswith("<!--", pos):
            pos = (text + "-->").index("-->", pos + 4) + 3
        elif text.startswith("<![CDATA[", pos):
            end = (text + "]]>").index("]]>", pos)
            yield Token("literal", "", text[pos + 9 : end])
            pos = end + 3
        elif (tag_match := TAG_NAME.match(text, pos)) and (
            end := find_tag_end(text, pos)
        ):
            kind = "empty" if text[end - 1] == "/" else "tag"
            yield Token(kind, tag_match[1].lower(), text[pos : end + 1])
            pos = end + 1
        else:
            end = (text + "<").index("<", pos + 1)
            yield Token("text", "", text[pos:end])
            pos = end


def find_elements(tokens, name):
    """Return the tokens inside each element called ``name``."""
    elements, in_element = [], False
    for token in tokens:
        if in_element and token.name == f"/{name}":
            in_element = False
        elif in_element:
            elements[-1].append(token)
        elif token.name == name:
            elements.append([])
            in_element = token.kind == "tag"
    return elements


def decode_entities(text):
    return re.sub(
        r"&(#[0-9]+|lt|gt|amp|quot|apos);", lambda match: html.unescape(match[0]), text
    )


def parse_header(text):
    """Return the page kind and its settings text (None if there are no settings)."""
    tokens = list(tokenize(text))
    steps = find_elements(tokens, "ocrprocessingstep")
    if not steps:
        return (
            "bl_newspaper" if find_elements(tokens, "bl_newspaper") else "other"
        ), None
    settings_blocks = find_elements(steps[0], "processingstepsettings")
    if not settings_blocks:
        return "alto_no_settings", None
    parts = [
        t.raw if t.kind == "literal" else decode_entities(t.raw)
        for t in settings_blocks[0]
        if not t.name
    ]
    return "alto", "".join(parts).replace("\r\n", "\n")


def extract_text(text):
    def extract_words(line):
        tags = [token.raw for token in line if token.name == "string"]
        matches = [re.search(r"""\sCONTENT=(["'])(.*?)\1""", tag) for tag in tags]
        return [decode_entities(match[2]) for match in matches if match and match[2]]

    lines = [
        " ".join(extract_words(line))
        for line in find_elements(tokenize(text), "textline")
    ]
    return "\n".join(filter(None, lines))


@pytest.fixture(scope="module")
def damaged():
    """Return variants of the page truncated at every offset, or with tags dropped or moved."""
    texts = [PAGE[:length] for length in range(1, len(PAGE) + 1)]
    rng = random.Random(14)
    for _ in range(1000):
        fragments = re.split("(?=<)", PAGE)
        for _ in range(3):
            fragment = fragments.pop(rng.randrange(len(fragments)))
            if rng.random() < 0.5:
                fragments.insert(rng.randrange(len(fragments)), fragment)
        texts.append("".join(fragments))
    return {f"{index}.xml": text for index, text in enumerate(texts)}


def test_headers_match_reference_parser(spark, damaged):
    headers_df = audit.parse_headers(make_files_df(spark, damaged)).select(
        "file_name", "kind", "settings"
    )
    assert_same_rows(
        headers_df, [(name, *parse_header(text)) for name, text in damaged.items()]
    )


def test_page_text_and_word_counts_match_reference_parser(spark, damaged):
    alto_pages = {
        name: text
        for name, text in damaged.items()
        if parse_header(text)[0] in audit.ALTO_KINDS
    }
    assert_same_rows(
        layout.page_text(make_files_df(spark, damaged)).select("file_name", "text"),
        [(name, extract_text(text)) for name, text in alto_pages.items()],
    )
    assert_same_rows(
        layout.word_confidence(make_files_df(spark, damaged)).select(
            "file_name", "layout_words"
        ),
        [
            (name, sum(t.name == "string" for t in tokenize(text)))
            for name, text in alto_pages.items()
        ],
    )
