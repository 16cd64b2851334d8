"""Tests for lenient XML extraction. All malformed markup is synthetic."""

from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.functions import markup
from tests.building import evaluate_column_function


def assert_function_results(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_first_element(spark):
    cases = {
        "<a>one</a><a>two</a>": "one",
        '<A xmlns="urn:x" >one</A >': "one",
        "<a/><a>two</a>": "",
        "<a x='1' />rest": "",
        '<a x="/>">one</a>': "one",
        "<a x=don't>one</a>": "one",
        "<a>runs <b>to the end": "runs <b>to the end",
        "<a>cut</": "cut</",
        "<ab>no</ab><a>one</a>": "one",
        "<a>x<!-- </a> -->y</a>": "x<!-- </a> -->y",
        "<![CDATA[<!--]]><a>one</a>": "one",
        "<![CDATA[<a>no</a>]]>": None,
        "<!-- <a>no</a> -->": None,
        "<!-- never closed <a>no</a>": None,
        "<x:a>no</x:a>": None,
        "<a x='1'": None,
        '<a x="1>': None,
        "": None,
    }
    assert_function_results(spark, lambda text: markup.first_element(text, "a"), cases)
    has_element_cases = {text: body is not None for text, body in cases.items()}
    assert_function_results(
        spark, lambda text: markup.has_element(text, "a"), has_element_cases
    )


def test_non_empty_elements(spark):
    cases = {
        "<a>1</a><a/><a></a>x<!--<a>no</a>--><A y='>'>2</A><a>3": ["1", "2", "3"],
        "<b>none</b><a": [],
    }
    assert_function_results(
        spark, lambda text: markup.non_empty_elements(text, "a"), cases
    )


def test_attribute_values(spark):
    cases = {
        """<s v="1"/><s w="0" v = '2'></s><s/><S V="3" />""": ["1", "2", "", "3"],
        '<s sub_v="no" v="yes"/><s sub_v="no"/>': ["yes", ""],
        """<s w=' v="no"' v="it's > '"/><s v='"'/>""": ["it's > '", '"'],
        '<s flag w=bare v="1"><st v="no"/><x:s v="no"/>': ["1"],
        '<!-- <s v="no"/> --><s v="1"/><s v="cut"': ["1"],
        '<s v="cut>': [],
        "<s v='<s v='/>": ["<s v="],
    }
    assert_function_results(
        spark, lambda text: markup.attribute_values(text, "s", "v"), cases
    )


def test_text_is_decoded_once(spark):
    cases = {
        "a<b x='>'>c</b><!-- no -->d": "acd",
        "&lt;b&gt;&quot;&apos;&amp;": "<b>\"'&",
        "&amp;lt; &amp;#65; &#38;amp; &#38;#65;": "&lt; &#65; &amp; &#65;",
        "&&#108;t; &lt&#59;": "&lt; &lt;",
        "&#10;&#0065;&#xe9;&#X1D504;&#65279;": "\nAé𝔄\ufeff",
        "&#0;&#xD800;&#1114112;&#99999999999;&nbsp;&#;& ": (
            "&#0;&#xD800;&#1114112;&#99999999999;&nbsp;&#;& "
        ),
        "<![CDATA[<b>&amp;<!--x-->]]>&amp;": "<b>&amp;<!--x-->&",
        "<![CDATA[cut": "cut",
        "1 < 2\r\n3\r4 ": "1 < 2\n3\r4 ",
        "": "",
    }
    assert_function_results(spark, markup.text_of, cases)


@pytest.mark.parametrize(
    "filler", ["<b x='1'>w</b>", "<!-- c -->", "<a ", '<a x="', "="]
)
def test_large_pathological_inputs_are_fully_parsed(spark, filler):
    text = filler * 200_000 + "<a v='1'>last</a>"
    assert evaluate_column_function(
        spark, lambda t: markup.first_element(t, "a"), [text]
    ) == ["last"]
    assert evaluate_column_function(
        spark, lambda t: markup.non_empty_elements(t, "a"), [text]
    ) == [["last"]]
    assert evaluate_column_function(
        spark, lambda t: markup.attribute_values(t, "a", "v"), [text]
    ) == [["1"]]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("<>&;#\"'=/!-[] xltamp1é𝔄\n"), min_size=20, max_size=40))
def test_round_trips_elementtree_output(spark, texts):
    documents = []
    for text in texts:
        element = ElementTree.Element("a", other=text, v=text)
        element.text = text
        documents.append(ElementTree.tostring(element).decode())

    def extract_attribute(document):
        return markup.decode_entities(markup.attribute_values(document, "a", "v")[0])

    def extract_content(document):
        return markup.text_of(markup.first_element(document, "a"))

    assert evaluate_column_function(spark, extract_attribute, documents) == texts
    assert evaluate_column_function(spark, extract_content, documents) == texts
