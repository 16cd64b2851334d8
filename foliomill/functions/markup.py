"""Lenient extraction from XML that may be truncated or malformed.

Spark's XML functions build a full parse tree and reject the whole file on a single error. These
regex patterns stop as soon as they have a result and never fail:

- names match case-insensitively, regardless of attributes or a default namespace;
- prefixed tags, tags inside comments or CDATA, and tags truncated before their ``>`` are ignored;
- a self-closing element is present and empty, and an unclosed one extends to the end of the text.

Every repeated group is possessive, so a long file cannot overflow the regex engine's stack.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomill.functions.expressions import let

_COMMENT = r"<!--.*?(?:-->|\z)"
_CDATA = r"<!\[CDATA\[.*?(?:\]\]>|\z)"
_WHITESPACE = r"[ \t\r\n]*"
# Patterns for a quoted or unquoted attribute value, and for the rest of a tag after its name.
_ATTRIBUTE_VALUE = r"""(?:"[^"]*"|'[^']*'|(?!["' \t\r\n])[^ \t\r\n<>/]*)"""
_TAG_END = rf"(?>[^<>=]*)(?:={_WHITESPACE}{_ATTRIBUTE_VALUE}[^<>=]*)*+>"
_ANY_TAG = rf"<[/?!]?[\p{{L}}_]{_TAG_END}"

# XML's predefined entities. The ampersand comes last so that nothing is decoded twice.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def _tag_start_pattern(name: str) -> str:
    return rf"<{re.escape(name)}(?=[\s/>])"


def _before_tag_pattern(tag: str) -> str:
    """Build a pattern for all text before ``tag``, ignoring tags in comments and CDATA."""
    return rf"(?>[^<]*)(?:(?:{_COMMENT}|{_CDATA}|(?!{tag})<)[^<]*)*+"


def _element_body_pattern(name: str) -> str:
    """Build a pattern for the content between start and end tags; empty after ``/>``."""
    end_tag = rf"</{re.escape(name)}{_WHITESPACE}>"
    return f"(?:(?<=/>)|{_before_tag_pattern(end_tag)})"


def has_element(markup: Column, name: str) -> Column:
    """Return whether ``markup`` contains a ``name`` element."""
    return markup.rlike(
        rf"(?is)\A{_before_tag_pattern(_tag_start_pattern(name) + _TAG_END)}<"
    )


def first_element(markup: Column, name: str) -> Column:
    """Extract the inner XML of the first ``name`` element, or null if there is none."""
    tag = _tag_start_pattern(name) + _TAG_END
    # The capture includes the tag's ``>`` to distinguish an empty element from a missing one.
    pattern = rf"(?is)\A{_before_tag_pattern(tag)}{tag.removesuffix('>')}(>{_element_body_pattern(name)})"
    return F.substr(F.nullif(F.regexp_extract(markup, pattern, 1), F.lit("")), F.lit(2))


def non_empty_elements(markup: Column, name: str) -> Column:
    """Extract the inner XML of each non-empty ``name`` element, in document order."""
    tag = _tag_start_pattern(name) + _TAG_END
    pattern = rf"(?is)\G{_before_tag_pattern(tag)}{tag}({_element_body_pattern(name)})"
    return F.array_remove(F.regexp_extract_all(markup, F.lit(pattern), 1), "")


def attribute_values(markup: Column, name: str, attribute: str) -> Column:
    """Extract the raw ``attribute`` value of each ``name`` element, or ``''`` where missing."""
    target_attr = rf"""{re.escape(attribute)}{_WHITESPACE}={_WHITESPACE}["']((?>(?<=")[^"]*|[^']*))["']"""
    other_attr = rf"[^ \t\r\n<>=]+(?:{_WHITESPACE}={_WHITESPACE}{_ATTRIBUTE_VALUE}|)"
    pattern = rf"(?i){_tag_start_pattern(name)}(?:{_WHITESPACE}(?:{target_attr}|{other_attr}))*+{_WHITESPACE}>"
    cleaned_markup = F.when(
        markup.contains("<!"), F.regexp_replace(markup, f"(?is){_COMMENT}|{_CDATA}", "")
    ).otherwise(markup)
    return F.regexp_extract_all(cleaned_markup, F.lit(pattern), 1)


def text_of(markup: Column) -> Column:
    """Extract text content: strip tags and comments, decode entities and normalize CRLF to LF."""
    return F.replace(
        decode_entities(let(markup, _strip_tags)), F.lit("\r\n"), F.lit("\n")
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric character references and predefined entities, without double-decoding."""

    def decode(raw: Column) -> Column:
        fragments = F.transform(F.split(raw, "(?=&#)|(?<=;)"), _decode_fragment)
        return F.when(raw.contains("&#"), F.array_join(fragments, "")).otherwise(
            _decode_named_entities(raw)
        )

    return let(text, decode)


def _decode_named_entities(text: Column) -> Column:
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _strip_tags(markup: Column) -> Column:
    """Strip tags and comments. CDATA is unwrapped and escaped so that decoding restores it."""

    def unwrap_cdata(piece: Column) -> Column:
        literal = F.regexp_extract(piece, r"(?is)\A<!\[CDATA\[(.*?)(?:\]\]>)?\z", 1)
        escaped = F.replace(literal, F.lit("&"), F.lit("&amp;"))
        return F.when(piece.startswith("<!["), escaped).otherwise(piece)

    fragments = F.regexp_extract_all(
        markup, F.lit(f"(?is){_COMMENT}|{_ANY_TAG}|({_CDATA}|[^<]++|<)"), 1
    )
    joined = F.array_join(F.transform(fragments, unwrap_cdata), "")
    return F.when(markup.contains("<"), joined).otherwise(markup)


def _decode_fragment(piece: Column) -> Column:
    """Decode a fragment that either is a single numeric character reference or contains none."""

    def decode_code_point(code_point: Column) -> Column:
        # Spark's ``chr`` is limited to 255, so decode as UTF-32 with a byte-order mark instead.
        utf32 = F.unhex(F.format_string("0000FEFF%08X", code_point))
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        return F.when(is_valid, F.decode(utf32, "UTF-32")).otherwise(
            _decode_named_entities(piece)
        )

    decimal = F.regexp_extract(piece, r"\A&#0*([0-9]{1,7});\z", 1)
    hexadecimal = F.regexp_extract(piece, r"(?i)\A&#x0*([0-9a-f]{1,6});\z", 1)
    code_point = F.coalesce(F.conv(decimal, 10, 10), F.conv(hexadecimal, 16, 10))
    return let(code_point.cast("int"), decode_code_point)
