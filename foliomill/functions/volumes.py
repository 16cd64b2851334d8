"""Expressions for volume file names, volume content and nested catalogue fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomill.functions.expressions import let
from foliomill.functions.numbers import parse_integer
from foliomill.functions.text import collapse_spaces

# The JSON grammar of ``[[integer, string], ...]``. Spark schemas cannot express mixed-type
# arrays, and ``from_json`` would coerce any value to a string, so validate the structure first.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'
_PAIR = rf"\[{_WHITESPACE}-?[0-9]++{_WHITESPACE},{_WHITESPACE}{_STRING}{_WHITESPACE}\]{_WHITESPACE}"
_PAGE_LIST = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_PAIR}(?:,{_WHITESPACE}{_PAIR})*+)?\]{_WHITESPACE}\z"


def decode_pages(content: Column) -> Column:
    """Parse a JSON list of ``[page, text]`` pairs into an array of structs, or null if invalid."""
    validated_json = F.when(content.rlike(_PAGE_LIST), content)
    pairs = F.from_json(
        validated_json, "array<array<string>>", {"allowSingleQuotes": "false"}
    )
    pages = F.transform(
        pairs,
        lambda pair: F.struct(
            pair[0].try_cast("int").alias("page"), pair[1].alias("text")
        ),
    )
    return let(
        pages, lambda arr: F.when(F.forall(arr, lambda p: p["page"].isNotNull()), arr)
    )


def volume_number(name: Column) -> Column:
    """Extract the number from a base name like ``<identifier>_<number>_text.json``, default 0."""
    number_text = F.regexp_extract(name, r"\A[^_]*_([^_]*)_[^_]*\z", 1)
    return F.coalesce(parse_integer(number_text, "int"), F.lit(0))


def full_text(pages: Column) -> Column:
    """Concatenate the text of ``pages`` in file order and normalize whitespace."""
    return collapse_spaces(F.array_join(pages["text"], " "))


def size_or_zero(collection: Column) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0)).cast("bigint")


def flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return F.flatten(F.array_compact(arrays))


def listed_values(arrays_by_key: Column) -> Column:
    """Flatten the values of a map of arrays, such as the names in ``authors``."""
    return flatten_non_null(F.map_values(arrays_by_key))


def image_ids(imgs: Column) -> Column:
    """Return all image ids of a record across its volumes and pages."""
    return flatten_non_null(F.transform(F.map_values(imgs), listed_values))
