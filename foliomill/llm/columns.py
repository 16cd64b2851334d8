"""Column expressions shared by several operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str) -> Column:
    """Return ``column`` with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def valid_text(column: str) -> Column:
    """Replace nulls in ``column`` with the empty string, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def constant_array(values: Iterable[float]) -> Column:
    """Build a single array literal from ``values``, for lookups by index without a join."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def sigmoid(logit: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-logit))
