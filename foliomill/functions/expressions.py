"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any of ``conditions`` is true. The result is never null."""
    return reduce(operator.or_, conditions).eqNullSafe(True)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true, in input order."""
    return F.array_remove(
        F.array(
            *[
                F.when(condition, name).otherwise("")
                for name, condition in conditions.items()
            ]
        ),
        "",
    )
