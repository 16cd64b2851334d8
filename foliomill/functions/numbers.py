"""Strict number parsing and safe arithmetic. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null if ``data_type`` would overflow."""
    return _cast_if_matches(text, _INTEGER, data_type)


def parse_count(text: Column) -> Column:
    """Parse an integer, allowing a zero fractional part such as ``4583.0`` in pandas exports."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(rf"\A{_INTEGER}(?:\.0*)?\z"), integer_part)


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number. Values that overflow ``data_type`` become infinite."""
    return _cast_if_matches(text, _DECIMAL, data_type)


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four ASCII digits."""
    return _cast_if_matches(text, "[0-9]{4}", "int")


def parse_key(text: Column) -> Column:
    """Parse a catalogue volume or page key of one to nine ASCII digits."""
    return _cast_if_matches(text, "[0-9]{1,9}", "int")


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return F.when(is_finite(number), number)


def log_bucket(number: Column, buckets_per_doubling: int) -> Column:
    """Map ``number`` to a monotonically non-decreasing bucket index on a log2 scale."""
    min_exponent = -1075
    bucket = F.floor((F.log2(F.abs(number)) - min_exponent) * buckets_per_doubling)
    return F.when(number > 0, bucket).when(number < 0, -bucket).otherwise(0)


def floor_to_decade(year: Column) -> Column:
    """Round ``year`` down to the start of its decade."""
    return (F.floor(year / 10) * 10).cast("int")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator * 100``, or 0 if ``denominator`` is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values to aggregate."""
    return F.coalesce(F.sum(column), F.lit(0))
