"""Estimate DataFrame sizes before operations that need small inputs, such as broadcast joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from foliomill.functions.numbers import total
from foliomill.session import get_broadcast_limit

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast limit."""
    return df.agg(estimate_total_bytes(df)).first()[0] <= get_broadcast_limit(
        df.sparkSession
    )


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += F.coalesce(_estimate_field_bytes(field), F.lit(0))
    return total(row_bytes)


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    value = F.col(field.name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(value).cast("bigint") * _FIELD_BYTES
    return F.octet_length(value.cast("string"))
