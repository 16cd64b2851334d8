"""Distributed running totals, ranks and row numbers that avoid moving a whole group to one task.

Each operator splits a group into ordered blocks, computes offsets from the block sizes, and then
processes each block independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.numbers import log_bucket
from foliomill.operators.joins import null_safe_join
from foliomill.sources.scratch import materialize

_BANDS_PER_DOUBLING = 256


def _with_block_offsets(blocks: DataFrame, by: Sequence[str], block: str) -> DataFrame:
    """Add ``_offset``, the summed ``_size`` of the group's preceding blocks, and its ``total``."""
    group_window = Window.partitionBy(*by)
    cumulative_size = F.sum("_size").over(
        group_window.orderBy(block).rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.withColumns(
        {
            "_offset": cumulative_size - F.col("_size"),
            "total": F.sum("_size").over(group_window),
        }
    )


def with_running_total(
    df: DataFrame, weight: str, by: Sequence[str], block: str, order: str
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` per group, and the group ``total``.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in ``order``.
    ``df`` is read twice.
    """
    blocks = _with_block_offsets(
        df.groupBy(*by, block).agg(F.sum(weight).alias("_size")), by, block
    )
    running_window = (
        Window.partitionBy(*by, block)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(df, blocks, [*by, block])
        .withColumn(
            "before",
            F.col("_offset") + F.sum(weight).over(running_window) - F.col(weight),
        )
        .drop("_size", "_offset")
    )


def with_ranks(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``before`` (rows with a lower value) and ``total`` (all rows) per group to ``counts``."""
    bucketed = counts.withColumn(
        "_band", log_bucket(F.col("value"), _BANDS_PER_DOUBLING)
    )
    return with_running_total(bucketed, "n", by, "_band", "value").drop("_band")


def with_row_index(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a consecutive, 0-based ``row_index`` over all rows sorted by ``order``.

    Ties are broken by input partition, which spreads heavily duplicated rows across range
    partitions and is deterministic across task retries.
    """
    partitioned = materialize(
        df.withColumn("_tie_break", F.spark_partition_id())
        .repartitionByRange(*order, "_tie_break")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    partition_sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first")
    )
    partition_offsets = F.broadcast(_with_block_offsets(partition_sizes, (), "_range"))
    index = F.col("_offset") + F.col("_id") - F.col("_first")
    return partitioned.join(partition_offsets, "_range").select(
        index.alias("row_index"), *df.columns
    )


def with_previous_value(
    df: DataFrame, key: str, order: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` per ``key`` in ``order``; null for a key's first row.

    ``order`` must be unique per key. A hot key spans several range partitions, each of which
    carries over the last value from the preceding one. ``df`` is read twice.
    """
    partitioned = materialize(
        df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    )
    last_values = partitioned.groupBy(key, "_range").agg(
        F.max_by(value, F.struct(*order)).alias("_last")
    )
    carried_value = F.lag("_last").over(Window.partitionBy(key).orderBy("_range"))
    partition_window = Window.partitionBy(key, "_range").orderBy(*order)
    is_first = F.row_number().over(partition_window) == 1
    previous = F.when(is_first, F.col("_last")).otherwise(
        F.lag(value).over(partition_window)
    )
    joined = partitioned.join(
        last_values.withColumn("_last", carried_value), [key, "_range"]
    )
    return joined.select(*df.columns, previous.alias("previous"))
