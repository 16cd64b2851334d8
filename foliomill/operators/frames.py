"""General-purpose DataFrame utilities."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliomill.session import get_parallelism

_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")
_PARTITIONS_PER_TASK = 4
# Above this many rows per key and task, map-side aggregation saves more than range partitioning.
_MAX_DUPLICATION_RATIO = 1.5


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the expensive ``columns`` so they are evaluated only once.

    Catalyst pushes a downstream filter below a projection by inlining the projection's expressions,
    which would parse each file again. A filter cannot be pushed below the generator that produces
    its column.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it matches no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df`` that Spark's hash functions accept."""
    return [
        df[f"`{name}`"]
        for name, dtype in df.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` for each key, preserving nulls in that row.

    Unlike a window function, this aggregates before the shuffle and allows column pruning.
    """
    return _select_row_per_key(df, keys, order_by, F.max_by)


def earliest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def reduce_by_key_range(
    df: DataFrame, key: str, reduce_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_func``, which must group by ``key``, using range partitioning on the key.

    Adjacent paths are similar, so they compress far better when partitioned by range than by hash.
    However, Spark does no map-side aggregation before such a shuffle. Keys are therefore hashed
    into a fixed number of buckets, and buckets with many duplicates, such as those with a hot key,
    use regular hash partitioning. ``df`` is scanned several times, so it should be materialized.
    """
    key_bucket = F.pmod(
        F.xxhash64(key), F.lit(_PARTITIONS_PER_TASK * get_parallelism(df.sparkSession))
    )
    n_key_task_pairs = F.approx_count_distinct(F.xxhash64(key, "_task"), rsd=0.1)
    hot_buckets = (
        df.select(key, F.spark_partition_id().alias("_task"))
        .groupBy(key_bucket.alias("slice"))
        .agg(
            (F.count("*") > _MAX_DUPLICATION_RATIO * n_key_task_pairs).alias("repeats")
        )
        .where("repeats")
    )
    in_hot_bucket = key_bucket.isin([row.slice for row in hot_buckets.collect()])
    range_partitioned = df.where(~in_hot_bucket).repartitionByRange(key)
    return reduce_func(range_partitioned).unionByName(
        reduce_func(df.where(in_hot_bucket))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    For ``n`` up to 1000 Spark also applies the limit before the shuffle, so a large group is never
    shuffled in full to one partition.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def compute_subtotals(
    sums: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll up the pre-aggregated ``sums`` for each of the named ``grouping_sets``.

    The first set must contain all keys. Rolled-up keys are null, and ``level`` names each row's
    grouping set. An empty set yields its grand total row even for empty input, with null sums.
    """
    keys = list(next(iter(grouping_sets.values())))
    measures = [name for name in sums.columns if name not in keys]
    grouping_structs = [
        F.struct(
            F.lit(level).alias("level"),
            *[F.when(F.lit(key in level_keys), F.col(key)).alias(key) for key in keys],
        )
        for level, level_keys in grouping_sets.items()
    ]
    expanded = sums.select(F.inline(F.array(*grouping_structs)), *measures)
    grand_totals = [
        (level,) for level, level_keys in grouping_sets.items() if not level_keys
    ]
    placeholders = create_literal_df(sums.sparkSession, grand_totals, "level string")
    return (
        expanded.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
