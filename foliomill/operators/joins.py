"""Join helpers that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.frames import hashable_columns, unique_column_name
from foliomill.operators.sizes import fits_broadcast
from foliomill.session import get_parallelism
from foliomill.sources.scratch import materialize

_PARTITIONS_PER_TASK = 4
_BLOOM_FILTER_BITS = 2**26


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal like ``groupBy``. Keeps ``left``'s keys."""
    right_aliases = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with one row per key.

    Uses a broadcast join if the lookup fits the broadcast limit, and a salted join otherwise.
    Both inputs may be read twice, so they should be materialized or cheap to recompute.
    ``how`` must be inner, left, semi or anti.
    """
    return choose_lookup_join(lookup)(df, lookup, keys, how)


def join_lookup_materialized(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_lookup`, but materialize an expensive ``df`` if it would be read twice."""
    join_fn = choose_lookup_join(lookup)
    return join_fn(materialize(df) if join_fn is salted_join else df, lookup, keys, how)


def choose_lookup_join(lookup: DataFrame) -> Callable[..., DataFrame]:
    """Choose a join strategy by the size of ``lookup``. It can be reused without remeasuring."""
    return _broadcast_join if fits_broadcast(lookup) else salted_join


def _broadcast_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a broadcast ``lookup``. ``keys_from`` only exists to match :func:`salted_join`."""
    return null_safe_join(df, F.broadcast(lookup), keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` and replicating their lookup rows.

    A key is hot if its row count exceeds the average partition size for a fixed partition count,
    so there are fewer hot keys than partitions. Pass ``keys_from`` to count the same keys from a
    cheaper source. The salt is a deterministic hash of a row's values and input partition, so a
    retried task assigns the row to the same bucket.
    """
    n_partitions = _PARTITIONS_PER_TASK * get_parallelism(df.sparkSession)
    key_source = df if keys_from is None else keys_from
    key_counts = key_source.groupBy(*keys).agg(F.count("*").alias("_size"))
    buckets_needed = F.ceil(
        F.col("_size") / key_source.agg(F.count("*")).scalar() * n_partitions
    )
    buckets_col = unique_column_name(df, "_pieces")
    salt_col = unique_column_name(df, "_salt")
    hot_keys = key_counts.select(
        *keys, F.least("_size", buckets_needed).alias(buckets_col)
    ).filter(F.col(buckets_col) > 1)
    broadcast_hot_keys = F.broadcast(materialize(hot_keys))

    n_buckets = F.coalesce(buckets_col, F.lit(1))
    left = null_safe_join(df, broadcast_hot_keys, keys, "left").withColumn(
        salt_col,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns(df)), n_buckets),
    )
    right = null_safe_join(lookup, broadcast_hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return null_safe_join(
        left.drop(buckets_col), right.drop(buckets_col), [*keys, salt_col], how
    ).drop(salt_col)


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus a few false positives.

    The keys are hashed into a fixed-size Bloom filter, which is broadcast so that ``df`` is not
    shuffled. Use this to prefilter wide rows before an exact join.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_BITS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(materialize(bitmap)), is_set, "semi")


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's ``summary``, which is a single global row if ``by`` is empty."""
    if by:
        return join_lookup(df, summary, by)
    values = summary.first() or [None] * len(summary.columns)
    return df.withColumns(
        {
            f.name: F.lit(value).cast(f.dataType)
            for f, value in zip(summary.schema, values)
        }
    )
