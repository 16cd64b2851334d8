"""Tests for page percentile ranks, archive-wide and per newspaper. All pages are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from foliomill.operators import frames
from foliomill.operators.quality import percentile_ranks
from tests.building import make_audit_row, settings_applied, table, write_tables
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize("name", ["accuracy_percentile_ranks"])
def test_pages_are_range_partitioned_once_by_file_name(runner, request, tmp_path, name):
    pages = [make_audit_row(f"t/1850/0101/{index}.xml") for index in range(2000)]
    data_dir = write_tables(tmp_path, {"page_metrics": pages})
    plans = "".join(runner.outcome(request.node, lambda _: data_dir).plans)
    assert plans.count("Exchange rangepartitioning(file_name") == 1
    assert (
        "Exchange hashpartitioning(file_name" not in plans and "word_count" not in plans
    )


def test_ranks_handle_nulls_duplicates_and_superseded_rows(spark, either_size):
    rows = [
        *[make_audit_row("a/1", 90.0)] * 50,
        make_audit_row("a/2", 99.0),
        make_audit_row("a/2", 50.0, run=1, title_code="b"),
        make_audit_row("a/3", 90.0),
        make_audit_row("a/4", 70.0),
        make_audit_row("a/4", math.nan, run=1),
        make_audit_row("a/5", None),
        make_audit_row("a/6", 10.0, audited_at=None),
        make_audit_row("a/7", 60.0, title_code=None),
        make_audit_row("a/8", 80.0) | {"file_name": None},
    ]
    expected = [
        ("a/1", "a", 1, 1.0, 1.0),
        ("a/3", "a", 1, 1.0, 1.0),
        (None, "a", 3, 0.6, 1 / 3),
        ("a/7", None, 4, 0.4, 1.0),
        ("a/2", "b", 5, 0.2, 1.0),
    ]
    assert_same_rows(percentile_ranks(table(spark, "page_metrics", rows)), expected)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_partially_aggregated_before_shuffle(spark, hot):
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        f"if(id % 5 = 0, {hot}, id) AS key"
    )

    def count_rows_and_partitions(df):
        with_partition_df = df.withColumn("task", F.spark_partition_id())
        return with_partition_df.groupBy("key").agg(
            F.count("*").alias("n"), F.count_distinct("task")
        )

    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts = to_sorted_rows(
            frames.reduce_by_key_range(
                skewed_df, "key", count_rows_and_partitions
            ).drop("key")
        )
    assert counts == [(1, 1)] * 16_000 + [(4000, 8)]
