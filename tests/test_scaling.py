"""Tests for the optimizations that keep jobs fast and balanced on large, skewed data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foliomill.operators.books import match_volumes
from foliomill.operators.components import connected_components
from foliomill.operators.frames import create_literal_df
from foliomill.operators.joins import (
    null_safe_join,
    join_lookup,
    bloom_filter_rows,
    salted_join,
)
from foliomill.operators.ranking import with_previous_value
from foliomill.operators.sizes import fits_broadcast
from foliomill.plans import books, metrics, newspapers
from foliomill.session import (
    BROADCAST_LIMIT_KEY,
    PARTITION_BYTES_KEY,
    half_size_partitions,
    get_parallelism,
)
from foliomill.sources.filesystem import exists
from foliomill.sources.scratch import materialize, scratch_scope
from tests.building import (
    LARGE_DATA_CONF,
    make_files_df,
    get_physical_plan,
    settings_applied,
    table,
    make_volume_json,
)
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END")
    return spark.range(0, 6000, numPartitions=32).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 5000).selectExpr("nullif(id, 20) AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, lookup, how):
    expected = to_sorted_rows(null_safe_join(skewed, lookup, ["key"], how))
    assert_same_rows(salted_join(skewed, lookup, ["key"], how), expected)


def test_salting_distributes_hot_key_across_partitions(
    spark, as_if_large, skewed, lookup
):
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, lookup, ["key"]).select(
            "key", F.spark_partition_id()
        )
        assert (
            len({partition_id for key, partition_id in joined_df.collect() if key == 0})
            >= 4
        )


def test_salting_distributes_hot_key_from_single_input_partition(
    spark, as_if_large, skewed, lookup
):
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed.coalesce(1), lookup, ["key"])
        joined_df = joined_df.select("key", F.spark_partition_id())
        assert (
            len({partition_id for key, partition_id in joined_df.collect() if key == 0})
            >= 4
        )


def test_fits_broadcast_uses_uncompressed_size(spark):
    compressible_df = materialize(
        spark.range(3_000_000).select(F.lit(1.0).alias("value"))
    )
    assert not fits_broadcast(compressible_df)


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope() as retain:
        scratch_df = materialize(spark.range(3))
        scratch_files = scratch_df.inputFiles()
        retained_df = retain(scratch_df)
    assert not any(exists(spark, path) for path in scratch_files)
    assert retained_df.count() == 3


@pytest.mark.parametrize(
    "settings, half", [({}, 32 * 2**20), ({PARTITION_BYTES_KEY: "2k"}, 1024)]
)
def test_partition_size_is_restored_after_failure(spark, settings, half):
    with settings_applied(spark, settings):
        with pytest.raises(RuntimeError), half_size_partitions(spark):
            assert spark.conf.get(PARTITION_BYTES_KEY) == str(half)
            raise RuntimeError
        assert spark.conf.get(PARTITION_BYTES_KEY, None) == settings.get(
            PARTITION_BYTES_KEY
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, lookup):
    def is_broadcast_under(limit):
        with settings_applied(spark, {BROADCAST_LIMIT_KEY: str(limit)}):
            return "_salt" not in get_physical_plan(
                join_lookup(skewed, padded_df, ["key"])
            )

    padded_df = materialize(
        lookup.withColumn("padding", F.sha2(F.col("found").cast("string"), 512))
    )
    assert is_broadcast_under(1_000_000)
    assert not is_broadcast_under(500_000)


def test_match_volumes_distributes_duplicate_records_across_partitions(spark):
    records = [{"identifier": "000100001"}] * 2345 + [{"identifier": "000100002"}]
    files_df = make_files_df(
        spark, {f"0001/00010000{n}_text.json": make_volume_json("text") for n in (1, 2)}
    )
    volumes_df = match_volumes(table(spark, "book_catalogue", records), files_df)
    rows = volumes_df.select("identifier", F.spark_partition_id()).collect()
    assert Counter(book_id for book_id, _ in rows) == {
        "000100001": 2345,
        "000100002": 1,
    }
    assert len({partition_id for _, partition_id in rows}) >= min(
        2, get_parallelism(spark)
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = [f"n{index}" for index in range(700)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), *pairs]
    expected = [chain, star, *pairs]
    labels_df = connected_components(
        create_literal_df(spark, edges * 2, "a string, b string")
    )
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(members) for _, members in components) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    "query",
    [
        newspapers.ocr_audit_report,
        newspapers.ocr_metrics,
        newspapers.scan_batch_quality,
    ],
)
def test_page_header_is_extracted_once(spark, odd_folder, query):
    assert get_physical_plan(query(spark, odd_folder)).count("</ocrProcessingStep") == 1


@pytest.mark.parametrize(
    "name",
    [
        "book_ocr_quality",
        "volume_page_audit",
        "keyword_in_context",
        "illustrated_page_detection",
        "illustration_page_text",
        "volume_full_text",
    ],
)
def test_volumes_are_decoded_once_and_shuffled_only_after_filtering(
    runner, request, odd_folder, name
):
    _, plans = runner.outcome(request.node, lambda _: odd_folder, LARGE_DATA_CONF)
    [scan_plan] = [
        plan for plan in plans if re.search(r"FileScan parquet \[[^]]*content", plan)
    ]
    assert scan_plan.count("from_json(") == 1 and scan_plan.count(r"[\p{L}\p{M}]") <= 1
    pre_decode_plan = re.search(r"(?s)from_json\(.*?FileScan", scan_plan)[0]
    if name in ("illustration_page_text", "volume_full_text"):
        assert re.search(
            "(?s)Exchange hashpartitioning.*Broadcast.*LeftSemi", pre_decode_plan
        )
    else:
        assert "Exchange" not in pre_decode_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    filtered_df = bloom_filter_rows(df, df.filter("id % 10 = 0"), "id")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 20_000 and false_positives < 200


def test_previous_value_is_correct_when_hot_key_spans_partitions(spark):
    df = spark.range(900).selectExpr(
        "least(id DIV 100, 2) key", "id", "nullif(id % 3, 0) v"
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        lagged_df = with_previous_value(df, "key", ["id"], "v")
        rows = lagged_df.select("id", "previous", F.spark_partition_id()).collect()
    expected = [
        (n, None if n in (0, 100, 200) else (n - 1) % 3 or None) for n in range(900)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert len({partition_id for row_id, _, partition_id in rows if row_id >= 200}) > 2


def test_join_with_small_catalogue_does_not_shuffle_text(spark, odd_folder):
    plan = get_physical_plan(books.volume_full_text(spark, odd_folder))
    assert "Exchange" not in plan[: plan.index("volume_files")]


def test_scan_prunes_unused_columns(spark, odd_folder):
    plan = get_physical_plan(metrics.accuracy_trend(spark, odd_folder))
    scan_match = re.search(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scan_match[1]) == [
        "file_name",
        "predicted_word_accuracy",
        "title_code",
        "audited_at",
    ]


def test_worst_pages_applies_window_group_limit_before_shuffle(spark, odd_folder):
    plan = get_physical_plan(metrics.worst_pages_per_title(spark, odd_folder))
    assert re.search("WindowGroupLimit .*Partial", plan)
