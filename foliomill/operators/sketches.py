"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.numbers import floor_to_decade, total
from foliomill.functions.paths import folder_of
from foliomill.operators.metrics import word_proportions
from foliomill.operators.words import explode_words, with_known_flag

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
# Ranks are capped so that sums of powers of two remain exact integers.
_MAX_RANK = 48
# A percentile's rank error is at most the value count divided by this accuracy.
_RANK_ACCURACY = 4000
# Per-partition sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def _distinct_sketch(text: Column, condition: Column | None = None) -> Column:
    # Hash first because the sketch ignores empty strings.
    hashed = (
        F.xxhash64(text) if condition is None else F.when(condition, F.xxhash64(text))
    )
    return F.hll_sketch_agg(hashed, _LOG2_REGISTERS)


def suspicious_share_quantiles(
    metrics: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate suspicious-word rate percentiles per newspaper, with at most 0.1% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        word_proportions(metrics)
        .groupBy("title_code")
        .agg(
            F.count("*").alias("n_pages"),
            F.percentile_approx("suspicious_pct", quantiles, _RANK_ACCURACY).alias(
                "values"
            ),
        )
        .select("*", F.posexplode("values").alias("index", "value"))
        .withColumn("percent", F.get(F.lit(list(percentiles)), "index"))
        .select("title_code", "percent", "n_pages", "value")
    )


def run_summaries(metrics: DataFrame) -> DataFrame:
    """Compute each audit run's row count and HyperLogLog ``registers`` for pages and issues.

    Each register stores only its maximum observed rank. Unlike estimates from Spark's built-in
    sketches, this is independent of row order and duplicates.
    """

    def build_register_entry(entity_type: str, key: Column) -> Column:
        hashed = F.xxhash64(key)
        with_sentinel = hashed.bitwiseOR(2 ** (_MAX_RANK - 1))
        return F.struct(
            F.lit(entity_type).alias("of"),
            F.shiftrightunsigned(hashed, 64 - _LOG2_REGISTERS)
            .cast("smallint")
            .alias("register"),
            F.bit_count(with_sentinel.bitwiseXOR(with_sentinel - 1))
            .cast("tinyint")
            .alias("rank"),
        )

    file_name = F.col("file_name")
    entries = F.array(
        build_register_entry("pages", file_name),
        build_register_entry("issues", folder_of(file_name)),
    )
    return (
        metrics.select("audited_at", F.inline(entries))
        .groupBy("audited_at", "of", "register")
        .agg(
            F.max("rank").alias("rank"),
            F.count_if(F.col("of") == "pages").alias("n_rows"),
        )
        .groupBy("audited_at")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sort_array(F.collect_list(F.struct("of", "register", "rank"))).alias(
                "registers"
            ),
        )
    )


def audit_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate cumulative distinct page and issue counts from one summary per audit run."""
    register_window = Window.partitionBy("of", "register").orderBy("audited_at")
    previous_max_rank = F.max("rank").over(
        register_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    registers = summaries.select("audited_at", "n_rows", F.inline("registers"))

    def aggregate_deltas(entity_type: str, previous_rank: Column) -> Column:
        """Count a run's newly filled registers and total the decrease in the scaled harmonic sum."""
        rank_increased = (F.col("of") == entity_type) & (F.col("rank") > previous_rank)
        decrease = F.pow(2, _MAX_RANK - previous_rank) - F.pow(
            2, _MAX_RANK - F.col("rank")
        )
        return F.array(
            F.count_if(rank_increased & (previous_rank == 0)),
            total(F.when(rank_increased, decrease.cast("bigint"))),
        )

    def estimate_cumulative_count(column: str) -> Column:
        cumulative_window = Window.orderBy("audited_at")
        return _estimate_cardinality(
            *[F.sum(F.col(column)[i]).over(cumulative_window) for i in (0, 1)]
        )

    return (
        registers.withColumn("before", F.coalesce(previous_max_rank, F.lit(0)))
        .groupBy("audited_at", "n_rows")
        .agg(
            aggregate_deltas("pages", F.lit(0)).alias("own"),
            *[
                aggregate_deltas(entity_type, F.col("before")).alias(entity_type)
                for entity_type in ("pages", "issues")
            ],
        )
        .select(
            "audited_at",
            "n_rows",
            _estimate_cardinality(F.col("own")[0], F.col("own")[1]).alias(
                "pages_in_run"
            ),
            estimate_cumulative_count("pages").alias("pages_so_far"),
            estimate_cumulative_count("issues").alias("issues_so_far"),
        )
    )


def _estimate_cardinality(n_filled: Column, sum_decrease: Column) -> Column:
    """Apply HyperLogLog (Flajolet et al., 2007), or linear counting if many registers are empty."""
    m = 2**_LOG2_REGISTERS
    raw_estimate = (
        0.7213 / (1 + 1.079 / m) * m * m / (m - sum_decrease / 2.0**_MAX_RANK)
    )
    estimate = F.when(n_filled <= 0.95 * m, -m * F.log1p(-n_filled / m)).otherwise(
        raw_estimate
    )
    return F.round(estimate).cast("bigint")


def vocabulary_by_decade(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count words per publication decade and estimate the total and unknown vocabulary sizes."""
    dated_pages = pages.filter(F.isnotnull("year")).withColumn(
        "decade", floor_to_decade(F.col("year"))
    )
    word = F.col("word")
    return (
        with_known_flag(explode_words(dated_pages, "decade"), lexicon)
        .groupBy("decade")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_estimate(_distinct_sketch(word)).alias("distinct_words"),
            F.hll_sketch_estimate(_distinct_sketch(word, ~F.col("known"))).alias(
                "distinct_unknown"
            ),
        )
    )


def frequent_unknown_words(
    pages: DataFrame, lexicon: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find unknown words that make up at least ``1 / inverse_support`` of all unknown occurrences.

    The frequent-items sketch never undercounts and, at this size, overcounts by less than a quarter
    of the threshold, so no frequent word is missed and no rare word is reported.
    """
    unknown_words = with_known_flag(explode_words(pages), lexicon).filter(
        ~F.col("known")
    )
    sketch_size = 16 * inverse_support
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {2 * inverse_support})"
    )
    return (
        unknown_words.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {sketch_size}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant: a global aggregate also runs on empty input, where the merge fails.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("n").alias("total_unknown"))
        .select(F.inline("top").alias("word", "occurrences"), "total_unknown")
        .filter(F.col("occurrences") >= F.col("total_unknown") / inverse_support)
    )
