"""OCR quality reports for the archive by newspaper, period, scan format, issue and page.

Every function takes the metrics from all audit runs and uses the latest row for each page.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.numbers import finite, is_finite, total
from foliomill.functions.paths import folder_of, publication_year
from foliomill.operators.frames import (
    reduce_by_key_range,
    compute_subtotals,
    top_n_per_group,
)
from foliomill.operators.joins import null_safe_join, join_lookup
from foliomill.operators.metrics import (
    current_pages,
    filter_dated_rows,
    latest_pages_with_accuracy,
    with_year,
)
from foliomill.operators.ranking import with_ranks, with_running_total
from foliomill.operators.summaries import single_values, summarise, value_counts
from foliomill.schemas import ACCURACY_COLUMN
from foliomill.session import half_size_partitions
from foliomill.sources.scratch import materialize

POOR_ACCURACY_THRESHOLD = 70


def quality_rollup(metrics: DataFrame) -> DataFrame:
    """Roll up pages, words and accuracy by newspaper and year, by newspaper, and overall."""
    accuracy = finite(F.col("accuracy"))
    word_count = F.when(F.col("word_count") > 0, F.col("word_count"))
    suspicious_count = F.col("suspicious_word_count")
    yearly_totals = (
        with_year(current_pages(metrics))
        .groupBy("title_code", "year")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum(word_count).alias("n_words"),
            F.sum(accuracy).alias("accuracy_sum"),
            F.count(accuracy).alias("rated_pages"),
            F.sum(accuracy * word_count).alias("weighted_sum"),
            F.sum(F.when(accuracy.isNotNull(), word_count)).alias("rated_words"),
            F.sum(F.when(word_count.isNotNull(), suspicious_count)).alias(
                "suspicious_words"
            ),
            F.sum(F.when(suspicious_count.isNotNull(), word_count)).alias(
                "checked_words"
            ),
        )
    )
    levels = {"year": ["title_code", "year"], "title": ["title_code"], "all": []}
    return compute_subtotals(yearly_totals, levels).selectExpr(
        "level",
        "title_code",
        "year",
        "coalesce(n_pages, 0) AS n_pages",
        "coalesce(n_words, 0) AS n_words",
        "try_divide(accuracy_sum, rated_pages) AS mean_accuracy",
        "try_divide(weighted_sum, rated_words) AS weighted_accuracy",
        "try_divide(suspicious_words, checked_words) * 100 AS suspicious_pct",
    )


def accuracy_trend(metrics: DataFrame, years_around: int = 2) -> DataFrame:
    """Compute each newspaper's yearly mean accuracy and its centred moving average.

    ``change`` is the difference in mean accuracy from the previous year with data.
    """
    year_window = Window.partitionBy("title_code").orderBy("year")
    moving_window = year_window.rangeBetween(-years_around, years_around)
    mean = F.col("accuracy_sum") / F.col("n_pages")
    moving_mean = F.sum("accuracy_sum").over(moving_window) / F.sum("n_pages").over(
        moving_window
    )
    return (
        filter_dated_rows(current_pages(metrics))
        .filter(is_finite(F.col("accuracy")))
        .groupBy("title_code", "year")
        .agg(F.count("*").alias("n_pages"), F.sum("accuracy").alias("accuracy_sum"))
        .select(
            "title_code",
            "year",
            "n_pages",
            mean.alias("mean_accuracy"),
            moving_mean.alias("moving_accuracy"),
            (mean - F.lag(mean).over(year_window)).alias("change"),
        )
    )


def threshold_yield(metrics: DataFrame, step: int = 5) -> DataFrame:
    """Count the pages and words retained per decade at each accuracy threshold from 0 to 100."""
    max_threshold_met = F.floor(F.col("accuracy") / step).cast("double") * step
    meets_threshold = F.col("highest_met") >= F.col("threshold")
    n_pages = total(F.when(meets_threshold, F.col("pages")))
    n_words = total(F.when(meets_threshold, F.col("words")))
    return (
        filter_dated_rows(latest_pages_with_accuracy(metrics))
        .groupBy("decade", max_threshold_met.alias("highest_met"))
        .agg(F.count("*").alias("pages"), F.sum("word_count").alias("words"))
        .withColumn(
            "threshold", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step)))
        )
        .groupBy("decade", "threshold")
        .agg(
            n_pages.alias("n_pages"),
            n_words.alias("n_words"),
            (n_pages / F.sum("pages")).alias("page_share"),
            (n_words / F.sum("words")).alias("word_share"),
        )
    )


def quality_by_scan_format(metrics: DataFrame) -> DataFrame:
    """Compute accuracy and word density per scan resolution and page width in whole inches."""
    format_keys = ["xdpi", "ydpi", "width_inches"]
    pages = (
        latest_pages_with_accuracy(metrics)
        .filter("width > 0 AND height > 0 AND xdpi > 0 AND ydpi > 0")
        .withColumn("width_inches", F.expr("width DIV xdpi"))
    )
    sums = {
        "words": F.col("word_count"),
        "area": F.expr("(width / xdpi) * (height / ydpi)"),
    }
    counts = materialize(value_counts(pages, "accuracy", format_keys, sums))
    return summarise(counts, format_keys).selectExpr(
        *format_keys,
        "n_values AS n_pages",
        "mean AS mean_accuracy",
        "median AS median_accuracy",
        "words / area AS words_per_square_inch",
    )


def worst_pages(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Return each newspaper's ``n`` least accurate pages, breaking ties by highest word count."""
    pages = latest_pages_with_accuracy(metrics).select(
        "title_code", "file_name", ACCURACY_COLUMN, "word_count"
    )
    least_accurate = top_n_per_group(
        pages, ["title_code"], [ACCURACY_COLUMN, F.desc("word_count"), "file_name"], n
    )
    return least_accurate.select(
        "title_code", "position", "file_name", ACCURACY_COLUMN, "word_count"
    )


def outlier_pages(metrics: DataFrame) -> DataFrame:
    """Return pages whose accuracy is below Tukey's lower fence for their newspaper and decade."""
    group_keys = ["title_code", "decade"]
    pages = materialize(
        filter_dated_rows(latest_pages_with_accuracy(metrics)).select(
            "file_name", *group_keys, "accuracy"
        )
    )
    lower_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    fences = summarise(single_values(pages, "accuracy", group_keys), group_keys).select(
        *group_keys, lower_fence.alias("lower_fence")
    )
    return join_lookup(pages, materialize(fences), group_keys).filter(
        "accuracy < lower_fence"
    )


def percentile_ranks(metrics: DataFrame) -> DataFrame:
    """Rank pages by accuracy, with the cumulative distribution in the archive and in each title."""
    with half_size_partitions(metrics.sparkSession):
        pages = materialize(
            reduce_by_key_range(metrics, "file_name", current_pages)
            .filter(is_finite(F.col("accuracy")))
            .select("file_name", "title_code", F.col("accuracy").alias("value"))
        )
    archive_ranks = with_ranks(value_counts(pages, "value")).selectExpr(
        "value",
        "total - before - n + 1 AS archive_rank",
        "(before + n) / total AS archive_share",
    )
    title_ranks = with_ranks(
        value_counts(pages, "value", ["title_code"]), ["title_code"]
    ).selectExpr("title_code", "value", "(before + n) / total AS title_share")
    ranked = join_lookup(pages, materialize(archive_ranks), ["value"])
    return join_lookup(ranked, materialize(title_ranks), ["title_code", "value"]).drop(
        "value"
    )


def poor_issue_runs(
    metrics: DataFrame,
    accuracy_threshold: float = POOR_ACCURACY_THRESHOLD,
    min_issues: int = 3,
) -> DataFrame:
    """Find each newspaper's runs of consecutive issues with mean accuracy below the threshold."""
    issues = materialize(
        latest_pages_with_accuracy(metrics)
        .groupBy("title_code", folder_of(F.col("file_name")).alias("issue"))
        .agg(F.count("*").alias("pages"), F.sum("accuracy").alias("accuracy_sum"))
    )
    issue = F.col("issue")
    dated_issues = issues.filter(publication_year(issue).isNotNull()).withColumns(
        {
            "year_folder": F.substring_index(issue, "/", 2),
            "good": (F.col("accuracy_sum") / F.col("pages") >= accuracy_threshold).cast(
                "int"
            ),
        }
    )
    # Gaps and islands: poor issues preceded by the same number of good issues form one run.
    return (
        with_running_total(
            dated_issues, "good", ["title_code"], block="year_folder", order="issue"
        )
        .filter(F.col("good") == 0)
        .groupBy("title_code", "before")
        .agg(
            F.min(issue).alias("first_issue"),
            F.max(issue).alias("last_issue"),
            F.count("*").alias("n_issues"),
            F.sum("pages").alias("n_pages"),
            (F.sum("accuracy_sum") / F.sum("pages")).alias("mean_accuracy"),
        )
        .filter(F.col("n_issues") >= min_issues)
        .drop("before")
    )


def proofreading_sample(
    metrics: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random page sample stratified by decade and accuracy band, with sampling weights.

    Pages are selected by a hash of their file name, so the sample does not depend on row order.
    """
    stratum_keys = ["decade", "band"]
    band = F.least(F.floor(F.col("accuracy") / 10) * 10, F.lit(90)).cast("int")
    pages = materialize(
        filter_dated_rows(latest_pages_with_accuracy(metrics))
        .filter(F.col("accuracy").between(0, 100))
        .select("file_name", "decade", band.alias("band"))
    )
    hash_order = [F.xxhash64("file_name", F.lit(seed)), "file_name"]
    stratum_sizes = pages.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_pages")
    )
    weight = F.col("stratum_pages") / F.least("stratum_pages", F.lit(per_stratum))
    return null_safe_join(
        top_n_per_group(pages, stratum_keys, hash_order, per_stratum),
        stratum_sizes,
        stratum_keys,
    ).select("file_name", *stratum_keys, "stratum_pages", weight.alias("weight"))
