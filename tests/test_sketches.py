"""Validate sketch estimates and samples against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from foliomill.jobs.metrics import CoverageLog
from foliomill.operators import sketches
from foliomill.operators.figures import (
    word_proportion_densities,
    word_proportion_distributions,
)
from foliomill.operators.frames import create_literal_df
from foliomill.operators.quality import proofreading_sample
from foliomill.sources.tables import read_table
from tests.building import utc_timestamp, make_audit_row, lexicon, number_to_word, table
from tests.comparing import assert_same_rows, to_sorted_rows


def test_share_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(4)
    counts = {
        "BIG": [rng.randrange(9000) for _ in range(30_000)],
        "SMALL": [3, 1, None],
    }
    rows = [
        make_audit_row(f"{title}/p", word_count=8192, suspicious_word_count=count)
        for title, title_counts in counts.items()
        for count in title_counts
    ]
    result = sketches.suspicious_share_quantiles(
        table(spark, "page_metrics", rows).repartition(7)
    ).collect()
    assert len(result) == 2 * len(sketches.PERCENTILES)
    for title, percentile, n, value in result:
        shares = sorted((count or 0) / 8192 * 100 for count in counts[title])
        min_rank = bisect_left(shares, value) + 1
        max_rank = bisect_right(shares, value)
        tolerance = 0.001 * n + 1
        assert n == len(shares) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_word_proportion_densities_approximate_exact_kde(spark, odd_folder):
    metrics_df = read_table(spark, odd_folder, "page_metrics")
    exact = to_sorted_rows(
        word_proportion_distributions(metrics_df).filter("layer = 'kde'").drop("layer")
    )
    peak = max(density for *_, density in exact)
    assert len(exact) == 200
    assert to_sorted_rows(word_proportion_densities(metrics_df)) == [
        pytest.approx(row, abs=0.001 * peak) for row in exact
    ]


def test_coverage_updates_incrementally_from_stored_summaries(spark, tmp_path):
    runs = [
        ["no folder"],
        [f"T/{n // 4}/{n}" for n in range(20_000)],
        [f"T/{n // 4}/{n}" for n in range(15_000, 26_000)] * 2,
    ]
    log = CoverageLog(spark, str(tmp_path))
    for run in (1, 0, 2, 0):
        log.add_runs(
            table(
                spark,
                "page_metrics",
                [make_audit_row(name, run=run) for name in runs[run]],
            )
        )

    seen = set()
    for run, (audited_at, n_rows, *estimates) in enumerate(
        sorted(to_sorted_rows(log.coverage()))
    ):
        seen.update(runs[run])
        issues = {name.rpartition("/")[0] for name in seen}
        assert (audited_at, n_rows) == (utc_timestamp(run), len(runs[run]))
        assert estimates == pytest.approx(
            [len(set(runs[run])), len(seen), len(issues)], rel=0.03
        )
    assert len(seen) == 26_001


def test_coverage_ignores_row_order_and_duplicates(spark):
    def estimate_coverage(rows, n_partitions):
        metrics_df = table(spark, "page_metrics", rows).repartition(n_partitions)
        return to_sorted_rows(
            sketches.audit_coverage(sketches.run_summaries(metrics_df)).drop("n_rows")
        )

    rows = [
        make_audit_row(f"T/{n // 3}/{n % 9000}", run=n // 6000) for n in range(18_000)
    ]
    assert estimate_coverage(rows, 1) == estimate_coverage(
        random.Random(3).sample(rows * 2, 2 * len(rows)), 7
    )


def test_coverage_is_within_tolerance_across_cardinalities(spark):
    sizes = [3, 40, 1000, 45_000, 52_000, 1_000_000]
    runs_df = create_literal_df(
        spark, [(utc_timestamp(size), size) for size in sizes], "at timestamp, n int"
    )
    pages_df = runs_df.selectExpr("at AS audited_at", "explode(sequence(1, n)) AS page")
    summaries_df = sketches.run_summaries(
        pages_df.selectExpr("*", "string(page) AS file_name")
    )
    for _, size, *estimates in sketches.audit_coverage(summaries_df).collect():
        assert estimates == pytest.approx([size, size, 1], rel=0.03)


@pytest.fixture(scope="module")
def garbled(spark):
    """Return synthetic pages with a few frequent OCR errors, as rows and as a DataFrame.

    The number of distinct words far exceeds the capacity of a sketch.
    """
    words = [number_to_word(n) for n in range(1, 300) for _ in range(3000 // n)]
    words += [number_to_word(n) for n in range(1000, 90_000)] + ["The", "the"] * 5000
    random.Random(5).shuffle(words)
    rows = [
        (
            [1851, 1859, 1860, None][start // 100 % 4],
            ", ".join(words[start : start + 100]),
        )
        for start in range(0, len(words), 100)
    ]
    return rows, create_literal_df(
        spark, [*rows, (1700, "12 --")], "year int, text string"
    )


def test_frequent_unknown_words(spark, garbled):
    rows, pages_df = garbled
    exact_counts = Counter(
        word for _, text in rows for word in text.split(", ") if word.lower() != "the"
    )
    n = exact_counts.total()
    result = sketches.frequent_unknown_words(
        pages_df, lexicon(spark, ["THE"])
    ).collect()
    assert {row.word for row in result} >= {
        word for word in exact_counts if exact_counts[word] >= n / 1000
    }
    for word, occurrences, total_unknown in result:
        assert total_unknown == n and exact_counts[word] >= n / 2000
        assert abs(occurrences - exact_counts[word]) <= n / 2000


def test_vocabulary_by_decade(spark, garbled):
    rows, pages_df = garbled
    result = sketches.vocabulary_by_decade(pages_df, lexicon(spark, ["THE"])).collect()
    assert sorted(row.decade for row in result) == [1850, 1860]
    for decade, n_words, *estimates in result:
        texts = [text for year, text in rows if year and year // 10 * 10 == decade]
        words = [word for text in texts for word in text.lower().split(", ")]
        assert n_words == len(words)
        assert estimates == pytest.approx(
            [len(set(words)), len(set(words)) - 1], rel=0.03
        )


def test_proofreading_sample_is_uniform_within_strata_and_deterministic(spark):
    rows = [
        make_audit_row(f"T/{year}/1/{n:04}-{accuracy}", accuracy)
        for year in range(1800, 1900, 10)
        for accuracy in (5, 55, 100)
        for n in range(200)
    ]
    rows += [make_audit_row(f"T/1799/1/{n}", 90) for n in range(3)]
    excluded_rows = [
        make_audit_row("T/undated/1/a"),
        make_audit_row("T/1799/1/above", 100.5),
        make_audit_row("T/1799/1/blank", word_count=0),
        make_audit_row("T/1799/1/0", None, run=1),
    ]
    sample = to_sorted_rows(
        proofreading_sample(table(spark, "page_metrics", rows + excluded_rows))
    )
    reordered_df = table(
        spark, "page_metrics", excluded_rows + rows[::-1] + rows
    ).repartition(5)
    assert_same_rows(proofreading_sample(reordered_df), sample)

    strata = {
        (year, band, 200, 10.0): 20
        for year in range(1800, 1900, 10)
        for band in (0, 50, 90)
    }
    assert Counter(row[1:] for row in sample) == strata | {(1790, 90, 2, 1.0): 2}
    relative_ranks = [
        (int(name[9:13]) + 0.5) / 200 for name, decade, *_ in sample if decade >= 1800
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(0.5, abs=0.04)
