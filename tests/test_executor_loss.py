"""Test that results are unchanged when shuffle output is lost and stages are recomputed."""

import pytest

from foliomill.plans import books, books_sql, metrics, metrics_sql
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (metrics.metrics_csv_export, metrics_sql.METRICS_CSV_EXPORT),
        (metrics.accuracy_percentile_ranks, metrics_sql.ACCURACY_PERCENTILE_RANKS),
        (books.book_ingest, books_sql.BOOK_INGEST),
    ],
    ids=["row index", "salted joins", "book load"],
)
def test_results_match_sql_after_shuffle_output_loss(
    spark, as_if_large, losing_shuffle_output, odd_folder, query, sql
):
    assert_same_rows(query(spark, odd_folder), run_sql(sql, odd_folder))
