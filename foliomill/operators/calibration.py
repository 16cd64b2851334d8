"""Compare the accuracy predicted by OCR software with accuracy measured against a lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.headers import software_columns
from foliomill.operators.layout import page_text
from foliomill.operators.words import explode_words, with_known_flag
from foliomill.schemas import ACCURACY_COLUMN


def accuracy_calibration(files: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute measured accuracy per software, version and ten-point band of predicted accuracy.

    A page's measured accuracy is its percentage of known words. Pages without words, or with a
    prediction outside 0 to 100, are excluded. All other pages are weighted equally.
    """
    software_cols = software_columns()
    pages = page_text(files, **software_cols).filter(
        F.col(ACCURACY_COLUMN).between(0, 100)
    )
    page_keys = ["file_name", *software_cols, ACCURACY_COLUMN]
    predicted = F.col(ACCURACY_COLUMN).cast("double")
    measured = F.col("n_known") / F.col("n_words") * 100
    band = F.least(F.floor(predicted / 10) * 10, F.lit(90)).cast("int").alias("band")
    return (
        with_known_flag(explode_words(pages, *page_keys), lexicon)
        .groupBy(*page_keys)
        .agg(F.count("*").alias("n_words"), F.count_if("known").alias("n_known"))
        .groupBy(*software_cols, band)
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("n_words").alias("n_words"),
            F.avg(predicted).alias("mean_predicted"),
            F.avg(measured).alias("mean_measured"),
            F.avg(F.abs(predicted - measured)).alias("mean_gap"),
        )
    )
