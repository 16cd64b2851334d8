"""Linear regression models for page-level OCR accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.paths import year_folder
from foliomill.models.least_squares import fit_least_squares
from foliomill.models.splits import assign_split
from foliomill.operators.frames import create_literal_df
from foliomill.operators.layout import word_confidence
from foliomill.operators.metrics import filter_dated_rows, latest_pages_with_accuracy
from foliomill.sources.scratch import materialize

BASE_YEAR = 1850
DEFAULT_ESTIMATE = 50.0

# Number of rated words at which a page's own confidences and the archive mean have equal weight.
_SHRINKAGE_WORDS = 5


def fit_accuracy_regression(metrics: DataFrame) -> DataFrame:
    """Fit an OLS regression of accuracy on year, scan resolution and page width.

    Returns one row per term with its classical standard error, or no rows if the fit is not unique.
    """
    pages = filter_dated_rows(latest_pages_with_accuracy(metrics)).filter(
        "width > 0 AND xdpi > 0"
    )
    features = {
        "year": F.col("year") - BASE_YEAR,
        "xdpi": F.col("xdpi"),
        "width_inches": F.col("width") / F.col("xdpi"),
    }
    fit = fit_least_squares(pages, features, F.col("accuracy"))
    std_errors = fit.std_errors if fit and fit.std_errors else {}
    return create_literal_df(
        metrics.sparkSession,
        [
            (term, fit.coefficients[term], error, fit.n_rows)
            for term, error in std_errors.items()
        ],
        "term string, coefficient double, std_error double, n_pages bigint",
    )


def estimate_missing_accuracy(files: DataFrame) -> DataFrame:
    """Estimate each ALTO page's accuracy using only its word confidences.

    The model is fitted on the ``train`` pages, labelled with the accuracy in their header. Whole
    years are held out as ``test``.
    """
    label = F.col("header_accuracy")
    pages = (
        materialize(word_confidence(files))
        .filter(F.col("rated_words") > 0)
        .withColumn("split", assign_split(label, year_folder(F.col("file_name"))))
    )
    reliability = F.col("rated_words") / (F.col("rated_words") + _SHRINKAGE_WORDS)
    features = {
        "trust": reliability,
        "confidence": reliability * F.col("mean_confidence"),
        "doubtful": reliability * F.col("doubtful_words") / F.col("rated_words"),
    }
    estimate = F.lit(DEFAULT_ESTIMATE)
    if fit := fit_least_squares(pages.filter("split = 'train'"), features, label):
        # Floating-point sums depend on row order; round to keep the result deterministic.
        weights = {term: round(value, 6) for term, value in fit.coefficients.items()}
        estimate = sum(
            (weights[n] * x for n, x in features.items()), F.lit(weights["intercept"])
        )
    clamped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(100.0))
    return pages.select("file_name", "split", label, clamped.alias("estimate"))
