"""Detect illustrated pages from their OCR text, which tends to be a short, garbled caption."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.text import strip
from foliomill.models.splits import assign_split
from foliomill.operators.books import with_pages, with_volume_number
from foliomill.operators.joins import join_lookup
from foliomill.operators.pages import illustrations, join_to_books
from foliomill.sources.scratch import materialize

# Page features, most predictive first. Each has at most a few dozen distinct values.
_FEATURES = ("length_band", "shortfall_band", "blank_neighbours")
# Strength of the prior that each group takes from its parent group, as a pseudo-count of pages.
_PRIOR_PAGES = 20


def score_illustrated_pages(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each page a ``score`` from 0 to 1: the probability that it has an illustration.

    Books with an image list provide the ``has_image`` label. The score is the fraction of ``train``
    pages with the same features that are illustrated. Sparse groups are smoothed towards the parent
    group that shares their leading features. Only counts are used, so the score is deterministic.
    """
    features = _extract_page_features(with_pages(with_volume_number(files)))
    pages = materialize(
        _add_labels(materialize(join_to_books(features, catalogue)), catalogue)
    )
    is_train = F.col("split") == "train"
    group_counts = pages.groupBy(*_FEATURES).agg(
        F.count_if(is_train).alias("seen"),
        F.count_if(is_train & F.col("has_image")).alias("illustrated"),
    )
    score = F.lit(0.5)
    for n_features in range(len(_FEATURES) + 1):
        window = Window.partitionBy(*_FEATURES[:n_features])
        smoothed_positives = F.sum("illustrated").over(window) + _PRIOR_PAGES * score
        score = smoothed_positives / (F.sum("seen").over(window) + _PRIOR_PAGES)
    # Safe to broadcast: one row per feature combination, so fewer than a thousand rows.
    scores = F.broadcast(group_counts.select(*_FEATURES, score.alias("score")))
    return pages.join(scores, list(_FEATURES)).drop(*_FEATURES)


def _extract_page_features(volumes: DataFrame) -> DataFrame:
    """Compute page features within each volume's row, then explode to one row per page."""
    lengths = F.col("lengths")

    def build_features(page: Column, index: Column) -> Column:
        log_length = F.log2(F.get(lengths, index) + 1)
        is_blank = [
            F.get(lengths, index + offset).eqNullSafe(0).cast("int")
            for offset in (-1, 1)
        ]
        return F.struct(
            (index + 1).alias("position"),
            page.alias("page"),
            F.floor(2 * log_length).alias("length_band"),
            F.least(F.floor(F.col("log_longest") - log_length), F.lit(4)).alias(
                "shortfall_band"
            ),
            sum(is_blank).alias("blank_neighbours"),
        )

    with_lengths = volumes.withColumn(
        "lengths", F.transform("text_lines.text", lambda text: F.length(strip(text)))
    ).withColumn("log_longest", F.log2(F.array_max(lengths) + 1))
    pages = F.inline(F.transform("text_lines.page", build_features))
    return with_lengths.select("file_name", "number", pages)


def _add_labels(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    join_keys = ["identifier", "number", "page"]
    image_pages = materialize(illustrations(catalogue).select(*join_keys).distinct())
    labelled_books = image_pages.select(
        "identifier", F.lit(True).alias("has_list")
    ).distinct()
    flagged = join_lookup(
        pages, image_pages.withColumn("is_plate", F.lit(True)), join_keys, "left"
    )
    has_image = F.when(F.col("has_list"), F.isnotnull("is_plate"))
    return join_lookup(flagged, labelled_books, ["identifier"], "left").select(
        "identifier",
        "file_name",
        "position",
        assign_split(has_image, F.col("identifier")).alias("split"),
        has_image.alias("has_image"),
        *_FEATURES,
    )
