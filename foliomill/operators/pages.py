"""Page-level operators for books. A book with multiple catalogue records is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.numbers import parse_key, parse_year
from foliomill.functions.text import is_blank
from foliomill.operators.books import (
    FileMatcher,
    distinct_identifiers,
    join_file_content,
    with_pages,
    with_volume_number,
)
from foliomill.operators.frames import earliest_rows
from foliomill.sources.scratch import materialize


def book_pages(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per page, with the book's ``year``.

    ``position`` is the entry's 1-based index in its file; ``page`` is the source page number.
    """
    pages = explode_pages(
        with_volume_number(_build_dated_book_matcher(catalogue).match(files))
    )
    return pages.select(
        "identifier", "file_name", "position", "number", "page", "text", "year"
    )


def explode_pages(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one ``(position, page, text)`` row per page."""
    entries = with_pages(files).select(
        "*", F.posexplode("text_lines").alias("index", "entry")
    )
    return entries.selectExpr(
        *files.drop("content").columns, "index + 1 AS position", "entry.*"
    )


def join_to_books(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join per-file ``results`` to the ``identifier`` and earliest ``year`` of each matching book.

    Aggregating the files before this join avoids shuffling their text.
    """
    matched = _build_dated_book_matcher(catalogue).match_names(results)
    return matched.select("identifier", *results.columns, "year")


def _build_dated_book_matcher(catalogue: DataFrame) -> FileMatcher:
    earliest_year = F.min(parse_year(F.col("date"))).alias("year")
    return FileMatcher(catalogue.groupBy("identifier").agg(earliest_year))


def page_audit(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Count the blank, skipped, repeated and out-of-order pages in each volume."""
    page_numbers = F.col("numbers")
    blank_mask = F.col("blanks")
    n_pages = F.size(page_numbers)
    distinct_pages = F.array_distinct(page_numbers)
    blank_flags = F.transform(
        "text_lines", lambda p: F.when(is_blank(p["text"]), "b").otherwise(" ")
    )
    out_of_order_flags = F.transform(
        page_numbers, lambda page, index: page < F.get(page_numbers, index - 1)
    )
    counts = {
        "n_pages": n_pages,
        "n_blank": F.regexp_count(blank_mask, F.lit("b")),
        "longest_blank_run": F.length(F.array_max(F.split(blank_mask, " "))),
        "n_skipped": F.greatest(F.array_max(page_numbers), F.lit(0))
        - F.size(F.filter(distinct_pages, lambda page: page >= 1)),
        "n_repeated": n_pages - F.size(distinct_pages),
        "n_backward": F.size(F.filter(out_of_order_flags, lambda flag: flag)),
    }
    audited = (
        with_pages(files)
        .filter(F.size("text_lines") > 0)
        .withColumns(
            {
                "numbers": F.col("text_lines.page"),
                "blanks": F.array_join(blank_flags, ""),
            }
        )
        .select(
            "file_name", *[n.cast("bigint").alias(name) for name, n in counts.items()]
        )
    )
    return join_to_books(audited, catalogue).drop("year")


def illustrations(catalogue: DataFrame) -> DataFrame:
    """Return the distinct ``(identifier, number, page, image_id)`` rows in the catalogue."""
    return (
        catalogue.select("identifier", F.explode("imgs").alias("number", "pages"))
        .select("identifier", "number", F.explode("pages").alias("page", "ids"))
        .select(
            "identifier",
            parse_key(F.col("number")).alias("number"),
            parse_key(F.col("page")).alias("page"),
            F.explode("ids").alias("image_id"),
        )
        .dropna()
        .distinct()
    )


def illustration_texts(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Return each catalogued illustration with its page's ``text``, null if the page is missing.

    Duplicate page numbers resolve to the first entry in the first file. File names are matched
    first, so only volumes with illustrations are decoded.
    """
    page_keys = ["identifier", "number", "page"]
    images = materialize(illustrations(catalogue))
    pages_by_volume = images.groupBy("identifier", "number").agg(
        F.collect_set("page").alias("plates")
    )
    matched_files = FileMatcher(distinct_identifiers(images)).match_names(
        files.select("file_name")
    )
    illustrated_volumes = materialize(
        with_volume_number(matched_files).join(
            pages_by_volume, ["identifier", "number"]
        )
    )
    illustrated_pages = explode_pages(
        join_file_content(illustrated_volumes, files)
    ).filter("array_contains(plates, page)")
    page_texts = earliest_rows(illustrated_pages, page_keys, ["file_name", "position"])
    return images.join(page_texts, page_keys, "left").select(
        *page_keys, "image_id", "text"
    )
