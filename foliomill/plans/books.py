"""Queries over the book collection: its catalogue, its volume files and the lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.functions.paths import base_name, folder_of
from foliomill.functions.volumes import size_or_zero, image_ids, listed_values
from foliomill.jobs.books import BookStore, ingest_books
from foliomill.jobs.search import SearchIndex
from foliomill.models import dating, illustrations, topics
from foliomill.operators import (
    authors,
    books,
    catalogue,
    corrections,
    pages,
    sketches,
    words,
)
from foliomill.operators.joins import join_lookup
from foliomill.operators.leaves import flatten_json
from foliomill.schemas import CATALOGUE_SCHEMA, STRING, build_schema
from foliomill.session import get_parallelism
from foliomill.sources import catalogue as catalogue_files
from foliomill.sources import file_trees, keyed
from foliomill.sources.scratch import materialize, scratch_folder
from foliomill.sources.tables import read_table, replace_table
from foliomill.sources.unpacking import unpack_files


def _read_catalogue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_catalogue")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "volume_files")


def _read_catalogue_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_catalogue_table(spark, data_dir), _files(spark, data_dir)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.book_pages(*_read_catalogue_and_files(spark, data_dir))


def _read_pages_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_pages(spark, data_dir), read_table(spark, data_dir, "lexicon")


def _export_catalogue_json(spark: SparkSession, data_dir: str) -> str:
    path = f"{scratch_folder(spark, 'catalogue')}/json"
    catalogue_files.write_catalogue(_read_catalogue_table(spark, data_dir), path)
    return path


def _build_store_from_files(
    spark: SparkSession, data_dir: str, schema: StructType = CATALOGUE_SCHEMA
) -> BookStore:
    output_dir = scratch_folder(spark, "books")
    text_dir = unpack_files(_files(spark, data_dir))
    ingest_books(
        spark,
        _export_catalogue_json(spark, data_dir),
        text_dir,
        output_dir,
        schema=schema,
    )
    return BookStore(spark, output_dir)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all catalogue fields from JSON files, serializing map columns as JSON strings."""
    records = catalogue_files.read_catalogue(
        spark, _export_catalogue_json(spark, data_dir)
    )
    map_cols = ("authors", "corporate", "pdf", "imgs")
    return records.withColumns({name: F.to_json(name) for name in map_cols}).select(
        *CATALOGUE_SCHEMA.names
    )


def read_volume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages of every unpacked volume file, including files with no catalogue record."""
    files = file_trees.read_volume_files(spark, unpack_files(_files(spark, data_dir)))
    path = F.col("file_name")
    return books.with_pages(files).select(
        folder_of(path).alias("shard"), base_name(path).alias("base_name"), "text_lines"
    )


def with_volume_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the volume number from each file name."""
    return books.with_volume_number(
        read_table(spark, data_dir, "volume_files").select("file_name")
    )


def match_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match files to catalogue records, returning each file's volume number and page count."""
    n_pages = size_or_zero(F.col("text_lines")).alias("n_pages")
    volumes = books.match_volumes(*_read_catalogue_and_files(spark, data_dir))
    return volumes.select("identifier", "file_name", "number", n_pages)


def with_volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the volumes for each catalogue record."""
    records = books.with_volume_counts(*_read_catalogue_and_files(spark, data_dir))
    return records.select("identifier", "number_of_volumes")


def book_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the collection from JSON and text files and return a summary of each stored record."""
    return (
        _build_store_from_files(spark, data_dir)
        .books()
        .select(
            "identifier",
            "title",
            "publisher",
            "date",
            "shelfmarks",
            size_or_zero(listed_values(F.col("authors"))).alias("n_author_names"),
            size_or_zero(F.col("pdf")).alias("n_pdfs"),
            size_or_zero(image_ids(F.col("imgs"))).alias("n_images"),
            "number_of_volumes",
        )
    )


def book_ingest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the collection from JSON and text files and return the stored volumes."""
    return _build_store_from_files(spark, data_dir).volumes().drop("file_name")


def book_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of books and volumes that ingestion produces."""
    return books.ingest_report(with_volume_counts(spark, data_dir))


def book_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs that would cause data loss, duplicates or failures during ingestion."""
    return books.find_ingest_problems(*_read_catalogue_and_files(spark, data_dir))


def book_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested book in the stored tables."""
    store = BookStore(spark, scratch_folder(spark, "books"))
    store.load(*_read_catalogue_and_files(spark, data_dir))
    return store.answer(read_table(spark, data_dir, "lookup_requests"))


def lookup_by_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the records of all requested books from a table bucketed by identifier."""
    table_path = f"{scratch_folder(spark, 'books')}/records"
    keyed.bucket_by_identifier(
        _read_catalogue_table(spark, data_dir), table_path, get_parallelism(spark)
    )
    requested_ids = materialize(
        books.distinct_identifiers(read_table(spark, data_dir, "lookup_requests"))
    )
    records = keyed.lookup_by_identifier(spark, table_path, requested_ids)
    return records.select("identifier", "title", "publisher", "date")


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all catalogue updates and return the resulting records."""
    records, files = _read_catalogue_and_files(spark, data_dir)
    store = BookStore(spark, scratch_folder(spark, "books"))
    store.load(records, files)
    store.merge(read_table(spark, data_dir, "catalogue_updates"), files)
    publication_cols = ["title", "publisher", "edition", "place", "date"]
    merged = join_lookup(store.books(), store.updates(), ["identifier"], "left")
    return merged.select(
        "identifier", *publication_cols, "number_of_volumes", "update_id"
    )


def catalogue_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalogue with an identifier-only schema and list every stored value by path."""
    records = _build_store_from_files(
        spark, data_dir, build_schema(identifier=STRING)
    ).books()
    flattened = flatten_json(
        records, "identifier", catalogue_files.record_to_json(records)
    )
    return flattened.groupBy(*flattened.columns).agg(F.count("*").alias("n_records"))


def catalogue_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each catalogue field."""
    return catalogue.profile_fields(_read_catalogue_table(spark, data_dir))


def catalogue_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form dates into year ranges and validate them against the catalogue year."""
    return catalogue.check_dates(_read_catalogue_table(spark, data_dir))


def volume_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the volumes listed as scanned with the available text files."""
    return catalogue.volume_coverage(*_read_catalogue_and_files(spark, data_dir))


def author_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise books, volumes and publication years per personal or corporate author."""
    return catalogue.author_holdings(*_read_catalogue_and_files(spark, data_dir))


def author_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author name variant to a canonical author."""
    return authors.resolve_authors(_read_catalogue_table(spark, data_dir))


def holdings_by_decade_and_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection size by decade and place of publication."""
    return catalogue.holdings_by_decade_and_place(
        *_read_catalogue_and_files(spark, data_dir)
    )


def related_book_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books that are bound together or are editions of the same work."""
    return catalogue.related_book_groups(_read_catalogue_table(spark, data_dir))


def book_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of all pages, each with its book's year."""
    return replace_table(
        _read_pages(spark, data_dir), f"{scratch_folder(spark, 'books')}/pages"
    )


def volume_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume's full text as a single string."""
    volumes = books.with_full_text(
        books.match_volumes(*_read_catalogue_and_files(spark, data_dir))
    )
    return volumes.select("identifier", "number", "text_full")


def volume_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each volume for blank, missing, duplicate and out-of-order pages."""
    return pages.page_audit(*_read_catalogue_and_files(spark, data_dir))


def illustration_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page text for each catalogued illustration."""
    return pages.illustration_texts(*_read_catalogue_and_files(spark, data_dir))


def book_ocr_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of unknown words in each volume."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return words.volume_ocr_quality(
        *_read_catalogue_and_files(spark, data_dir), lexicon
    )


def ocr_misreading_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely correction in the lexicon for each unknown word."""
    return words.misreading_candidates(*_read_pages_and_lexicon(spark, data_dir))


def ocr_letter_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count OCR substitutions, deletions and insertions by letter."""
    return words.letter_confusions(ocr_misreading_candidates(spark, data_dir))


def keyword_in_context(
    spark: SparkSession, data_dir: str, keyword: str = "engine"
) -> DataFrame:
    """Return each occurrence of ``keyword`` in the books with its surrounding words."""
    return words.keyword_in_context(
        *_read_catalogue_and_files(spark, data_dir), keyword
    )


def book_search_index(
    spark: SparkSession, data_dir: str, query: str = "Engine, engines"
) -> DataFrame:
    """Build a full-text index of the books and use it to score their relevance to ``query``."""
    index = SearchIndex(spark, scratch_folder(spark, "index"))
    index.replace(_read_pages(spark, data_dir))
    return index.search(query)


def corrected_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of all pages with unambiguous OCR errors corrected."""
    corrected = corrections.correct_pages(*_read_pages_and_lexicon(spark, data_dir))
    return replace_table(corrected, f"{scratch_folder(spark, 'books')}/corrected")


def word_trends_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each known word per decade."""
    return words.word_trends(*_read_pages_and_lexicon(spark, data_dir))


def approx_vocabulary_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much OCR errors inflate each decade's distinct word count."""
    return sketches.vocabulary_by_decade(*_read_pages_and_lexicon(spark, data_dir))


def approx_frequent_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent OCR errors in the books, using approximate counts."""
    return sketches.frequent_unknown_words(*_read_pages_and_lexicon(spark, data_dir))


def book_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's year using a model trained on the vocabulary of dated books."""
    return dating.estimate_years(_read_pages(spark, data_dir))


def illustrated_page_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page is illustrated, training on books with image lists."""
    return illustrations.score_illustrated_pages(
        *_read_catalogue_and_files(spark, data_dir)
    )


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the collection's topics and each book's topic distribution."""
    return topics.extract_book_topics(*_read_pages_and_lexicon(spark, data_dir))
