"""Match a book catalogue to the text files of its volumes.

A non-empty file belongs to a book when its folder is the first four characters of the book's
identifier and its base name starts with the identifier. ``files`` are ``(file_name, content)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.expressions import matching_condition_names
from foliomill.functions.numbers import total
from foliomill.functions.paths import base_name, folder_of
from foliomill.functions.volumes import decode_pages, full_text, volume_number
from foliomill.operators.frames import latest_rows, with_pushdown_barrier
from foliomill.operators.joins import join_lookup, bloom_filter_rows, salted_join
from foliomill.operators.sizes import estimate_total_bytes
from foliomill.schemas import VOLUMES_SCHEMA
from foliomill.session import get_broadcast_limit, get_parallelism
from foliomill.sources.scratch import materialize

_FOLDER_PREFIX_LENGTH = 4
_COPIES_PER_CHUNK = 100


class FileMatcher:
    """Joins files to ``books``, a table with one row per identifier and any additional columns.

    Comparing each file name with every identifier in its folder would be quadratic. Instead, each
    name is exploded into one prefix per distinct identifier length, which allows an equi-join.
    ``extra_aggs`` are named aggregates computed in the same pass that estimates the table's size.
    """

    def __init__(self, books: DataFrame, **extra_aggs: Column):
        self._books = materialize(books)
        self._facts = self._books.agg(
            estimate_total_bytes(self._books).alias("n_bytes"),
            F.collect_set(F.length("identifier")).alias("lengths"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        ).first()
        self._fits_broadcast = self._facts.n_bytes <= get_broadcast_limit(
            books.sparkSession
        )

    def match_names(self, files: DataFrame, any_folder: bool = False) -> DataFrame:
        """Join each row of ``files`` to its books by ``file_name``. The rows should be narrow."""
        path = F.col("file_name")
        lengths = F.lit(sorted(self._facts.lengths)).cast("array<int>")
        prefixes = (
            files.withColumn("_length", F.explode(lengths))
            .withColumn("identifier", F.left(base_name(path), "_length"))
            .filter(F.length("identifier") == F.col("_length"))
            .drop("_length")
        )
        if not any_folder:
            prefixes = prefixes.filter(_is_in_book_folder())
        if self._fits_broadcast:
            return prefixes.join(F.broadcast(self._books), "identifier")
        return salted_join(materialize(prefixes), self._books, ["identifier"])

    def match(self, files: DataFrame) -> DataFrame:
        """Return one row per book and matching file, with the columns of both.

        The text is not shuffled if the books can be broadcast. Otherwise the names are matched
        first, and the text of the matched files is shuffled once, evenly, by file name. Jobs that
        can reduce each file independently should do that first, then use :meth:`match_names`.
        """
        if self._fits_broadcast:
            return self.match_names(filter_non_empty_files(files))
        return join_file_content(
            materialize(self.match_names(files.select("file_name"))), files
        )


class VolumeMatcher(FileMatcher):
    """Matches ``catalogue`` records to their volumes. Duplicate records yield duplicate volumes."""

    def __init__(self, catalogue: DataFrame):
        count_aggs = {
            "n_records": total("n_records"),
            "most_repeats": F.max("n_records"),
        }
        super().__init__(record_counts(catalogue), **count_aggs)
        self._catalogue = catalogue
        self.n_records: int = self._facts.n_records

    def decode(self, files: DataFrame) -> DataFrame:
        """Return a row with ``number`` and ``text_lines`` per distinct book and matching file."""
        matched = self.match(files.select("file_name", "content"))
        return with_pages(with_volume_number(matched))

    def volumes(self, decoded: DataFrame) -> DataFrame:
        """Return ``(identifier, number, text_lines, file_name)`` per record and decoded file."""
        chunks = decoded.selectExpr(
            "*", f"explode(sequence(1, n_records, {_COPIES_PER_CHUNK})) AS lot"
        )
        # Replicate heavily duplicated records in chunks across many tasks to avoid skew.
        if (self._facts.most_repeats or 0) > _COPIES_PER_CHUNK:
            chunks = chunks.repartition(
                get_parallelism(decoded.sparkSession), "file_name", "lot"
            )
        copy_index = F.expr(
            f"explode(sequence(lot, least(lot + {_COPIES_PER_CHUNK - 1}, n_records)))"
        )
        return chunks.withColumn("copy", copy_index).select(*VOLUMES_SCHEMA.names)

    def counted(self, matches: DataFrame) -> DataFrame:
        """Add ``number_of_volumes`` to the catalogue, given one row per book and matching file."""
        counts = matches.groupBy("identifier").agg(
            F.count("*").alias("number_of_volumes")
        )
        # The counts table is no larger than the books table, so the same broadcast check applies.
        if self._fits_broadcast:
            records = self._catalogue.join(F.broadcast(counts), "identifier", "left")
        else:
            records = salted_join(self._catalogue, counts, ["identifier"], "left")
        return records.fillna(0, ["number_of_volumes"])


def join_file_content(matches: DataFrame, files: DataFrame) -> DataFrame:
    """Join materialized ``matches`` to their non-empty files, pruning others before the shuffle."""
    return bloom_filter_rows(filter_non_empty_files(files), matches, "file_name").join(
        matches, "file_name"
    )


def _book_folder() -> Column:
    return F.substring("identifier", 1, _FOLDER_PREFIX_LENGTH)


def _is_in_book_folder() -> Column:
    return folder_of(F.col("file_name")) == _book_folder()


def filter_non_empty_files(files: DataFrame) -> DataFrame:
    """Drop empty files, using ``n_bytes`` when available to avoid reading their content."""
    return files.filter(
        "n_bytes > 0" if "n_bytes" in files.columns else "content != ''"
    )


def distinct_identifiers(catalogue: DataFrame) -> DataFrame:
    """Return the catalogue's distinct identifiers."""
    return catalogue.select("identifier").distinct()


def record_counts(catalogue: DataFrame) -> DataFrame:
    """Count the records per identifier, returning ``(identifier, n_records)``."""
    return catalogue.groupBy("identifier").agg(F.count("*").alias("n_records"))


def with_volume_number(files: DataFrame) -> DataFrame:
    """Add ``number``, the volume number in the file's name; 0 for an unnumbered volume."""
    return files.withColumn("number", volume_number(base_name(F.col("file_name"))))


def with_pages(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its decoded pages in ``text_lines``, or null if decoding fails."""
    decoded = files.withColumn("text_lines", decode_pages(F.col("content"))).drop(
        "content"
    )
    return with_pushdown_barrier(decoded, "text_lines")


def with_full_text(volumes: DataFrame) -> DataFrame:
    """Add ``text_full``, the volume's full text with whitespace collapsed to single spaces."""
    return volumes.withColumn("text_full", full_text(F.col("text_lines")))


def match_volumes(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``(identifier, number, text_lines, file_name)`` per record and matching file.

    Duplicate records yield duplicate volumes, but each volume is decoded only once.
    """
    matcher = VolumeMatcher(catalogue)
    return matcher.volumes(matcher.decode(files))


def with_volume_counts(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``number_of_volumes``, the count of matching non-empty files, decodable or not."""
    matcher = VolumeMatcher(catalogue)
    return matcher.counted(
        matcher.match_names(filter_non_empty_files(files).select("file_name"))
    )


def ingest_report(books: DataFrame) -> DataFrame:
    """Aggregate records with ``number_of_volumes`` into one ``(n_books, n_volumes)`` row."""
    return books.agg(
        F.count("*").alias("n_books"), total("number_of_volumes").alias("n_volumes")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per book by ``updated_at``, breaking ties by arrival order."""
    return latest_rows(updates, ["identifier"], ["updated_at", "update_id"])


def apply_updates(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, each replacing or removing all existing records of its book.

    ``changes`` is a materialized result of :func:`latest_updates`. ``update_id`` identifies the
    update that produced a record.
    """
    unchanged = join_lookup(
        records, changes.select("identifier"), ["identifier"], "anti"
    )
    upserts = changes.filter(~F.col("is_deleted")).drop("is_deleted")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def find_ingest_problems(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``(problem, subject)`` for issues that would drop or duplicate data or fail a load."""
    books = record_counts(catalogue)
    file_flags = materialize(
        files.select(
            "file_name",
            (F.col("content") == "").alias("is_empty"),
            decode_pages(F.col("content")).isNull().alias("is_undecodable"),
        )
    )
    file_names = file_flags.filter(~F.col("is_empty")).select("file_name")
    prefix_matches = FileMatcher(books).match_names(file_names, any_folder=True)
    return _find_book_problems(
        books, prefix_matches.filter(_is_in_book_folder())
    ).unionByName(_find_file_problems(file_flags, prefix_matches))


def _find_book_problems(books: DataFrame, matches: DataFrame) -> DataFrame:
    max_files_per_volume = (
        with_volume_number(matches)
        .groupBy("identifier", "number")
        .count()
        .groupBy("identifier")
        .agg(F.max("count").alias("files_per_number"))
    )
    problems = {
        "bad_identifier": ~F.col("identifier").rlike(r"\A[0-9]{9}\z"),
        "repeated_identifier": F.col("n_records") > 1,
        "no_files": F.isnull("files_per_number"),
        "repeated_number": F.col("files_per_number") > 1,
    }
    return books.join(max_files_per_volume, "identifier", "left").select(
        F.explode(matching_condition_names(problems)).alias("problem"),
        F.col("identifier").alias("subject"),
    )


def _find_file_problems(file_flags: DataFrame, prefix_matches: DataFrame) -> DataFrame:
    match_counts = prefix_matches.groupBy("file_name").agg(
        F.count_if(_is_in_book_folder()).alias("owners"),
        F.count_if(F.col("identifier") != "").alias("namesakes"),
    )
    problems = {
        "empty_file": F.col("is_empty"),
        "wrong_folder": F.expr("owners = 0 AND namesakes > 0"),
        "orphan_file": F.expr("owners = 0 AND namesakes = 0 AND NOT is_empty"),
        "shared_file": F.expr("owners > 1"),
        "undecodable_file": F.expr("owners > 0 AND is_undecodable"),
    }
    return (
        file_flags.join(match_counts, "file_name", "left")
        .fillna(0, ["owners", "namesakes"])
        .select(F.explode(matching_condition_names(problems)), "file_name")
        .toDF("problem", "subject")
    )
