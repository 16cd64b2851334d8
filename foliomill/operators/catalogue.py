"""Checks and summaries of the book catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foliomill.functions.numbers import floor_to_decade, parse_key, parse_year
from foliomill.functions.text import comparison_key
from foliomill.functions.volumes import size_or_zero
from foliomill.operators.books import (
    FileMatcher,
    distinct_identifiers,
    filter_non_empty_files,
    with_pages,
    with_volume_counts,
    with_volume_number,
)
from foliomill.operators.components import connected_components
from foliomill.operators.frames import compute_subtotals
from foliomill.operators.joins import join_lookup
from foliomill.sources.scratch import materialize

# Matches a year in a free-form date, with an optional two-digit end year, e.g. 1898-03.
_YEAR_RANGE_PATTERN = r"(?<![0-9])[0-9]{4}(?![0-9])(?:-[0-9]{2}(?![0-9]))?"


def profile_fields(catalogue: DataFrame) -> DataFrame:
    """Return the null, empty and non-empty counts and the maximum size of each field."""
    sizes = catalogue.select(
        *[
            F.when(
                F.isnotnull(field.name),
                (F.length if isinstance(field.dataType, StringType) else F.size)(
                    field.name
                ),
            ).alias(field.name)
            for field in catalogue.schema
        ]
    )
    profiles = [
        F.struct(
            F.lit(name).alias("field"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(F.col(name) == 0).alias("n_empty"),
            F.count_if(F.col(name) > 0).alias("n_filled"),
            F.max(name).cast("bigint").alias("max_size"),
        )
        for name in catalogue.columns
    ]
    return sizes.select(F.inline(F.array(*profiles)))


def check_dates(catalogue: DataFrame) -> DataFrame:
    """Parse the year range in each free-form ``datefield`` and check that ``date`` is within it."""

    def parse_start_year(year_range: Column) -> Column:
        return year_range.substr(1, 4).cast("int")

    def parse_end_year(year_range: Column) -> Column:
        last_digits = year_range.substr(-2, 2).cast("int")
        return parse_start_year(year_range) + F.pmod(
            last_digits - parse_start_year(year_range), F.lit(100)
        )

    year_ranges = F.regexp_extract_all("datefield", F.lit(_YEAR_RANGE_PATTERN), 0)
    date_text = F.coalesce("datefield", F.lit(""))
    is_in_range = parse_year(F.col("date")).between(
        F.col("first_year"), F.col("last_year")
    )
    return (
        catalogue.select("identifier", "date", "datefield")
        .distinct()
        .withColumns(
            {
                "first_year": F.array_min(F.transform(year_ranges, parse_start_year)),
                "last_year": F.array_max(F.transform(year_ranges, parse_end_year)),
                "is_open": date_text.rlike(r"[0-9]-\z"),
                "is_uncertain": date_text.rlike(r"[?\[\]]"),
            }
        )
        .withColumn("agrees", is_in_range)
    )


def volume_coverage(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the volumes listed as scanned in the catalogue with those that have a text file."""
    listed = (
        catalogue.select("identifier", F.explode(F.map_keys("pdf")).alias("key"))
        .select(
            "identifier",
            parse_key(F.col("key")).alias("number"),
            F.lit(False).alias("found"),
        )
        .dropna()
    )
    matches = FileMatcher(distinct_identifiers(catalogue)).match_names(
        filter_non_empty_files(files).select("file_name")
    )
    found = with_volume_number(matches).select(
        "identifier", "number", F.lit(True).alias("found")
    )
    status = (
        F.when(F.bool_and("found"), "not_listed")
        .when(F.bool_or("found"), "both")
        .otherwise("text_missing")
    )
    return (
        listed.unionByName(found)
        .groupBy("identifier", "number")
        .agg(F.count_if("found").alias("n_files"), status.alias("status"))
    )


def author_holdings(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate book counts, volume counts and years per personal or corporate author and role.

    Spelling variants of a name are not merged.
    """
    records = with_volume_counts(catalogue, files)
    roles_by_kind = F.create_map(
        F.lit("person"), "authors", F.lit("corporate"), "corporate"
    )
    book_keys = ["identifier", "number_of_volumes"]
    author_keys = ["name_kind", "role", "name"]
    year = parse_year(F.col("date"))
    return (
        records.select(
            *book_keys, "date", F.explode(roles_by_kind).alias("name_kind", "roles")
        )
        .select("*", F.explode("roles").alias("role", "names"))
        .withColumn("name", F.explode("names"))
        .filter(F.col("name") != "")
        .groupBy(*author_keys, *book_keys)
        .agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"))
        .groupBy(*author_keys)
        .agg(
            F.count("*").alias("n_books"),
            F.sum("number_of_volumes").alias("n_volumes"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def holdings_by_decade_and_place(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Count books, volumes, pages and characters per decade and place, with all subtotals."""
    books = catalogue.groupBy("identifier").agg(
        floor_to_decade(F.min(parse_year(F.col("date")))).alias("decade"),
        F.min(F.nullif("place", F.lit(""))).alias("place"),
    )
    # Compute the per-file counts first to keep the text out of the join.
    file_sizes = with_pages(filter_non_empty_files(files)).select(
        "file_name",
        F.lit(1).alias("n_volumes"),
        size_or_zero(F.col("text_lines")).alias("n_pages"),
        F.length(F.array_join("text_lines.text", "")).alias("n_characters"),
    )
    measures = ["n_books", "n_volumes", "n_pages", "n_characters"]
    sums = (
        books.withColumn("n_books", F.lit(1))
        .unionByName(
            FileMatcher(books).match_names(file_sizes), allowMissingColumns=True
        )
        .groupBy("decade", "place")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    grouping_sets = {
        "both": ["decade", "place"],
        "decade": ["decade"],
        "place": ["place"],
        "all": [],
    }
    return compute_subtotals(sums, grouping_sets).fillna(0, measures)


def related_book_groups(catalogue: DataFrame) -> DataFrame:
    """Transitively group books that share a shelfmark or are editions of the same work.

    Editions have the same main title and first creator, ignoring case and punctuation. Each
    group's ID is its smallest identifier.
    """
    work_key = F.concat(
        F.lit("work "),
        comparison_key(F.get("title", 0)),
        F.lit(" by "),
        comparison_key(F.get(F.col("authors")["creator"], 0)),
    )
    shelfmark_keys = F.transform(
        F.coalesce(F.array_remove("shelfmarks", ""), F.array()),
        lambda shelfmark: F.concat(F.lit("shelf "), shelfmark),
    )
    match_key = F.explode(F.array_append(shelfmark_keys, work_key)).alias("tie")
    book_match_keys = materialize(catalogue.select("identifier", match_key).dropna())
    # Link books that share a key to a single hub book to avoid generating all pairwise edges.
    hubs = (
        book_match_keys.groupBy("tie")
        .agg(F.min("identifier").alias("hub"), F.max("identifier").alias("last"))
        .filter("hub != last")
        .drop("last")
    )
    edges = join_lookup(book_match_keys, materialize(hubs), ["tie"]).selectExpr(
        "hub AS a", "identifier AS b"
    )
    members = connected_components(edges).withColumnRenamed("node", "identifier")
    groups = members.groupBy("component").agg(
        F.min("identifier").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        distinct_identifiers(catalogue)
        .join(
            join_lookup(members, materialize(groups), ["component"]),
            "identifier",
            "left",
        )
        .selectExpr(
            "identifier",
            "coalesce(group_id, identifier) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
