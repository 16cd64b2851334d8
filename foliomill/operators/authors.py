"""Entity resolution for author names.

Catalogue names have the form ``Surname, Forenames``, optionally followed by the full forenames in
brackets, life dates, or a note after a dash: ``MARSH, T. (Thomas) - Rev``.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.volumes import listed_values
from foliomill.operators.joins import join_lookup
from foliomill.sources.scratch import materialize

# Titles ignored when matching. "Mrs" is deliberately omitted: Mrs John Marsh is not John Marsh.
HONORIFICS = tuple(
    "bart capt captain col colonel dame dr esq hon miss mr prof professor rev revd reverend "
    "right rt sir".split()
)

# Accented Latin letters and their unaccented equivalents.
_ACCENTED_CHARS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter)[1:]
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)

_AUTHOR_KEY_COLUMNS = ["surname", "forenames", "note", "born"]


def resolve_authors(catalogue: DataFrame) -> DataFrame:
    """Return one row per name variant in ``authors``, with the person it resolves to.

    Matching ignores case, accents, punctuation and honorifics, and uses forenames, birth years and
    notes such as "the Younger". Initials are expanded, and missing birth years filled, only on a
    unique match. A variant with several matches stays separate and is flagged ``is_ambiguous``.

    ``person_id`` is a stable key, and ``person_name`` is the most complete, most frequent variant.
    ``n_books`` is the book count per variant and ``person_books`` the count per person.
    """
    book_authors = (
        catalogue.select(
            "identifier", F.explode(listed_values(F.col("authors"))).alias("name")
        )
        .filter(F.col("name") != "")
        .distinct()
    )
    variants = materialize(
        _parse_author_names(
            book_authors.groupBy("name").agg(F.count("*").alias("n_books"))
        )
    )
    person_key = F.when(F.col("surname") == "", F.col("name")).otherwise(
        F.concat_ws("|", *_AUTHOR_KEY_COLUMNS)
    )
    # Expand twice: once "John H." becomes "John Henry", "J. H." has one candidate instead of two.
    expanded = _expand_initials(materialize(_expand_initials(variants)))
    resolved = materialize(
        _fill_missing_birth_years(expanded).select(
            "name",
            F.md5(person_key).alias("person_id"),
            "n_books",
            "is_ambiguous",
            "fullness",
        )
    )
    sort_key = F.struct(-F.col("fullness"), -F.col("n_books"), "name")
    persons = (
        join_lookup(book_authors, resolved, ["name"])
        .groupBy("person_id")
        .agg(
            F.min_by("name", sort_key).alias("person_name"),
            F.count_distinct("identifier").alias("person_books"),
        )
    )
    return resolved.join(persons, "person_id").select(
        "name", "person_id", "person_name", "n_books", "person_books", "is_ambiguous"
    )


def _normalize_words(text: Column, stop_words: tuple[str, ...] = ()) -> Column:
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.array_join(F.filter(words, lambda word: ~word.isin(list(stop_words))), " ")


def _parse_author_names(variants: DataFrame) -> DataFrame:
    """Parse each name into the author key columns and a completeness score, ``fullness``."""
    unaccented = F.translate(F.lower("name"), _ACCENTED_CHARS, _UNACCENTED_CHARS)
    folded = F.col("folded")
    main_name = F.substring_index(folded, " - ", 1)
    given_names = F.split_part(main_name, F.lit(","), F.lit(2))
    bracketed = _normalize_words(
        F.regexp_extract(given_names, r"\(([^)]*)", 1), HONORIFICS
    )
    unbracketed = _normalize_words(F.substring_index(given_names, "(", 1), HONORIFICS)
    suffix = F.regexp_extract(folded, r"(?s)(?: - |,(?:(?! - )[^,])*+,)(.*)", 1)
    is_expansion = F.col("bracketed").substr(1, 1) == F.col("outside").substr(1, 1)
    note = F.concat_ws(" ", F.when(~is_expansion, F.col("bracketed")), suffix)
    return (
        variants.withColumn("folded", F.regexp_replace(unaccented, r"[\p{M}'’]", ""))
        .withColumns({"bracketed": bracketed, "outside": unbracketed})
        .select(
            "name",
            "n_books",
            _normalize_words(F.substring_index(main_name, ",", 1)).alias("surname"),
            F.when(is_expansion, F.col("bracketed"))
            .otherwise(F.col("outside"))
            .alias("forenames"),
            _normalize_words(note, HONORIFICS).alias("note"),
            F.regexp_extract(folded, "[0-9]{4}", 0).alias("born"),
        )
        .withColumn("fullness", F.length(F.concat("forenames", "born")))
    )


def _expand_initials(variants: DataFrame) -> DataFrame:
    """Expand abbreviated forenames when exactly one full name with the same surname matches.

    Each full name's abbreviations are generated as join keys, which avoids pairwise comparison.
    """
    names = F.split("forenames", " ")

    def abbreviate_from(start: Column) -> Column:
        parts = F.transform(
            names, lambda n, i: F.when(i < start, n).otherwise(n.substr(1, 1))
        )
        return F.array_join(parts, " ")

    abbreviations = F.transform(
        F.sequence(F.lit(0), F.size(names) - 1), abbreviate_from
    )
    candidates = variants.filter(F.col("forenames").rlike(r"\A\S{2}")).select(
        "surname",
        "note",
        F.col("forenames").alias("completion"),
        F.explode(abbreviations).alias("forenames"),
    )
    candidates = candidates.filter("forenames != completion")
    return _fill_from_unique_match(
        variants.withColumn("is_ambiguous", F.lit(False)), "forenames", candidates
    )


def _fill_missing_birth_years(variants: DataFrame) -> DataFrame:
    """Fill a missing birth year when matching names have exactly one distinct birth year."""
    candidates = variants.filter("born != ''").selectExpr(
        "surname", "forenames", "note", "born AS completion", "'' AS born"
    )
    return _fill_from_unique_match(variants, "born", candidates)


def _fill_from_unique_match(
    variants: DataFrame, column: str, candidates: DataFrame
) -> DataFrame:
    """Replace ``column`` with the ``completion`` of the matching ``candidates`` if it is unique."""
    join_keys = candidates.drop("completion").columns
    completion_bounds = candidates.groupBy(*join_keys).agg(
        F.min("completion").alias("least"), F.max("completion").alias("greatest")
    )
    is_unique = F.col("least") == F.col("greatest")
    return (
        variants.join(completion_bounds, join_keys, "left")
        .withColumns(
            {
                column: F.when(is_unique, F.col("least")).otherwise(F.col(column)),
                "is_ambiguous": F.col("is_ambiguous") | is_unique.eqNullSafe(False),
            }
        )
        .drop("least", "greatest")
    )
