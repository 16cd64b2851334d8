"""Licence detection in pure Spark SQL by matching hashes of normalised text.

Normalisation lowercases the text, standardises spelling, and removes punctuation, whitespace, list
markers and copyright lines. A passage must match a known text in full, so modified clauses and
passing mentions never match. A document's candidate passages are its full text, each paragraph
(such as a header comment) and each line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.columns import text_or_empty
from foliomill.llm.license_texts import iter_license_variants
from foliomill.operators.frames import with_pushdown_barrier, create_literal_df
from foliomill.operators.joins import join_lookup
from foliomill.sources.filesystem import escape_glob
from foliomill.sources.scratch import materialize

# Maps spelling variants to their canonical form, based on the SPDX matching guidelines.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_DECORATION = r"[^\p{L}\p{N}\n(©]*+"
# Require a symbol, year or placeholder, since wrapped prose can also start a line with "copyright".
_COPYRIGHT = (
    r"(?:copyright:?\h*+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\)\h*+(?:copyright|[0-9]{4}))"
)
_RIGHTS_LINE = rf"\n{_DECORATION}all rights reserved{_DECORATION}(?=\n|\z)"
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\S)"
_IGNORED = rf"\n{_DECORATION}(?:{_COPYRIGHT}[^\n]*+(?:{_RIGHTS_LINE})?|{_LIST_MARKER})"
_PARAGRAPH_MARK = "\f"


def get_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(license, text)`` rows. Append rows to detect other licences."""
    return create_literal_df(
        spark, iter_license_variants(), "license string, text string"
    )


def read_known_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(license, text)`` rows from a folder of full licence texts, such as the SPDX list.

    The file name, without ``.txt``, is used as the licence name.
    """
    files_df = spark.read.format("binaryFile").load(escape_glob(folder))
    name = F.regexp_replace(F.substring_index("path", "/", -1), r"\.txt\z", "")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files_df.select(name.alias("license"), text.alias("text"))


def canonical(text: Column) -> Column:
    """Normalise a whole text to its canonical form."""
    return _strip_breaks(_normalise_with_breaks(text))


def find_license_matches(
    docs: DataFrame, known_licenses: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``(key, scope, license)`` for each passage matching a known ``(license, text)`` row.

    ``scope`` is the largest unit the passage spans: text, paragraph or line. Known texts with a
    null name or no alphanumeric content are ignored. A text with several names matches them all.
    """
    forms_df = known_licenses.select(
        "license", canonical(text_or_empty("text")).alias("form")
    )
    digests_df = materialize(
        with_pushdown_barrier(forms_df, "form")
        .filter("license IS NOT NULL AND form != ''")
        .groupBy(
            F.sha2("form", 256).alias("digest"), F.octet_length("form").alias("size")
        )
        .agg(F.collect_set("license").alias("licenses"))
    )
    # Safe to collect: distinct sizes sum to at most the known texts' length, so there are few.
    sizes = [row.size for row in digests_df.select("size").distinct().collect()]
    passages_df = _split_passages(docs, key, text).filter(
        F.octet_length("form").isin(sizes)
    )
    hashed_df = passages_df.select("key", "scope", F.sha2("form", 256).alias("digest"))
    return join_lookup(hashed_df, digests_df.drop("size"), ["digest"]).select(
        F.col("key").alias(key), "scope", F.explode("licenses").alias("license")
    )


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``(key, licenses, is_license_text)`` per row; the flag marks a full-text match.

    ``licenses`` is sorted, and empty for a null or empty text. A full-text match takes precedence
    over notices quoted within that text. Rows with the same key, including null, are treated as
    parts of one document and share a result. Other columns are ignored.
    """
    texts_df = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts_df = texts_df.select(
        F.struct("key", F.xxhash64("text")).alias("part"), "text"
    )
    full_matches = F.collect_set(F.when(F.col("scope") == "text", F.col("license")))
    has_full_match = F.array_size(full_matches) > 0
    part_licenses = F.when(has_full_match, full_matches).otherwise(
        F.collect_set("license")
    )
    matches_df = materialize(
        find_license_matches(parts_df, known_licenses, "part")
        .groupBy("part")
        .agg(part_licenses.alias("stated"), has_full_match.alias("is_whole"))
        .select("part.key", "is_whole", F.explode("stated").alias("license"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.bool_or("is_whole").alias("is_license_text"),
        )
    )
    return join_lookup(texts_df.select("key"), matches_df, ["key"], "left").select(
        F.col("key").alias(key),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("is_license_text", F.lit(False)).alias("is_license_text"),
    )


def _split_passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Normalise each text once, then split it into ``(key, scope, form)`` passages."""
    normalised_df = docs.select(
        F.col(key).alias("key"),
        _normalise_with_breaks(text_or_empty(text)).alias("marked"),
    )

    def to_subpassages(scope: str, forms: Column) -> Column:
        multipart = F.filter(
            F.array(F.array_remove(forms, "")), lambda parts: F.size(parts) > 1
        )
        return F.transform(F.flatten(multipart), lambda form: to_passage(scope, form))

    def to_passage(scope: str, form: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), form.alias("form"))

    paragraphs = F.split("marked", _PARAGRAPH_MARK)
    passages = F.concat(
        F.array(to_passage("text", _strip_breaks(F.col("marked")))),
        to_subpassages("paragraph", F.transform(paragraphs, _strip_breaks)),
        F.flatten(
            F.transform(paragraphs, lambda x: to_subpassages("line", F.split(x, "\n")))
        ),
    )
    return with_pushdown_barrier(normalised_df, "marked").select(
        "key", F.inline(passages)
    )


def _normalise_with_breaks(text: Column) -> Column:
    """Normalise to alphanumerics, delimiting lines by line feed and paragraphs by form feed."""
    lowered = F.concat(F.lit("\n"), F.lower(text))
    marked = F.regexp_replace(lowered, r"\n[ \t\r]*+(?=\n)", f"\n{_PARAGRAPH_MARK}")
    normalised = F.regexp_replace(marked, _IGNORED, "\n")
    for variant, replacement in SPELLING_VARIANTS.items():
        normalised = F.replace(normalised, F.lit(variant), F.lit(replacement))
    return F.regexp_replace(normalised, rf"[^\p{{L}}\p{{N}}\n{_PARAGRAPH_MARK}]++", "")


def _strip_breaks(marked: Column) -> Column:
    return F.replace(F.replace(marked, F.lit("\n")), F.lit(_PARAGRAPH_MARK))
