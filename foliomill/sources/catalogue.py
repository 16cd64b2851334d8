"""Book catalogue JSON I/O: one array of records per file, or one record per line in ``.jsonl``."""

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.errors import UnreadableCatalogueError
from foliomill.functions.expressions import let
from foliomill.schemas import CATALOGUE_SCHEMA
from foliomill.sources.filesystem import escape_glob, exists
from foliomill.sources.scratch import materialize

UNDECLARED_COLUMN = "undeclared"

_JSONL_FILE_PATTERN = r"\.jsonl(\.\w+)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def read_catalogue(
    spark: SparkSession, path: str, schema: StructType = CATALOGUE_SCHEMA
) -> DataFrame:
    """Eagerly read all records in the file or directory ``path``, raising if any is invalid.

    A ``.jsonl`` file has one record per line. Any other file must be exactly one array of records;
    ``[]`` is valid, but a blank file is not. Each record requires an ``identifier``.

    Fields in ``schema`` become typed columns. Extra fields are preserved, with their nesting and
    types, as a JSON object in the ``undeclared`` column, which is null if there are none.
    JSON arrays are not splittable, so a very large catalogue should be supplied as many files.
    """

    def raise_unreadable(reason: str) -> None:
        raise UnreadableCatalogueError(f"the catalogue {path} cannot be read: {reason}")

    if "identifier" not in schema.names:
        raise ValueError("the declared fields must include the identifier")
    if not exists(spark, path):
        raise_unreadable("it does not exist")
    source_file = F.col("_metadata.file_name").alias("_source")
    files_df, lines_df = (
        spark.read.text(
            escape_glob(path), wholetext=whole_text, recursiveFileLookup=True
        )
        for whole_text in (True, False)
    )
    text = F.ltrim("value", F.lit("\ufeff"))
    is_jsonl = F.col("_source").rlike(_JSONL_FILE_PATTERN)
    elements_df = _explode_json_arrays(
        files_df.select(source_file, text.alias("value")).filter(~is_jsonl)
    )
    jsonl_df = (
        lines_df.filter(text.rlike(r"\S"))
        .select(source_file, F.lit(True), text)
        .filter(is_jsonl)
    )
    records_df = materialize(_parse_records(elements_df.union(jsonl_df), schema))

    error_by_file = dict(records_df.groupBy("_source").agg(F.min("_problem")).collect())
    for name, error in sorted(error_by_file.items()):
        if error:
            raise_unreadable(f"{unquote(name)} {error}")
    file_names = sorted({uri.rpartition("/")[2] for uri in files_df.inputFiles()})
    if not file_names:
        raise_unreadable("it holds no file")
    if empty_files := [
        name
        for name in file_names
        if name not in error_by_file and ".jsonl" not in name
    ]:
        raise_unreadable(f"{unquote(empty_files[0])} is empty")
    return records_df.filter("_is_record").select(*schema.names, UNDECLARED_COLUMN)


def undeclared_fields(records_df: DataFrame) -> DataFrame:
    """Return ``(field, n_records)`` for each field not declared in the schema."""
    field_names = F.explode(F.json_object_keys(UNDECLARED_COLUMN)).alias("field")
    return (
        records_df.select(field_names)
        .groupBy("field")
        .agg(F.count("*").alias("n_records"))
    )


def write_catalogue(
    catalogue_df: DataFrame, path: str, records_per_file: int = 5000
) -> None:
    """Write JSON array files to the new directory ``path``. An empty catalogue becomes ``[]``."""
    # Sort within partitions so that records get the same file numbers when a task is retried.
    records_df = (
        catalogue_df.select(record_to_json(catalogue_df).alias("record"))
        .sortWithinPartitions("record")
        .withColumn(
            "file_no", F.expr(f"monotonically_increasing_id() DIV {records_per_file}")
        )
    )
    placeholder_df = catalogue_df.sparkSession.sql(
        "SELECT 0 AS file_no, NULL AS record"
    )
    (
        records_df.unionByName(placeholder_df)
        .groupBy("file_no")
        .agg(F.format_string("[%s]", F.array_join(F.collect_list("record"), ",")))
        .drop("file_no")
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def record_to_json(records_df: DataFrame) -> Column:
    """Serialize each row as a JSON object, merging undeclared fields back in at the top level."""
    declared_json = F.to_json(F.struct(*records_df.drop(UNDECLARED_COLUMN).columns))
    if UNDECLARED_COLUMN not in records_df.columns:
        return declared_json
    json_prefix = F.regexp_replace(declared_json, r"\}\z", ",")
    return F.coalesce(
        F.concat(json_prefix, F.substr(UNDECLARED_COLUMN, F.lit(2))), declared_json
    )


def _parse_single_json_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null on failure.

    ``from_json`` ignores trailing content. To detect it, the text is wrapped in an object ending in
    a random sentinel field. The input cannot forge it, and it is only parsed if it follows the value.
    """
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(f',"{sentinel}":1}}'))
    schema = f"value {data_type}, `{sentinel}` int, _malformed string"

    def extract_valid_value(parsed: Column) -> Column:
        return F.when(
            parsed[sentinel].isNotNull() & parsed["_malformed"].isNull(),
            parsed["value"],
        )

    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_valid_value)


def _explode_json_arrays(files_df: DataFrame) -> DataFrame:
    """Explode each file's JSON array into ``(_source, _is_record, _text)`` rows.

    A file with no elements gets one row, with ``_is_record`` false for ``[]`` and null otherwise.
    """
    arrays_df = files_df.select(
        "_source",
        _parse_single_json_value(F.col("value"), "array<string>").alias("records"),
    )
    return (
        arrays_df.withColumn("is_array", F.isnotnull("records"))
        .selectExpr(
            "_source", "is_array", "posexplode_outer(records) AS (place, _text)"
        )
        .selectExpr(
            "_source", "if(is_array, place IS NOT NULL, NULL) AS _is_record", "_text"
        )
    )


def _parse_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into columns, reporting any validation error in ``_problem``."""
    text = F.col("_text")
    fields = F.col("_fields")
    declared_names = F.lit(schema.names)
    extra_fields = F.map_filter(
        F.from_json(text, "map<string,variant>"),
        lambda name, _: ~F.array_contains(declared_names, name),
    )
    has_extra_fields = (
        F.size(F.array_except(F.json_object_keys(text), declared_names)) > 0
    )
    validation_error = (
        F.when(F.isnull("_is_record"), "is not exactly one JSON array")
        .when(~F.col("_is_record"), None)
        .when(
            fields.isNull(),
            "has a record that is malformed or not of the declared types",
        )
        .when(fields["identifier"].isNull(), "has a record without an identifier")
        .when(
            has_extra_fields & F.isnull(UNDECLARED_COLUMN),
            "has a record whose further fields are malformed",
        )
    )
    return (
        raw_df.withColumn(
            "_fields", _parse_single_json_value(text, f"struct<{schema.toDDL()}>")
        )
        .withColumn(
            UNDECLARED_COLUMN, F.when(has_extra_fields, F.to_json(extra_fields))
        )
        .withColumn("_problem", validation_error)
        .select("_source", "_problem", "_is_record", "_fields.*", UNDECLARED_COLUMN)
    )
