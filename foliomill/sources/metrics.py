"""I/O for the ten-column metrics table, as Parquet or as pandas-style CSV with an index column."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.errors import InputError
from foliomill.functions.numbers import finite, parse_count, parse_decimal
from foliomill.schemas import (
    ACCURACY_COLUMN,
    METRIC_COLUMNS,
    METRICS_SCHEMA,
    STRING,
    build_schema,
)
from foliomill.sources.filesystem import escape_glob, iter_hidden_entries
from foliomill.sources.tables import replace_table

MAX_FILES = 5000

# The first column of an export is the unnamed row index.
_CSV_HEADER = ("", *METRICS_SCHEMA.names)


def write_metrics(
    metrics_df: DataFrame, path: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Overwrite ``path`` with the ten schema columns in at most ``max_files`` Parquet files."""
    return replace_table(metrics_df.to(METRICS_SCHEMA).coalesce(max_files), path)


def read_metrics_csv(
    spark: SparkSession, path: str, keep_index: bool = False, multiline: bool = False
) -> DataFrame:
    """Read CSV exports from the file or folder ``path`` into a typed metrics DataFrame.

    Empty, missing or malformed fields become null and the rest of the row is kept. With
    ``keep_index``, the unnamed first column is returned as ``row_index``. ``multiline`` allows line
    breaks in quoted names, but limits parallelism to one task per file.

    Spark skips files whose names start with ``_`` or ``.``. To avoid silent data loss, finding such
    an export alongside the others raises ``InputError``.
    """
    string_schema = build_schema(**dict.fromkeys(_CSV_HEADER, STRING))
    reader = spark.read.options(header=True, escape='"', recursiveFileLookup=True)
    raw_df = reader.csv(escape_glob(path), string_schema, multiLine=multiline)
    _check_no_hidden_exports(spark, path, raw_df.inputFiles())
    renamed_df = raw_df.toDF("row_index", *METRICS_SCHEMA.names)
    parsed = {name: parse_count(F.col(name)) for name in ("row_index", *METRIC_COLUMNS)}
    parsed[ACCURACY_COLUMN] = parse_decimal(F.col(ACCURACY_COLUMN), "float")
    df = renamed_df.withColumns(parsed).withColumn(
        ACCURACY_COLUMN, finite(F.col(ACCURACY_COLUMN))
    )
    return df if keep_index else df.drop("row_index")


def write_metrics_csv(indexed_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a CSV export of metrics that include a ``row_index`` column.

    Each file has a header. Null and non-finite values are written as empty fields.
    """
    export_df = indexed_df.withColumn(ACCURACY_COLUMN, finite(F.col(ACCURACY_COLUMN)))
    export_df.select("row_index", *METRICS_SCHEMA.names).toDF(*_CSV_HEADER).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _check_no_hidden_exports(
    spark: SparkSession, path: str, input_uris: list[str]
) -> None:
    is_file = [unquote(uri).rpartition("/")[2] for uri in input_uris] == [
        path.rpartition("/")[2]
    ]
    folders = (
        set() if is_file else {unquote(uri).rpartition("/")[0] for uri in input_uris}
    )
    for folder in folders | {path}:
        for entry, is_folder in iter_hidden_entries(spark, folder, levels=1):
            # Names starting with "._" are AppleDouble metadata files, not exports.
            if not is_folder and entry.endswith(".csv") and "/._" not in entry:
                raise InputError(f"rename the export {entry}: it is hidden from Spark")
