"""Parquet table I/O. Each input table is a file or folder ``<name>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foliomill.schemas import TABLE_SCHEMAS
from foliomill.sources.filesystem import escape_glob


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read ``paths`` without glob expansion. Return an empty DataFrame if no paths are given."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return read_parquet(spark, TABLE_SCHEMAS[name], f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the input table ``name`` as a stream that picks up new Parquet files."""
    # The file stream source rejects a plain path to a single file, but accepts a glob matching it.
    pattern = f"{escape_glob(str(data_dir))}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet folder ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)
