"""Test data builders. All generated pages, books and names are synthetic."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from foliomill.operators.frames import create_literal_df
from foliomill.operators.headers import STANDARD_LABELS
from foliomill.schemas import METRIC_COLUMNS, TABLE_SCHEMAS
from foliomill.session import BROADCAST_LIMIT_KEY, IN_MEMORY_LIMIT_KEY

DEFAULT_SETTINGS_VALUES = (1200, 91.5, 40, 200, 25, 4000, 6000, 300, 400)

# Lower the size thresholds so that small test tables exercise the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_KEY: "0",
    IN_MEMORY_LIMIT_KEY: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def utc_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_settings_text(
    source: str | None = "scans/reel1/1.tif", **metrics: object
) -> str:
    """Build an OCR settings block from ``DEFAULT_SETTINGS_VALUES``, overridden by ``metrics``."""
    values = dict(zip(METRIC_COLUMNS, DEFAULT_SETTINGS_VALUES)) | metrics
    lines = [
        f"{label}: {value}" for label, value in zip(STANDARD_LABELS, values.values())
    ]
    lines[1] += "%"
    return "\n".join(lines if source is None else [*lines, f"source-image: {source}"])


def make_ocr_step(settings: str | None, software: str = "") -> str:
    """Build an OCR step element, omitting the settings block if ``settings`` is None."""
    settings_xml = f"<processingStepSettings>{settings}</processingStepSettings>"
    return f"<ocrProcessingStep>{software}{'' if settings is None else settings_xml}</ocrProcessingStep>"


def make_alto_xml(header: str, layout: str = "") -> str:
    """Build an ALTO page from the given OCR steps and text lines."""
    return f"<alto><Description>{header}</Description><Layout>{layout}</Layout></alto>"


def make_page(layout: str = "", **metrics: object) -> str:
    """Build a well-formed ALTO page."""
    return make_alto_xml(make_ocr_step(make_settings_text(**metrics)), layout)


def make_manifest(*file_names: str) -> str:
    """Build a METS manifest that references ``file_names``."""
    return (
        "<mets>"
        + "".join(f'<FLocat xlink:href="{name}"/>' for name in file_names)
        + "</mets>"
    )


def make_volume_json(*texts: str) -> str:
    """Build the JSON content of a volume file with one page per text."""
    return json.dumps(list(enumerate(texts, start=1)))


def number_to_word(number: int) -> str:
    """Map ``number`` to a unique alphabetic word."""
    return str(number).translate(str.maketrans("0123456789", "bakelimonu"))


def make_audit_row(
    file_name: str, accuracy: float | None = 91.5, run: int = 0, **overrides
) -> dict:
    """Build a ``page_metrics`` row."""
    row = {
        "file_name": file_name,
        "title_code": file_name.split("/")[0],
        "audited_at": utc_timestamp(run),
    }
    return (
        row
        | dict(zip(METRIC_COLUMNS, DEFAULT_SETTINGS_VALUES))
        | {"predicted_word_accuracy": accuracy}
        | overrides
    )


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_files_df(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    """Create a ``(file_name, content)`` DataFrame."""
    return create_literal_df(
        spark, contents.items(), "file_name string, content string"
    )


def lexicon(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """Create a lexicon DataFrame with a single word list."""
    return table(
        spark, "lexicon", [{"word": word, "word_list": "general"} for word in words]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_tree(root: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files under ``root``, creating parent directories as needed."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def evaluate_column_function(
    spark: SparkSession, column_fn, texts: Sequence[str | None]
) -> list:
    """Apply ``column_fn`` to each text and return the results in input order."""
    df = create_literal_df(spark, enumerate(texts), "index int, text string")
    result_col: Column = column_fn(F.col("text"))
    return [value for _, value in sorted(df.select("index", result_col).collect())]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    with settings_applied(
        df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings_applied(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session config. Keys are unset on exit; previous values are not restored."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)
