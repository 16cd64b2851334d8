"""Jobs that validate, export and analyse the stored output of audit runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.figures import quality_distributions
from foliomill.operators.frames import latest_rows
from foliomill.operators.metrics import split_by_validity
from foliomill.operators.ranking import with_row_index
from foliomill.operators.sketches import audit_coverage, run_summaries
from foliomill.schemas import METRICS_SCHEMA
from foliomill.sources.metrics import read_metrics_csv, write_metrics_csv
from foliomill.sources.tables import read_parquet, replace_table
from foliomill.sources.versions import Versions


def analyse_exports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Compute distributions for the standard quality plots from the CSV exports at ``csv_path``."""
    return quality_distributions(read_metrics_csv(spark, csv_path))


def export_metrics(metrics: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, indexing the rows by file path and then by audit time."""
    sort_cols = [
        name for name in ("file_name", "audited_at") if name in metrics.columns
    ]
    write_metrics_csv(
        with_row_index(
            metrics.select(*METRICS_SCHEMA.names, *sort_cols[1:]), sort_cols
        ),
        path,
    )


def validate_metrics(
    metrics: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Split ``metrics`` into clean and quarantine tables and return each row's rule violations."""
    valid_df, invalid_df = split_by_validity(metrics)
    replace_table(valid_df, clean_path)
    quarantine_df = replace_table(invalid_df, quarantine_path)
    rule = F.explode("broken_rules").alias("rule")
    return quarantine_df.select("file_name", "audited_at", rule).distinct()


class CoverageLog:
    """Stores a compact summary of each audit run, to estimate coverage without rereading runs."""

    _SCHEMA = (
        "audited_at timestamp, n_rows bigint, "
        "registers array<struct<of:string,register:smallint,rank:tinyint>>"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def add_runs(self, metrics: DataFrame) -> None:
        """Upsert a summary of each run in ``metrics``, which must contain complete runs."""
        existing_df = self._summaries().withColumn("is_new", F.lit(False))
        new_df = run_summaries(metrics).withColumn("is_new", F.lit(True))
        runs = latest_rows(
            existing_df.unionByName(new_df), ["audited_at"], ["is_new"]
        ).drop("is_new")
        with self._versions.publishing() as folder:
            runs.write.parquet(f"{folder}/runs")

    def coverage(self) -> DataFrame:
        """Estimate the cumulative number of distinct pages and issues audited as of each run."""
        return audit_coverage(self._summaries())

    def _summaries(self) -> DataFrame:
        latest_paths = [
            f"{self._versions.folder(n)}/runs" for n in self._versions.committed()[-1:]
        ]
        return read_parquet(self._spark, self._SCHEMA, *latest_paths)
