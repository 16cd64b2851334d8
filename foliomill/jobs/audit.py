"""Full audits of a newspaper archive and incremental updates from file deliveries."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.errors import PageParseError
from foliomill.functions.paths import ISSUE_DEPTH
from foliomill.operators import audit
from foliomill.operators.frames import latest_rows
from foliomill.operators.joins import join_lookup
from foliomill.operators.metrics import deduplicate_metrics
from foliomill.schemas import (
    FAULTS_SCHEMA,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    METRICS_SCHEMA,
    build_schema,
)
from foliomill.sources import filesystem
from foliomill.sources.file_trees import scan_xml_files
from foliomill.sources.metrics import MAX_FILES, write_metrics
from foliomill.sources.scratch import materialize
from foliomill.sources.tables import read_parquet, replace_table
from foliomill.sources.versions import Versions

_REPORT_FILE = "_report.json"


@dataclass(frozen=True)
class AuditResult:
    """The stored metrics, stored page parse errors and five summary counts of an audit."""

    metrics: DataFrame
    faults: DataFrame
    report: dict[str, int]


def run_audit(
    spark: SparkSession,
    data_folder: str,
    export_folder: str,
    output: str,
    strict: bool = False,
    depth: int | None = ISSUE_DEPTH,
    max_files: int = MAX_FILES,
) -> AuditResult:
    """Audit the XML files ``depth`` levels below ``data_folder``; see :func:`write_audit`."""
    path = _output_path(export_folder, output)
    return _publish(
        scan_xml_files(spark, data_folder, depth, _compute_outcomes),
        path,
        strict,
        max_files,
    )


def write_audit(
    files: DataFrame,
    export_folder: str,
    output: str,
    strict: bool = False,
    max_files: int = MAX_FILES,
) -> AuditResult:
    """Audit ``files`` and overwrite ``<output>`` and ``<output>_faults`` in ``export_folder``.

    The XML is read once, before either table is modified. In ``strict`` mode, a page parse error
    aborts the audit at that point and leaves existing output unchanged.
    """
    path = _output_path(export_folder, output)
    return _publish(materialize(_compute_outcomes(files)), path, strict, max_files)


def read_audit(spark: SparkSession, export_folder: str, output: str) -> AuditResult:
    """Read the latest audit's output. Raise if it was interrupted between its two table writes."""
    path = _output_path(export_folder, output)
    if not filesystem.exists(spark, f"{path}/{_REPORT_FILE}"):
        raise FileNotFoundError(f"{path} holds no finished audit")
    return AuditResult(
        read_parquet(spark, METRICS_SCHEMA, path),
        read_parquet(spark, FAULTS_SCHEMA, f"{path}_faults"),
        json.loads(filesystem.read_text(spark, f"{path}/{_REPORT_FILE}")),
    )


def _output_path(export_folder: str, output: str) -> str:
    if {"", ".", ".."} & set(output.split("/")):
        raise ValueError(
            f"the output must name a table inside the export folder, not {output!r}"
        )
    return f"{export_folder}/{output}"


def _compute_outcomes(files: DataFrame) -> DataFrame:
    return audit.audit_files(files).select(*audit.OUTCOME_COLUMNS)


def _publish(
    outcomes: DataFrame, path: str, strict: bool, max_files: int
) -> AuditResult:
    parse_errors = audit.select_parse_errors(outcomes)
    if strict and (first_error := parse_errors.orderBy("file_name").first()):
        raise PageParseError(
            f"cannot read {first_error.figure} on settings line {first_error.line_no} "
            f"of {first_error.file_name}: {first_error.reason}"
        )
    report = outcomes.agg(*audit.report_counts()).first().asDict()
    # Overwriting the metrics removes the old report, and the new one is written last.
    metrics = write_metrics(
        deduplicate_metrics(audit.select_metrics(outcomes)), path, max_files
    )
    parse_errors = replace_table(parse_errors.distinct(), f"{path}_faults")
    filesystem.write_text(
        outcomes.sparkSession, f"{path}/{_REPORT_FILE}", json.dumps(report)
    )
    return AuditResult(metrics, parse_errors, report)


class MetricsStore:
    """A metrics table updated incrementally from deliveries, without re-auditing the archive.

    Each change is published as a new version, so an interrupted merge leaves the old table intact.
    A delivery that removes a path's row leaves a tombstone, so a late-arriving older delivery
    cannot restore the row.
    """

    _TABLE = "metrics"
    _SCHEMA = build_schema(
        METRICS_SCHEMA, delivery_id=LONG, delivered_at=TIMESTAMP, has_row=BOOLEAN
    )

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def replace(self, metrics: DataFrame) -> None:
        """Overwrite the table with the output of a full audit, which has one row per path."""
        self._publish(
            metrics.select(*METRICS_SCHEMA.names, F.lit(True).alias("has_row"))
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert or delete the row for each delivered path. The merge is idempotent."""
        existing = self._stored()
        changes = materialize(audit.audit_deliveries(deliveries))
        changed_paths = changes.select("file_name").distinct()
        candidates = join_lookup(
            existing, changed_paths, ["file_name"], "semi"
        ).unionByName(changes)
        # Rows from the full audit have a null timestamp, which sorts before any delivery.
        latest = latest_rows(candidates, ["file_name"], ["delivered_at", "delivery_id"])
        self._publish(
            join_lookup(existing, changed_paths, ["file_name"], "anti").unionByName(
                latest
            )
        )

    def metrics(self) -> DataFrame:
        """Return the current metrics. ``delivery_id`` is null for rows no delivery has updated."""
        return (
            self._stored()
            .filter("has_row")
            .select(*METRICS_SCHEMA.names, "delivery_id")
        )

    def superseded_folders(self) -> list[str]:
        """List obsolete version folders, which can be deleted once no reader needs them."""
        return self._versions.superseded()

    def _stored(self) -> DataFrame:
        return read_parquet(
            self._spark, self._SCHEMA, self._versions.current(self._TABLE)
        )

    def _publish(self, df: DataFrame) -> None:
        with self._versions.publishing() as folder:
            df.to(self._SCHEMA).write.parquet(f"{folder}/{self._TABLE}")
