"""OCR audit: extract one row of quality metrics per page from newspaper XML.

Each page is an ALTO file. The OCR software writes its quality metrics to the header as
``Label: value`` lines; the audit parses these and computes no score itself. Input DataFrames have
``file_name``, relative to the archive root, and ``content``. Other columns are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions import markup, paths
from foliomill.functions.numbers import finite, parse_decimal, parse_integer
from foliomill.functions.text import filled_lines, second_field, strip
from foliomill.operators.frames import with_pushdown_barrier
from foliomill.schemas import ACCURACY_COLUMN, METRIC_COLUMNS, METRICS_SCHEMA

# XML element names: an OCR step, its settings block, and the root of the legacy page format.
STEP_TAG = "ocrProcessingStep"
SETTINGS_TAG = "processingStepSettings"
LEGACY_FORMAT = "BL_newspaper"

ALTO_KINDS = ("alto", "alto_no_settings")
OUTCOME_COLUMNS = (*METRICS_SCHEMA.names, "kind", "parse_error")
REPORT_COLUMNS = (
    "total_files",
    "alto_files",
    "mets_files",
    "bl_newspaper_files",
    "output_records",
)

_SEPARATOR = ": "


def filter_scannable_files(files: DataFrame) -> DataFrame:
    """Keep the rows an archive scan would find: non-empty ``.xml`` files in issue folders."""
    return files.filter(
        paths.is_xml_at_depth(F.col("file_name")) & (F.col("content") != "")
    )


def filter_page_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose path contains ``.xml``, excluding manifests."""
    name = F.col("file_name")
    return files.filter(name.contains(".xml") & ~paths.is_manifest(name))


def find_page_files_at_any_depth(listing: DataFrame) -> DataFrame:
    """Find candidate page files in a ``(file_name, n_bytes)`` listing, including backups.

    ``in_audit_scan`` is false for files that the fixed-depth audit scan misses.
    """
    name = F.col("file_name")
    base_name = paths.base_name(name)
    is_page = base_name.contains(".xml") & ~base_name.contains("mets.xml")
    return listing.filter(
        is_page & ~paths.is_hidden(name) & (F.col("n_bytes") > 0)
    ).select(
        name,
        paths.path_depth(name).alias("depth"),
        "n_bytes",
        paths.is_xml_at_depth(name).alias("in_audit_scan"),
    )


def parse_headers(files: DataFrame) -> DataFrame:
    """Add ``kind``, the XML of the first OCR ``step``, and the text of its ``settings``."""
    name = F.col("file_name")
    content = F.col("content")
    step, settings = F.col("step"), F.col("settings")
    kind = (
        F.when(~name.contains(".xml"), "non_xml")
        .when(paths.is_manifest(name), "mets")
        .when(settings.isNotNull(), "alto")
        .when(step.isNotNull(), "alto_no_settings")
        .when(markup.has_element(content, LEGACY_FORMAT), "bl_newspaper")
        .otherwise("other")
    )
    page_xml = F.when(name.contains(".xml") & ~paths.is_manifest(name), content)
    headers = (
        files.withColumn("step", markup.first_element(page_xml, STEP_TAG))
        .withColumn("settings", markup.first_element(step, SETTINGS_TAG))
        .withColumn("kind", kind)
    )
    return with_pushdown_barrier(headers, "kind").withColumn(
        "settings", markup.text_of(settings)
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add a ``kind`` column, set by the first matching rule.

    - ``non_xml``: the path does not contain ``.xml``;
    - ``mets``: the path identifies a manifest, regardless of content;
    - ``alto``: the first OCR step has a settings block;
    - ``alto_no_settings``: the first step has no settings block, even if a later one does;
    - ``bl_newspaper``: a page in the legacy format;
    - ``other``.
    """
    return parse_headers(files).drop("step", "settings")


def extract_ocr_settings(files: DataFrame) -> DataFrame:
    """Return ``(file_name, settings)`` with the raw settings block of each page that has one."""
    return (
        parse_headers(files)
        .filter(F.col("kind") == "alto")
        .select("file_name", "settings")
    )


def _strip_percent(line: Column) -> Column:
    return F.replace(line, F.lit("%"))


def _parse_error() -> Column:
    """Build a struct for the first parse failure; null on success or if there are no settings."""
    line_no = F.col("_bad_line")
    line = _strip_percent(F.get("lines", line_no - 1))
    reason = (
        F.when(line.isNull(), "missing_line")
        .when(~line.contains(_SEPARATOR), "no_separator")
        .otherwise("not_a_number")
    )
    metric_name = F.get(F.lit(list(METRIC_COLUMNS)), line_no - 1)
    return F.when(
        F.isnotnull("lines") & (line_no > 0),
        F.struct(
            line_no.alias("line_no"),
            metric_name.alias("figure"),
            reason.alias("reason"),
        ),
    )


def _add_metric_columns(settings: DataFrame) -> DataFrame:
    """Add the settings' ``lines``, their ``values``, the nine metrics and ``parse_error``."""
    values = F.transform(
        "lines", lambda line: strip(second_field(_strip_percent(line), _SEPARATOR))
    )
    metrics = {
        name: F.get("_integers", index) for index, name in enumerate(METRIC_COLUMNS)
    }
    metrics[ACCURACY_COLUMN] = finite(
        parse_decimal(F.get("values", METRIC_COLUMNS.index(ACCURACY_COLUMN)), "float")
    )
    null_flags = F.array(*map(F.isnull, METRIC_COLUMNS))
    parsed = (
        settings.withColumn("lines", filled_lines(F.col("settings")))
        .withColumn("values", values)
        .withColumn(
            "_integers", F.transform("values", lambda value: parse_integer(value))
        )
        .withColumns(metrics)
        .withColumn("_bad_line", F.array_position(null_flags, True).cast("int"))
        .withColumn("parse_error", _parse_error())
        .drop("_integers", "_bad_line")
    )
    return with_pushdown_barrier(parsed, *METRIC_COLUMNS, "parse_error")


def parse_ocr_metrics(settings: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the nine metrics from each ``(file_name, settings)`` row.

    A line's value is its second ``': '``-separated field, without percent signs. Values are read
    by position and labels are ignored, so swapped lines produce swapped metrics. Blank lines and
    lines after the ninth are ignored.

    If a metric cannot be parsed, ``strict`` fails the job and names the file. Otherwise the metric
    is null, and ``parse_error`` holds the first failure's ``line_no``, ``figure`` and ``reason``.
    """
    metrics = _add_metric_columns(settings).select(*METRICS_SCHEMA.names, "parse_error")
    if not strict:
        return metrics
    message = F.format_string(
        "unreadable OCR figures in %s: %s", "file_name", F.to_json("parse_error")
    )
    parse_assertion = F.assert_true(F.isnull("parse_error"), message).isNull()
    return metrics.filter(parse_assertion).drop("parse_error")


def extract_ocr_metrics(files: DataFrame, strict: bool = True) -> DataFrame:
    """Return deduplicated metrics. Malformed pages fail the job if ``strict``, else are dropped."""
    metrics = parse_ocr_metrics(extract_ocr_settings(filter_page_files(files)), strict)
    if not strict:
        metrics = metrics.filter(F.isnull("parse_error")).drop("parse_error")
    return metrics.distinct()


def audit_files(files: DataFrame) -> DataFrame:
    """Add all audit columns to every row of ``files`` in a single pass.

    Adds the columns of :func:`parse_headers`, the settings' non-blank ``lines`` and their
    ``values``, the nine metrics and ``parse_error``.
    """
    return _add_metric_columns(parse_headers(files))


def has_metrics() -> Column:
    """Return a predicate that is true for audited files that produce a metrics row."""
    return (F.col("kind") == "alto") & F.isnull("parse_error")


def select_metrics(audited: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the metrics rows from audited files, including any ``extra_columns``."""
    return audited.filter(has_metrics()).select(*METRICS_SCHEMA.names, *extra_columns)


def select_parse_errors(audited: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, figure, reason)`` for pages whose metrics failed to parse."""
    return audited.filter(F.isnotnull("parse_error")).select(
        "file_name", "parse_error.*"
    )


def report_counts() -> list[Column]:
    """Return the run report's five aggregate expressions over audited files."""
    kind = F.col("kind")
    return [
        F.count("*").alias("total_files"),
        F.count_if(kind.isin(*ALTO_KINDS)).alias("alto_files"),
        F.count_if(kind == "mets").alias("mets_files"),
        F.count_if(kind == "bl_newspaper").alias("bl_newspaper_files"),
        F.count_if(has_metrics()).alias("output_records"),
    ]


def build_ocr_report(files: DataFrame) -> DataFrame:
    """Build the one-row run report as an aggregation, so task retries cannot double-count files."""
    return audit_files(files).agg(*report_counts())


def summarise_file_kinds(files: DataFrame) -> DataFrame:
    """Report file counts by kind and page metrics coverage per ``title_code`` and year folder."""
    kind = F.col("kind")
    return (
        audit_files(files.withColumn("n_bytes", F.octet_length("content")))
        .groupBy(
            "title_code", paths.year_folder(F.col("file_name")).alias("year_folder")
        )
        .agg(
            F.count("*").alias("total_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count_if(kind == "mets").alias("mets_files"),
            F.count_if(kind == "bl_newspaper").alias("bl_newspaper_files"),
            F.count_if(kind == "other").alias("other_files"),
            F.count_if(kind == "alto_no_settings").alias("no_settings_files"),
            F.count("parse_error").alias("faulty_files"),
            F.count_if(has_metrics()).alias("output_records"),
        )
        .withColumn(
            "coverage", F.expr("try_divide(output_records, total_files - mets_files)")
        )
    )


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Extract the metrics, if any, for each delivered file.

    ``has_row`` is false if the delivery leaves its path without a metrics row: a deletion, a
    malformed page or any other kind of file. The XML is dropped here, before any shuffle.
    """
    audited = audit_files(deliveries.filter(paths.is_xml_at_depth(F.col("file_name"))))
    return audited.select(
        *METRICS_SCHEMA.names,
        "delivery_id",
        "delivered_at",
        has_metrics().alias("has_row")
    )
