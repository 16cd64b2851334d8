"""DuckDB SQL equivalents of the newspaper queries.

DuckDB regexes do not support lookahead, so these queries assume that attributes contain no ``>``
and CDATA sections contain no markup. The library's handling of those cases is tested separately.
"""

from foliomill.operators.headers import STANDARD_LABELS
from foliomill.plans.metrics_sql import FIGURE_LIST, histogram_sql
from foliomill.schemas import ACCURACY_COLUMN, METRIC_COLUMNS

_SPACE = r"[\t-\r\x1c-\x20\x85\pZ]"

SCANNED = (
    r"regexp_full_match(file_name, '([^/]*/){3}[^_./][^/]*\.xml') AND content <> ''"
)


def _strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _element_pattern_sql(element: str) -> str:
    return rf"'(?is)<{element}(?:\s[^>]*?)??(?:/>|>(.*?)(?:</{element}\s*>|$))'"


def _element_sql(markup: str, element: str) -> str:
    return f"""CASE WHEN regexp_matches({markup}, {_element_pattern_sql(element)})
        THEN regexp_extract({markup}, {_element_pattern_sql(element)}, 1) END"""


def _decode_entities_sql(text: str) -> str:
    return f"""array_to_string([
        CASE WHEN regexp_full_match(t, '&#[0-9]+;') THEN chr(t[3:-2]::INT)
             WHEN regexp_full_match(t, '&#x[0-9a-fA-F]+;') THEN chr(('0' || t[3:-2])::INT)
             ELSE CASE t WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&amp;' THEN '&'
                         WHEN '&quot;' THEN '"' WHEN '&apos;' THEN '''' ELSE t END END
        FOR t IN regexp_extract_all({text}, '&#?[0-9a-zA-Z]+;|[^&]+|&')], '')"""


def attribute_sql(markup: str, element: str, attribute: str) -> str:
    """Build SQL that lists ``attribute`` for each ``element`` in ``markup`` (``''`` if missing)."""
    return rf"""[regexp_extract(tag, '\s{attribute}\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2]
        FOR tag IN regexp_extract_all({markup}, '(?i)<{element}(?:[\s/][^>]*)?>')]"""


def _metric_sql(line_no: int, column_name: str) -> str:
    if column_name == ACCURACY_COLUMN:
        pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        sql_type = "FLOAT"
    else:
        pattern, sql_type = "[+-]?[0-9]+", "BIGINT"
    cast_expr = f"try_cast(fields[{line_no}] AS {sql_type})"
    return f"""CASE WHEN regexp_full_match(fields[{line_no}], '{pattern}') AND isfinite({cast_expr})
        THEN {cast_expr} END AS {column_name}"""


def audited_sql(table: str, wanted: str = SCANNED) -> str:
    """Build a ``WITH`` clause defining the ``audited`` CTE over ``table``, filtered by ``wanted``."""
    block_text = (
        r"regexp_replace(block, '(?s)<!\[CDATA\[(.*?)(?:\]\]>|$)|<[^>]*>', '\1', 'g')"
    )
    line_break_pattern = r"'[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]'"
    second_field = "string_split(replace(line, '%', ''), ': ')[2]"
    metric_exprs = ", ".join(
        _metric_sql(line_no, name)
        for line_no, name in enumerate(METRIC_COLUMNS, start=1)
    )
    null_checks = ", ".join(f"{name} IS NULL" for name in METRIC_COLUMNS)
    return f"""
WITH visible AS (
    SELECT *, regexp_replace(content, '(?s)<!--.*?(-->|$)', '', 'g') AS markup
    FROM {table} WHERE {wanted}),
steps AS (SELECT *, {_element_sql("markup", "ocrProcessingStep")} AS step FROM visible),
blocks AS (SELECT *, {_element_sql("step", "processingStepSettings")} AS block FROM steps),
kinds AS (
    SELECT *, replace({_decode_entities_sql(block_text)}, chr(13) || chr(10), chr(10)) AS settings,
           CASE WHEN NOT contains(file_name, '.xml') THEN 'non_xml'
                WHEN contains(file_name, '_mets.xml') THEN 'mets'
                WHEN step IS NULL AND regexp_matches(markup, {_element_pattern_sql("BL_newspaper")})
                    THEN 'bl_newspaper'
                WHEN step IS NULL THEN 'other'
                WHEN block IS NULL THEN 'alto_no_settings'
                ELSE 'alto' END AS kind
    FROM blocks),
split AS (
    SELECT *, list_filter([{_strip_sql("line")} FOR line IN regexp_split_to_array(settings, {line_break_pattern})],
                          lambda line: line <> '') AS lines
    FROM kinds),
fielded AS (SELECT *, [{_strip_sql(second_field)} FOR line IN lines] AS fields FROM split),
typed AS (SELECT *, {metric_exprs} FROM fielded),
checked AS (SELECT *, list_position([{null_checks}], true) AS line_no FROM typed),
audited AS (SELECT *, kind = 'alto' AND line_no IS NULL AS is_record FROM checked)"""


AUDITED = audited_sql("xml_files")

REPORT_COUNTS = """count(*) AS total_files,
       count(*) FILTER (kind IN ('alto', 'alto_no_settings')) AS alto_files,
       count(*) FILTER (kind = 'mets') AS mets_files,
       count(*) FILTER (kind = 'bl_newspaper') AS bl_newspaper_files,
       count(*) FILTER (is_record) AS output_records"""

ISSUE_FILES = f"""issue_files AS (
    SELECT *, regexp_extract(file_name, '^(.*)/', 1) AS issue,
           string_split(file_name, '/')[-1] AS name,
           list_distinct(list_filter({attribute_sql("markup", "FLocat", "xlink:href")},
                                     lambda link: link LIKE '%.xml')) AS listed
    FROM audited)"""

SCAN_XML_FILES = f"SELECT file_name, content FROM xml_files WHERE {SCANNED}"

XML_PAGE_FILES_ANY_DEPTH = """
SELECT file_name, (len(parts) - 1)::INT AS depth, strlen(content) AS n_bytes,
       len(parts) = 4 AND file_name LIKE '%.xml' AS in_audit_scan
FROM (SELECT *, string_split(file_name, '/') AS parts FROM xml_files)
WHERE parts[-1] LIKE '%.xml%' AND parts[-1] NOT LIKE '%mets.xml%' AND content <> ''
  AND NOT list_has_any([part[1] FOR part IN parts], ['_', '.'])
"""

FILTER_PAGE_FILES = """
SELECT file_name, title_code FROM xml_files
WHERE contains(file_name, '.xml') AND NOT contains(file_name, '_mets.xml')
"""

CLASSIFY_FILES = (
    f"{audited_sql('xml_files', 'true')} SELECT file_name, kind FROM audited"
)

XML_FILE_KINDS = f"{AUDITED} SELECT file_name, kind FROM audited"

OCR_SETTINGS_TEXT = (
    f"{AUDITED} SELECT file_name, settings FROM audited WHERE kind = 'alto'"
)

PARSE_OCR_METRICS = f"""{AUDITED}
SELECT file_name, {FIGURE_LIST}, {list(METRIC_COLUMNS)}[line_no] AS first_unreadable
FROM audited WHERE kind = 'alto'
"""

OCR_METRICS = f"""{audited_sql("xml_files", "true")}
SELECT file_name, {FIGURE_LIST} FROM audited WHERE is_record
"""

OCR_AUDIT = f"{AUDITED} SELECT file_name, {FIGURE_LIST} FROM audited WHERE is_record"

OCR_AUDIT_REPORT = f"{AUDITED} SELECT {REPORT_COUNTS} FROM audited"

OCR_AUDIT_FAULTS = f"""{AUDITED}
SELECT file_name, line_no, {list(METRIC_COLUMNS)}[line_no] AS figure,
       CASE WHEN line_no > len(lines) THEN 'missing_line'
            WHEN fields[line_no] IS NULL THEN 'no_separator'
            ELSE 'not_a_number' END AS reason
FROM audited WHERE kind = 'alto' AND NOT is_record
"""

_UPDATED_ARCHIVE = """(
    SELECT file_name, content, NULL::BIGINT AS delivery_id
    FROM xml_files ANTI JOIN xml_deliveries USING (file_name)
    UNION ALL
    SELECT file_name, content, delivery_id FROM xml_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1)"""

OCR_AUDIT_INCREMENTAL = f"""{audited_sql(_UPDATED_ARCHIVE)}
SELECT file_name, {FIGURE_LIST}, delivery_id FROM audited WHERE is_record
"""

ARCHIVE_ACCURACY_DISTRIBUTION = f"""{AUDITED},
series AS (SELECT 0 AS g, {ACCURACY_COLUMN}::DOUBLE AS v, word_count FROM audited WHERE is_record),
{histogram_sql("coalesce(sum(word_count), 0)::BIGINT AS n_words")}
SELECT bin, lo, hi, n_pages, density, n_words FROM bars
"""

ARCHIVE_CENSUS = f"""{AUDITED}
SELECT title_code, split_part(file_name, '/', 2) AS year_folder, count(*) AS total_files,
       sum(strlen(content))::BIGINT AS n_bytes,
       count(*) FILTER (kind = 'mets') AS mets_files,
       count(*) FILTER (kind = 'bl_newspaper') AS bl_newspaper_files,
       count(*) FILTER (kind = 'other') AS other_files,
       count(*) FILTER (kind = 'alto_no_settings') AS no_settings_files,
       count(*) FILTER (kind = 'alto' AND NOT is_record) AS faulty_files,
       count(*) FILTER (is_record) AS output_records,
       output_records / nullif(total_files - mets_files, 0) AS coverage
FROM audited GROUP BY 1, 2
"""

_SOFTWARE = f"""
    coalesce({_strip_sql(_decode_entities_sql(_element_sql("step", "softwareName")))}, '') AS software_name,
    coalesce({_strip_sql(_decode_entities_sql(_element_sql("step", "softwareVersion")))}, '') AS software_version"""

MISSING_SETTINGS_BY_SOFTWARE = f"""{AUDITED}
SELECT {_SOFTWARE},
       count(*) AS alto_files,
       count(*) FILTER (block IS NULL) AS without_settings,
       count(*) FILTER (block IS NULL AND list_bool_or([
           regexp_matches(later, {_element_pattern_sql("processingStepSettings")})
           FOR later IN regexp_extract_all(markup, {_element_pattern_sql("ocrProcessingStep")}, 1)[2:]
       ])) AS in_later_step,
       without_settings / alto_files AS missing_share
FROM audited WHERE kind IN ('alto', 'alto_no_settings') GROUP BY 1, 2
"""

SETTINGS_LABEL_LAYOUTS = f"""{AUDITED}
SELECT array_to_string([{_strip_sql("split_part(line, ':', 1)")} FOR line IN lines[:9]], '|') AS layout,
       count(*) AS n_files, count(*) FILTER (is_record) AS n_records,
       count(DISTINCT title_code) AS n_titles, min(file_name) AS first_file,
       layout = 'Character Count|Predicted Word Accuracy|Suspicious Character Count|'
             || 'Word Count|Suspicious Word Count|width|height|xdpi|ydpi' AS is_standard
FROM audited WHERE kind = 'alto' GROUP BY 1
"""

MISPLACED_FIGURES = f"""{AUDITED},
figures AS (
    SELECT file_name, fields,
           [lower({_strip_sql("split_part(line, ':', 1)")}) FOR line IN lines] AS labels,
           unnest(range(1, 10)) AS own_line, unnest({list(METRIC_COLUMNS)}) AS figure,
           lower(unnest({list(STANDARD_LABELS)})) AS label,
           unnest([{", ".join(f"{name}::VARCHAR" for name in METRIC_COLUMNS)}]) AS stored_value
    FROM audited WHERE is_record)
SELECT file_name, figure, stored_value, list_position(labels, label) AS labelled_line,
       fields[labelled_line] AS labelled_value
FROM figures WHERE labels[own_line] <> label AND labelled_line IS NOT NULL
"""

SCAN_BATCH_QUALITY = f"""{AUDITED}
SELECT coalesce(regexp_extract(fields[10], '^(.*)/', 1), '') AS batch, count(*) AS n_pages,
       count(DISTINCT title_code) AS n_titles, avg({ACCURACY_COLUMN}::DOUBLE) AS mean_accuracy,
       min({ACCURACY_COLUMN}::DOUBLE) AS min_accuracy,
       coalesce(100 * sum(suspicious_word_count) / nullif(sum(word_count), 0), 0) AS suspicious_pct
FROM audited WHERE is_record GROUP BY 1
"""

SHARED_SOURCE_IMAGES = f"""{AUDITED}
SELECT file_name, fields[10] AS source_image, count(*) OVER (PARTITION BY fields[10]) AS n_copies,
       {ACCURACY_COLUMN},
       row_number() OVER (
           PARTITION BY fields[10] ORDER BY {ACCURACY_COLUMN} DESC, file_name) = 1 AS is_best
FROM audited WHERE is_record AND fields[10] <> '' QUALIFY n_copies > 1
"""

LAYOUT_WORD_CONFIDENCE = f"""{AUDITED},
words AS (
    SELECT *,
           [try_cast(wc AS DOUBLE) FOR wc IN {attribute_sql("markup", "String", "WC")}] AS all_wc,
           list_filter(all_wc, lambda wc: wc BETWEEN 0 AND 1) AS rated
    FROM audited WHERE kind IN ('alto', 'alto_no_settings'))
SELECT file_name, len(all_wc) AS layout_words, len(rated) AS rated_words,
       list_avg(rated) AS mean_confidence,
       len(list_filter(rated, lambda wc: wc < 0.5)) AS doubtful_words,
       CASE WHEN is_record THEN word_count END AS header_words,
       header_words = layout_words AS counts_agree
FROM words
"""

ALTO_PAGE_TEXT = f"""{AUDITED},
texts AS (
    SELECT *, list_filter([
        array_to_string(
            list_filter({attribute_sql("line", "String", "CONTENT")}, lambda word: word <> ''), ' ')
        FOR line IN regexp_extract_all(markup, {_element_pattern_sql("TextLine")}, 1)
    ], lambda line: line <> '') AS text_lines
    FROM audited WHERE kind IN ('alto', 'alto_no_settings'))
SELECT file_name, {_decode_entities_sql("array_to_string(text_lines, chr(10))")} AS text,
       len(text_lines) AS n_lines, CASE WHEN is_record THEN {ACCURACY_COLUMN} END AS {ACCURACY_COLUMN}
FROM texts
"""

ISSUE_COMPLETENESS = f"""{AUDITED}, {ISSUE_FILES},
issues AS (
    SELECT issue, count(*) FILTER (kind = 'mets') AS n_manifests,
           coalesce(list(name) FILTER (kind <> 'mets'), []) AS present,
           coalesce(list_distinct(flatten(list(listed) FILTER (kind = 'mets'))), []) AS listed
    FROM issue_files GROUP BY issue)
SELECT issue, n_manifests, len(present) AS n_present, len(listed) AS n_listed,
       n_listed - len(list_intersect(listed, present)) AS n_missing,
       n_present - len(list_intersect(listed, present)) AS n_unlisted,
       n_listed > 0 AND n_missing = 0 AS is_complete
FROM issues
"""

_EVERY_VERSION = """(
    SELECT DISTINCT delivery_id, file_name, delivered_at, content FROM xml_deliveries
    UNION ALL BY NAME SELECT file_name, content FROM xml_files)"""

DELIVERY_EFFECTS = f"""{audited_sql(_EVERY_VERSION, "true")},
states AS (
    SELECT *, CASE WHEN is_record AND {SCANNED} THEN struct_pack({FIGURE_LIST}) END AS later
    FROM audited),
changes AS (
    SELECT *, lag(later) OVER (
        PARTITION BY file_name ORDER BY delivered_at NULLS FIRST, delivery_id) AS earlier
    FROM states)
SELECT delivery_id, file_name, delivered_at,
       CASE WHEN earlier IS NULL THEN if(later IS NULL, 'none', 'added')
            WHEN later IS NULL THEN if(content IS NULL, 'withdrawn', 'lost')
            WHEN later = earlier THEN 'repeated'
            WHEN later.{ACCURACY_COLUMN} > earlier.{ACCURACY_COLUMN} THEN 'improved'
            WHEN later.{ACCURACY_COLUMN} < earlier.{ACCURACY_COLUMN} THEN 'worsened'
            ELSE 'changed' END AS effect,
       earlier.{ACCURACY_COLUMN} AS accuracy_before, later.{ACCURACY_COLUMN} AS accuracy_after,
       accuracy_after::DOUBLE - accuracy_before::DOUBLE AS accuracy_gain
FROM changes WHERE delivery_id IS NOT NULL
"""

ACCURACY_CALIBRATION = rf"""
WITH software AS ({AUDITED} SELECT file_name, {_SOFTWARE} FROM audited),
words AS (
    SELECT file_name, {ACCURACY_COLUMN}::DOUBLE AS predicted,
           lower(unnest(regexp_extract_all(text, '[\pL\pM]+'))) AS word
    FROM ({ALTO_PAGE_TEXT}) WHERE {ACCURACY_COLUMN} BETWEEN 0 AND 100),
measures AS (
    SELECT file_name, predicted, count(*) AS n,
           avg((word IN (SELECT lower(word) FROM lexicon))::INT) * 100 AS measured
    FROM words GROUP BY file_name, predicted)
SELECT software_name, software_version, least(floor(predicted / 10) * 10, 90)::INT AS band,
       count(*) AS n_pages, sum(n)::BIGINT AS n_words, avg(predicted) AS mean_predicted,
       avg(measured) AS mean_measured, avg(abs(predicted - measured)) AS mean_gap
FROM measures JOIN software USING (file_name) GROUP BY ALL
"""
