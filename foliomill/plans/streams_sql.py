"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from foliomill.plans.books_sql import BELONGS, LOADED, UPDATED
from foliomill.plans.metrics_sql import CURRENT, FIGURE_LIST
from foliomill.plans.newspapers_sql import ISSUE_FILES, REPORT_COUNTS, audited_sql
from foliomill.schemas import ACCURACY_COLUMN

_DELIVERED = audited_sql("(SELECT DISTINCT * FROM xml_deliveries)")

_LATEST_DELIVERIES = """(
    SELECT * FROM xml_deliveries QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1)"""

STREAM_OCR_AUDIT = f"""{_DELIVERED}
SELECT DISTINCT file_name, {FIGURE_LIST} FROM audited WHERE is_record
"""

STREAM_AUDIT_REPORT = f"""{_DELIVERED}
SELECT make_timestamp(epoch_us(delivered_at))::DATE AS day, {REPORT_COUNTS} FROM audited GROUP BY 1
"""

STREAM_LATEST_METRICS = f"""{audited_sql(_LATEST_DELIVERIES)}
SELECT file_name, {FIGURE_LIST}, delivery_id, delivered_at FROM audited WHERE is_record
"""

STREAM_QUALITY_WINDOWS = f"""{_DELIVERED}
SELECT title_code,
       to_timestamp((floor(epoch(delivered_at) / 21600) - earlier) * 21600) AS window_start,
       count(*) AS n_pages, avg({ACCURACY_COLUMN}::DOUBLE) AS mean_accuracy,
       count(*) FILTER ({ACCURACY_COLUMN} < 70) AS n_poor
FROM audited, range(4) windows(earlier) WHERE is_record AND word_count > 0 GROUP BY 1, 2
"""

STREAM_ISSUE_COMPLETION = f"""{_DELIVERED}, {ISSUE_FILES},
manifests AS (
    SELECT issue, delivered_at AS manifest_at, listed FROM issue_files WHERE kind = 'mets'
    QUALIFY row_number() OVER (PARTITION BY issue ORDER BY delivered_at, delivery_id) = 1),
arrivals AS (SELECT issue, name, min(delivered_at) AS arrived_at FROM issue_files GROUP BY ALL)
SELECT manifests.issue, manifest_at, len(listed) AS n_listed, count(name) AS n_arrived,
       CASE WHEN n_listed > 0 AND n_arrived = n_listed
            THEN greatest(manifest_at, max(arrived_at)) END AS completed_at
FROM manifests LEFT JOIN arrivals
    ON arrivals.issue = manifests.issue AND list_contains(listed, name)
GROUP BY 1, 2, 3
"""

STREAM_ACCURACY_HISTOGRAM = f"""{CURRENT}
SELECT least(floor(accuracy / 2), 49)::INT AS bin, count(*) AS n_pages,
       count(*) / (2 * sum(count(*)) OVER ()) AS density
FROM current WHERE accuracy BETWEEN 0 AND 100 GROUP BY 1
"""

STREAM_VOLUME_INGEST = f"""{LOADED}
SELECT identifier, count(*) AS number_of_volumes, count(*) - count(text_lines) AS n_undecodable,
       coalesce(sum(len(text_lines)), 0)::BIGINT AS n_pages, max(modified_at) AS last_modified_at
FROM matches GROUP BY identifier
"""

STREAM_BOOK_STORE = f"""{UPDATED},
known AS (SELECT identifier FROM book_catalogue UNION SELECT identifier FROM changes),
claims AS (
    SELECT identifier, count(*) AS records, sum(number_of_volumes) AS claimed
    FROM updated GROUP BY identifier),
held AS (
    SELECT identifier, count(*) AS stored, sum(len(text_lines)) AS pages
    FROM updated JOIN files ON {BELONGS} GROUP BY identifier)
SELECT identifier, update_id, coalesce(records, 0) AS n_records, coalesce(stored, 0) AS n_volumes,
       coalesce(claimed, 0)::BIGINT AS claimed_volumes, coalesce(pages, 0)::BIGINT AS n_pages
FROM known LEFT JOIN changes USING (identifier) LEFT JOIN claims USING (identifier)
     LEFT JOIN held USING (identifier)
"""
