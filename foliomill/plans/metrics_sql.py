"""DuckDB SQL equivalents of the queries over stored audit results."""

from foliomill.schemas import ACCURACY_COLUMN, METRIC_COLUMNS

FIGURE_LIST = ", ".join(METRIC_COLUMNS)

_YEAR = """CASE WHEN regexp_full_match(split_part(file_name, '/', 2), '[0-9]{4}')
    THEN split_part(file_name, '/', 2)::INT END"""
_FINE = (
    "coalesce((word_count - suspicious_word_count) / nullif(word_count, 0) * 100, 0)"
)
_SUSPICIOUS = "coalesce(suspicious_word_count / nullif(word_count, 0) * 100, 0)"

CURRENT = f"""
WITH current AS (
    SELECT *, {_YEAR} AS year, year // 10 * 10 AS decade,
           CASE WHEN isfinite({ACCURACY_COLUMN}) THEN {ACCURACY_COLUMN}::DOUBLE END AS accuracy
    FROM page_metrics
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY audited_at DESC) = 1),
rated AS (SELECT * FROM current WHERE accuracy IS NOT NULL AND word_count > 0)"""


def histogram_sql(extra_aggs: str = "") -> str:
    """Build the ``bars`` histogram CTE from the values ``v`` of each group ``g`` in ``series``."""
    return f"""
spreads AS (
    SELECT g, count(*) AS n, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
           min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM series WHERE isfinite(v) GROUP BY g),
layouts AS (
    SELECT *, least(50, if(iqr = 0, floor(sqrt(n)),
                           ceil((high - low) / (2 * iqr / pow(n, 1 / 3)))))::INT AS k
    FROM spreads),
binned AS (
    SELECT series.*, least(k - 1, floor((v - low) * k / (high - low)))::INT AS bin
    FROM series JOIN layouts USING (g) WHERE isfinite(v)),
bars AS (
    SELECT g, bin, low + bin * (high - low) / k AS lo, low + (bin + 1) * (high - low) / k AS hi,
           count(v) AS n_pages, count(v) / (n * ((high - low) / k)) AS density, {extra_aggs}
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM layouts) LEFT JOIN binned USING (g, bin)
    GROUP BY g, bin, low, high, k, n)"""


_CURVES = """
bandwidths AS (
    SELECT g, count(*) AS n, stddev_samp(v) * pow(n, -0.2) AS h, min(v) AS low, max(v) AS high
    FROM series WHERE isfinite(v) GROUP BY g HAVING low < high),
points AS (
    SELECT g, n, h, i::INT AS i, low - 3 * h + i * (high - low + 6 * h) / 99 AS x
    FROM bandwidths, range(100) grid(i)),
sums AS (
    SELECT g, i, x, sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS exact
    FROM points JOIN series USING (g) WHERE isfinite(v) GROUP BY g, i, x, n, h),
curves AS (SELECT g, i, x, if(exact < 1e-12, 0, exact) AS density FROM sums)"""


def _layers(table: str, series: dict[str, str]) -> str:
    """Build histogram and KDE SQL for ``series``, which maps group fields to value expressions."""
    selects = [
        f"SELECT {{{g}}} AS g, ({v})::DOUBLE AS v FROM source"
        for g, v in series.items()
    ]
    return f"""
WITH source AS ({table}), series AS ({" UNION ALL ".join(selects)}), {histogram_sql()}, {_CURVES}
SELECT g.*, 'hist' AS layer, bin AS i, (lo + hi) / 2 AS x, density FROM bars
UNION ALL SELECT g.*, 'kde', i, x, density FROM curves
"""


def _word_count_series(group_fields: str = "") -> dict[str, str]:
    return {
        f"{group_fields} series: 'All'": "word_count",
        f"{group_fields} series: 'Suspicious'": "suspicious_word_count",
    }


def _word_proportion_series(group_fields: str = "") -> dict[str, str]:
    return {
        f"{group_fields} series: 'Fine'": _FINE,
        f"{group_fields} series: 'Suspicious'": _SUSPICIOUS,
    }


def _csv_metric_sql(position: int, name: str) -> str:
    field = f"fields[{position}]"
    if name == ACCURACY_COLUMN:
        return f"CASE WHEN isfinite(try_cast({field} AS FLOAT)) THEN {field}::FLOAT END AS {name}"
    return rf"try_cast(regexp_extract({field}, '^([+-]?[0-9]+)(\.0*)?$', 1) AS BIGINT) AS {name}"


METRICS_CSV_LOAD = rf"""
SELECT nullif(if(fields[2] LIKE '"%', replace(fields[2][2:-2], '""', '"'), fields[2]), '')
           AS file_name,
       {", ".join(_csv_metric_sql(position, name) for position, name in enumerate(METRIC_COLUMNS, start=3))}
FROM (
    SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM (SELECT unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM metrics_csv)
    WHERE trim(line) <> '')
"""

METRICS_CSV_EXPORT = f"""
SELECT row_number() OVER (ORDER BY file_name, audited_at) - 1 AS row_index,
       * EXCLUDE (title_code, audited_at)
         REPLACE (CASE WHEN isfinite({ACCURACY_COLUMN}) THEN {ACCURACY_COLUMN} END AS {ACCURACY_COLUMN})
FROM page_metrics
"""

QUALITY_ANALYSIS = _layers(
    METRICS_CSV_LOAD,
    {"figure: 'accuracy', series: 'Accuracy'": ACCURACY_COLUMN}
    | _word_count_series("figure: 'word_count',")
    | _word_proportion_series("figure: 'word_proportion',"),
)

WORD_COUNT_DISTRIBUTIONS = _layers("FROM page_metrics", _word_count_series())

WORD_COUNT_DISTRIBUTIONS_BY_DECADE = _layers(
    f"SELECT *, {_YEAR} AS year FROM page_metrics WHERE year IS NOT NULL",
    _word_count_series("decade: year // 10 * 10,"),
)

WORD_PROPORTION_DISTRIBUTIONS = _layers("FROM page_metrics", _word_proportion_series())

WORD_PROPORTION_DISTRIBUTIONS_BY_TITLE = _layers(
    "FROM page_metrics", _word_proportion_series("title_code: title_code,")
)

_ACCURACIES = (
    f"WITH series AS (SELECT 0 AS g, {ACCURACY_COLUMN}::DOUBLE AS v FROM page_metrics)"
)

ACCURACY_HISTOGRAM = f"""{_ACCURACIES}, {histogram_sql()}
SELECT bin, lo, hi, n_pages, density FROM bars
"""

ACCURACY_DENSITY = f"{_ACCURACIES}, {_CURVES} SELECT i, x, density FROM curves"

METRICS_DISTINCT = f"SELECT DISTINCT file_name, {FIGURE_LIST} FROM page_metrics"

METRICS_LATEST = """
SELECT *, min(audited_at) OVER page AS first_audited_at,
       count(DISTINCT audited_at) OVER page AS n_runs
FROM page_metrics
WINDOW page AS (PARTITION BY file_name)
QUALIFY row_number() OVER (page ORDER BY audited_at DESC) = 1
"""

METRICS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY file_name, audited_at)::INT AS position, file_name, {FIGURE_LIST}
FROM page_metrics QUALIFY position <= 5
"""

METRICS_RULE_VIOLATIONS = f"""
SELECT DISTINCT file_name, audited_at, rule FROM page_metrics, LATERAL (VALUES
    ('missing_figure', list_count([{FIGURE_LIST}]) < 9 OR isnan({ACCURACY_COLUMN})),
    ('accuracy_range', NOT isnan({ACCURACY_COLUMN}) AND ({ACCURACY_COLUMN} < 0 OR {ACCURACY_COLUMN} > 100)),
    ('negative_count', character_count < 0 OR suspicious_character_count < 0
                       OR word_count < 0 OR suspicious_word_count < 0),
    ('suspicious_words', suspicious_word_count > word_count),
    ('suspicious_characters', suspicious_character_count > character_count),
    ('words_exceed_characters', word_count > character_count),
    ('scan_size', width <= 0 OR height <= 0 OR xdpi <= 0 OR ydpi <= 0)) rules(rule, broken)
WHERE broken
"""

METRICS_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS figure, count(v) AS n_values, count(*) - count(v) AS n_missing,
       count(DISTINCT v) AS n_distinct, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS minimum,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS maximum
FROM (SELECT CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS v FROM page_metrics)"""
    for name in METRIC_COLUMNS
)

METRICS_CORRELATIONS = f"""
WITH complete AS (
    SELECT {ACCURACY_COLUMN}::DOUBLE AS accuracy, {_SUSPICIOUS} AS suspicious_pct,
           * EXCLUDE (file_name, {ACCURACY_COLUMN}, title_code, audited_at)
    FROM page_metrics
    WHERE list_count([{FIGURE_LIST}]) = 9 AND isfinite({ACCURACY_COLUMN}) AND word_count > 0),
pairs AS (UNPIVOT complete ON COLUMNS(* EXCLUDE accuracy) INTO NAME measure VALUE v),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY measure ORDER BY v)
               + count(*) OVER (PARTITION BY measure, v) / 2 AS x,
           rank() OVER (PARTITION BY measure ORDER BY accuracy)
               + count(*) OVER (PARTITION BY measure, accuracy) / 2 AS y
    FROM pairs)
SELECT measure, count(*) AS n_pages, nullif(corr(v, accuracy), 'NaN') AS pearson,
       nullif(corr(x, y), 'NaN') AS spearman
FROM ranked GROUP BY measure
"""

_CHANGES = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER page THEN '{name}' END"
    for name in METRIC_COLUMNS
)

REAUDIT_CHANGES = f"""
SELECT file_name, audited_at, previous_at, changed_figures,
       CASE WHEN isfinite(gain) THEN gain END AS accuracy_gain
FROM (
    SELECT file_name, audited_at, lag(audited_at) OVER page AS previous_at,
           concat_ws(',', {_CHANGES}) AS changed_figures,
           {ACCURACY_COLUMN}::DOUBLE - lag({ACCURACY_COLUMN}::DOUBLE) OVER page AS gain
    FROM (SELECT DISTINCT * FROM page_metrics)
    WINDOW page AS (PARTITION BY file_name ORDER BY audited_at))
WHERE previous_at IS NOT NULL AND changed_figures <> ''
"""

WORD_PROPORTIONS = f"""
SELECT file_name, audited_at, {_FINE} AS fine_pct, {_SUSPICIOUS} AS suspicious_pct FROM page_metrics
"""

QUALITY_ROLLUP = f"""{CURRENT}
SELECT CASE grouping(title_code, year) WHEN 0 THEN 'year' WHEN 1 THEN 'title'
            ELSE 'all' END AS level,
       title_code, year, count(*) AS n_pages, coalesce(sum(words), 0)::BIGINT AS n_words,
       avg(accuracy) AS mean_accuracy,
       sum(accuracy * words) / sum(words) FILTER (accuracy IS NOT NULL) AS weighted_accuracy,
       100 * sum(suspicious_word_count) FILTER (words IS NOT NULL)
           / sum(words) FILTER (suspicious_word_count IS NOT NULL) AS suspicious_pct
FROM (SELECT *, CASE WHEN word_count > 0 THEN word_count END AS words FROM current)
GROUP BY ROLLUP (title_code, year)
"""

ACCURACY_TREND = f"""{CURRENT},
dated AS (SELECT * FROM current WHERE year IS NOT NULL AND accuracy IS NOT NULL)
SELECT title_code, year, count(*) AS n_pages, avg(accuracy) AS mean_accuracy,
       (SELECT avg(near.accuracy) FROM dated near
        WHERE near.title_code = dated.title_code AND abs(near.year - dated.year) <= 2)
           AS moving_accuracy,
       avg(accuracy) - lag(avg(accuracy)) OVER (PARTITION BY title_code ORDER BY year) AS change
FROM dated GROUP BY title_code, year
"""

ACCURACY_THRESHOLD_YIELD = f"""{CURRENT}
SELECT decade, threshold::INT AS threshold, count(*) FILTER (accuracy >= threshold) AS n_pages,
       coalesce(sum(word_count) FILTER (accuracy >= threshold), 0)::BIGINT AS n_words,
       n_pages / count(*) AS page_share, n_words / sum(word_count) AS word_share
FROM rated, range(0, 101, 5) thresholds(threshold) WHERE decade IS NOT NULL GROUP BY 1, 2
"""

QUALITY_BY_SCAN_FORMAT = f"""{CURRENT}
SELECT xdpi, ydpi, width // xdpi AS width_inches, count(*) AS n_pages,
       avg(accuracy) AS mean_accuracy, median(accuracy) AS median_accuracy,
       sum(word_count) / sum((width / xdpi) * (height / ydpi)) AS words_per_square_inch
FROM rated WHERE width > 0 AND height > 0 AND xdpi > 0 AND ydpi > 0 GROUP BY ALL
"""

WORST_PAGES_PER_TITLE = f"""{CURRENT}
SELECT title_code,
       row_number() OVER (
           PARTITION BY title_code ORDER BY accuracy, word_count DESC, file_name)::INT AS position,
       file_name, {ACCURACY_COLUMN}, word_count
FROM rated QUALIFY position <= 10
"""

ACCURACY_OUTLIER_PAGES = f"""{CURRENT},
quartiles AS (
    SELECT title_code, decade, quantile_cont(accuracy, 0.25) AS q1,
           quantile_cont(accuracy, 0.75) AS q3
    FROM rated GROUP BY ALL)
SELECT file_name, title_code, decade, accuracy, q1 - 1.5 * (q3 - q1) AS lower_fence
FROM rated JOIN quartiles USING (title_code, decade) WHERE accuracy < lower_fence
"""

ACCURACY_PERCENTILE_RANKS = f"""{CURRENT}
SELECT file_name, title_code, rank() OVER (ORDER BY accuracy DESC) AS archive_rank,
       cume_dist() OVER (ORDER BY accuracy) AS archive_share,
       cume_dist() OVER (PARTITION BY title_code ORDER BY accuracy) AS title_share
FROM current WHERE accuracy IS NOT NULL
"""

POOR_ISSUE_RUNS = f"""{CURRENT},
issues AS (
    SELECT title_code, regexp_extract(file_name, '^(.*)/', 1) AS issue, count(*) AS pages,
           sum(accuracy) AS accuracy_sum, avg(accuracy) < 70 AS is_poor
    FROM rated WHERE year IS NOT NULL AND file_name LIKE '%/%/%' GROUP BY ALL),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY title_code ORDER BY issue)
            - row_number() OVER (PARTITION BY title_code, is_poor ORDER BY issue) AS stretch
    FROM issues)
SELECT title_code, min(issue) AS first_issue, max(issue) AS last_issue, count(*) AS n_issues,
       sum(pages)::BIGINT AS n_pages, sum(accuracy_sum) / sum(pages) AS mean_accuracy
FROM stretches WHERE is_poor GROUP BY title_code, stretch HAVING n_issues >= 3
"""
