"""DuckDB SQL equivalents of the book queries."""

from foliomill.schemas import CATALOGUE_SCHEMA, STRING, STRING_ARRAY

_SPACE = r"[\t-\r\x1c-\x20\x85\pZ]"
_YEAR = "CASE WHEN regexp_full_match(date, '[0-9]{4}') THEN date::INT END"
BELONGS = "folder = identifier[:4] AND starts_with(name, identifier) AND content <> ''"
_VOLUME_COUNT = f"(SELECT count(*) FROM files WHERE {BELONGS}) AS number_of_volumes"

LOADED = rf"""
WITH named AS (
    SELECT *, regexp_extract(file_name, '^(.*)/', 1) AS folder,
           string_split(file_name, '/')[-1] AS name, string_split(name, '_') AS pieces,
           CASE WHEN json_valid(content) THEN content::JSON END AS document
    FROM volume_files),
entries AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY'
                   THEN json_extract(document, '$[*]') END AS pairs
    FROM named),
files AS (
    SELECT file_name, content, modified_at, folder, name,
           coalesce(CASE WHEN len(pieces) = 3 AND regexp_full_match(pieces[2], '[+-]?[0-9]+')
                         THEN try_cast(pieces[2] AS INT) END, 0) AS number,
           CASE WHEN len(pairs) = len([pair FOR pair IN pairs
                    IF json_array_length(pair) = 2 AND json_type(pair, '$[0]') LIKE '%BIGINT'
                       AND try_cast((pair ->> 0) AS INT) IS NOT NULL
                       AND json_type(pair, '$[1]') = 'VARCHAR'])
                THEN [{{page: (pair ->> 0)::INT, text: (pair ->> 1)}} FOR pair IN pairs]
           END AS text_lines
    FROM entries),
books AS (SELECT *, {_VOLUME_COUNT} FROM book_catalogue),
volumes AS (SELECT identifier, files.* FROM book_catalogue JOIN files ON {BELONGS}),
distinct_books AS (
    SELECT identifier, count(*) AS n_records, min({_YEAR}) AS year, min(nullif(place, '')) AS place
    FROM book_catalogue GROUP BY identifier),
matches AS (SELECT * FROM distinct_books JOIN files ON {BELONGS}),
book_pages AS (
    SELECT identifier, file_name, generate_subscripts(text_lines, 1)::INT AS position, number,
           unnest(text_lines, recursive := true), year
    FROM matches),
worded_pages AS (
    SELECT *, [lower(run) FOR run IN regexp_extract_all(text, '[\pL\pM]+')] AS words
    FROM book_pages),
accepted AS (SELECT DISTINCT lower(word) AS word FROM lexicon),
words AS (
    SELECT *, word IN (SELECT word FROM accepted) AS known
    FROM (SELECT identifier, file_name, year, unnest(words) AS word FROM worded_pages))"""

UPDATED = f"""{LOADED},
changes AS (
    SELECT * FROM catalogue_updates
    QUALIFY row_number() OVER (
        PARTITION BY identifier ORDER BY updated_at DESC, update_id DESC) = 1),
updated AS (
    SELECT *, {_VOLUME_COUNT} FROM (
        SELECT * FROM book_catalogue ANTI JOIN changes USING (identifier)
        UNION ALL BY NAME SELECT * FROM changes WHERE NOT is_deleted))"""

READ_CATALOGUE = """
SELECT * REPLACE (to_json(authors)::VARCHAR AS authors, to_json(corporate)::VARCHAR AS corporate,
                  to_json(pdf)::VARCHAR AS pdf, to_json(imgs)::VARCHAR AS imgs)
FROM book_catalogue
"""

READ_VOLUME_FILES = (
    f"{LOADED} SELECT folder AS shard, name AS base_name, text_lines FROM files"
)

WITH_VOLUME_NUMBER = f"{LOADED} SELECT file_name, number FROM files"

MATCH_VOLUMES = f"""{LOADED}
SELECT identifier, file_name, number, coalesce(len(text_lines), 0) AS n_pages FROM volumes
"""

WITH_VOLUME_COUNTS = f"{LOADED} SELECT identifier, number_of_volumes FROM books"

BOOK_INGEST = f"""{LOADED}
SELECT identifier, title, publisher, date, shelfmarks,
       coalesce(len(flatten(map_values(authors))), 0) AS n_author_names,
       coalesce(cardinality(pdf), 0)::BIGINT AS n_pdfs,
       coalesce(len(flatten(flatten([map_values(pages) FOR pages IN map_values(imgs)]))), 0)
           AS n_images,
       number_of_volumes
FROM books
"""

BOOK_INGEST_VOLUMES = f"{LOADED} SELECT identifier, number, text_lines FROM volumes"

BOOK_INGEST_REPORT = f"""{LOADED}
SELECT (SELECT count(*) FROM books) AS n_books, (SELECT count(*) FROM volumes) AS n_volumes
"""

BOOK_INGEST_VALIDATION = f"""{LOADED}
SELECT 'bad_identifier' AS problem, identifier AS subject FROM distinct_books
    WHERE NOT regexp_full_match(identifier, '[0-9]{{9}}')
UNION SELECT 'repeated_identifier', identifier FROM distinct_books WHERE n_records > 1
UNION SELECT 'no_files', identifier FROM books WHERE number_of_volumes = 0
UNION SELECT 'repeated_number', identifier FROM matches
    GROUP BY identifier, number HAVING count(*) > 1
UNION SELECT 'empty_file', file_name FROM files WHERE content = ''
UNION SELECT if(EXISTS (FROM distinct_books
                        WHERE identifier <> '' AND starts_with(name, identifier)),
                'wrong_folder', 'orphan_file'), file_name
    FROM files ANTI JOIN matches USING (file_name) WHERE content <> ''
UNION SELECT 'shared_file', file_name FROM matches GROUP BY file_name HAVING count(*) > 1
UNION SELECT 'undecodable_file', file_name FROM matches WHERE text_lines IS NULL
"""

BOOK_LOOKUP = f"""{LOADED}
SELECT identifier, count(*) AS n_requests,
       (SELECT count(*) FROM books WHERE books.identifier = asked.identifier) AS n_records,
       (SELECT count(*) FROM volumes WHERE volumes.identifier = asked.identifier) AS n_volumes,
       (SELECT coalesce(sum(len(text_lines)), 0)::BIGINT FROM volumes
        WHERE volumes.identifier = asked.identifier) AS n_pages,
       (SELECT min(title[1]) FROM books WHERE books.identifier = asked.identifier) AS first_title
FROM lookup_requests asked WHERE identifier IS NOT NULL GROUP BY identifier
"""

CATALOGUE_UPSERT = f"""{UPDATED}
SELECT identifier, title, publisher, edition, place, date, number_of_volumes, update_id FROM updated
"""

CATALOGUE_FIELD_PROFILE = " UNION ALL ".join(f"""
SELECT '{field.name}' AS field, count(*) - count(size) AS n_null,
       count(*) FILTER (size = 0) AS n_empty, count(*) FILTER (size > 0) AS n_filled,
       max(size)::BIGINT AS max_size
FROM (SELECT {"len" if field.dataType in (STRING, STRING_ARRAY) else "cardinality"}({field.name}) AS size
      FROM book_catalogue)""" for field in CATALOGUE_SCHEMA)

CATALOGUE_DATE_CHECK = rf"""
WITH tokens AS (
    SELECT DISTINCT identifier, date, datefield, regexp_extract_all(datefield, '[0-9]+|[^0-9]') AS t
    FROM book_catalogue),
years AS (
    SELECT *, flatten([
        [t[i]::INT] || [y::INT FOR y IN range(t[i]::INT, t[i]::INT + 100)
                        IF t[i + 1] = '-' AND t[i + 2] = printf('%02d', y % 100)]
        FOR i IN range(1, len(t) + 1) IF regexp_full_match(t[i], '[0-9]{{4}}')]) AS years
    FROM tokens)
SELECT identifier, date, datefield, list_min(years) AS first_year, list_max(years) AS last_year,
       coalesce(regexp_matches(datefield, '[0-9]-$'), false) AS is_open,
       coalesce(regexp_matches(datefield, '[?\[\]]'), false) AS is_uncertain,
       {_YEAR} BETWEEN first_year AND last_year AS agrees
FROM years
"""

VOLUME_COVERAGE = f"""{LOADED},
listed AS (
    SELECT DISTINCT identifier, try_cast(key AS INT) AS number, true AS is_listed
    FROM (SELECT identifier, unnest(map_keys(pdf)) AS key FROM book_catalogue)
    WHERE regexp_full_match(key, '[0-9]{{1,9}}')),
found AS (SELECT identifier, number, count(*) AS n FROM matches GROUP BY ALL)
SELECT identifier, number, coalesce(n, 0) AS n_files,
       CASE WHEN n IS NULL THEN 'text_missing' WHEN is_listed THEN 'both' ELSE 'not_listed' END
           AS status
FROM listed FULL JOIN found USING (identifier, number)
"""

AUTHOR_HOLDINGS = f"""{LOADED},
roles AS (
    SELECT *, 'person' AS name_kind, unnest(map_entries(authors)) AS entry FROM books
    UNION ALL SELECT *, 'corporate', unnest(map_entries(corporate)) FROM books),
credits AS (
    SELECT name_kind, entry.key AS role, unnest(entry.value) AS name, identifier,
           number_of_volumes, {_YEAR} AS year
    FROM roles)
SELECT name_kind, role, name, count(DISTINCT identifier) AS n_books,
       list_sum([book[2] FOR book IN list(DISTINCT (identifier, number_of_volumes))])::BIGINT
           AS n_volumes,
       min(year) AS first_year, max(year) AS last_year
FROM credits WHERE name <> '' GROUP BY 1, 2, 3
"""

HOLDINGS_BY_DECADE_AND_PLACE = f"""{LOADED}
SELECT ['both', 'decade', 'place', 'all'][grouping(decade, place) + 1] AS level, decade, place,
       count(DISTINCT identifier) AS n_books, count(file_name) AS n_volumes,
       coalesce(sum(len(text_lines)), 0)::BIGINT AS n_pages,
       coalesce(sum(list_sum([len(entry.text) FOR entry IN text_lines])), 0)::BIGINT AS n_characters
FROM (SELECT *, year // 10 * 10 AS decade FROM distinct_books LEFT JOIN files ON {BELONGS})
GROUP BY CUBE (decade, place)
"""

RELATED_BOOK_GROUPS = r"""
WITH RECURSIVE works AS (
    SELECT identifier, [regexp_replace(lower(part), '[^\pL\pM\p{Nd}]', '', 'g')
                        FOR part IN [title[1], authors['creator'][1]]] AS work
    FROM book_catalogue),
ties AS (
    SELECT identifier, work AS tie FROM works WHERE work[1] <> '' AND work[2] <> ''
    UNION SELECT identifier, [shelfmark]
    FROM (SELECT identifier, unnest(shelfmarks) AS shelfmark FROM book_catalogue)
    WHERE shelfmark <> ''),
links AS (SELECT DISTINCT a.identifier AS a, b.identifier AS b FROM ties a JOIN ties b USING (tie)),
reach(identifier, other) AS (
    SELECT identifier, identifier FROM book_catalogue
    UNION SELECT identifier, b FROM reach JOIN links ON other = a)
SELECT identifier, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY identifier
"""

BOOK_PAGES = f"{LOADED} SELECT * FROM book_pages"

VOLUME_FULL_TEXT = f"""{LOADED}
SELECT identifier, number,
       trim(regexp_replace(array_to_string([entry.text FOR entry IN text_lines], ' '),
                           '{_SPACE}+', ' ', 'g'), ' ') AS text_full
FROM volumes
"""

VOLUME_PAGE_AUDIT = f"""{LOADED},
marked AS (
    SELECT *, regexp_full_match(text, '{_SPACE}*') AS is_blank, lag(page) OVER volume AS previous,
           position - coalesce(max(position) FILTER (NOT is_blank) OVER volume, 0) AS blank_run
    FROM book_pages WINDOW volume AS (PARTITION BY identifier, file_name ORDER BY position))
SELECT identifier, file_name, count(*) AS n_pages, count(*) FILTER (is_blank) AS n_blank,
       max(blank_run)::BIGINT AS longest_blank_run,
       greatest(max(page), 0) - count(DISTINCT page) FILTER (page > 0) AS n_skipped,
       count(*) - count(DISTINCT page) AS n_repeated,
       count(*) FILTER (page < previous) AS n_backward
FROM marked GROUP BY ALL
"""

ILLUSTRATION_PAGE_TEXT = f"""{LOADED},
by_volume AS (SELECT identifier, unnest(map_entries(imgs)) AS volume FROM book_catalogue),
by_page AS (SELECT *, unnest(map_entries(volume.value)) AS plate FROM by_volume),
images AS (
    SELECT DISTINCT identifier, try_cast(volume.key AS INT) AS number,
           try_cast(plate.key AS INT) AS page, unnest(plate.value) AS image_id
    FROM by_page
    WHERE regexp_full_match(volume.key || ' ' || plate.key, '[0-9]{{1,9}} [0-9]{{1,9}}'))
SELECT identifier, number, page, image_id, first(text ORDER BY file_name, position) AS text
FROM images LEFT JOIN book_pages USING (identifier, number, page)
WHERE image_id IS NOT NULL GROUP BY ALL
"""

BOOK_OCR_QUALITY = f"""{LOADED}
SELECT identifier, file_name, matches.year, count(word) AS word_count,
       count(*) FILTER (NOT known) AS suspicious_word_count,
       coalesce(suspicious_word_count / nullif(word_count, 0) * 100, 0) AS suspicious_pct
FROM matches LEFT JOIN words USING (identifier, file_name)
WHERE len(text_lines) > 0 GROUP BY 1, 2, 3
"""

# DuckDB's edit distance counts bytes, so it is only a prefilter for the exact check on each pair.
OCR_MISREADING_CANDIDATES = f"""{LOADED},
counts AS (SELECT word, known, count(*) AS occurrences FROM words GROUP BY ALL),
candidates AS (
    SELECT word AS candidate, coalesce(occurrences, 0) AS frequency
    FROM accepted LEFT JOIN counts USING (word)),
near AS MATERIALIZED (
    SELECT * FROM counts JOIN candidates ON abs(len(word) - len(candidate)) <= 1
    WHERE NOT known
      AND levenshtein(word, candidate) <= 1 + strlen(word || candidate) - len(word || candidate))
SELECT word, occurrences, count(*) AS n_candidates,
       first(candidate ORDER BY frequency DESC, candidate) AS correction
FROM near
WHERE list_bool_or([
    left(word, i) = left(candidate, i) AND (
        substr(word, i + 2) IN (substr(candidate, i + 1), substr(candidate, i + 2))
        OR substr(word, i + 1) = substr(candidate, i + 2))
    FOR i IN range(len(word) + 1)])
GROUP BY ALL
"""

OCR_LETTER_CONFUSIONS = f"""
SELECT if(len(word) <= len(correction), correction[shared + 1], '') AS printed,
       if(len(word) >= len(correction), word[shared + 1], '') AS read_as,
       count(*) AS n_words, sum(occurrences)::BIGINT AS occurrences,
       first(word ORDER BY occurrences DESC, word) AS example
FROM (SELECT *, list_max([n FOR n IN range(len(word) + 1) IF starts_with(correction, word[:n])])
                    AS shared
      FROM ({OCR_MISREADING_CANDIDATES}) WHERE n_candidates = 1)
GROUP BY 1, 2
"""

KEYWORD_IN_CONTEXT = f"""{LOADED}
SELECT identifier, file_name, position, word_no, page, year,
       array_to_string(words[greatest(word_no - 5, 1):word_no - 1], ' ') AS left_context,
       array_to_string(words[word_no + 1:word_no + 5], ' ') AS right_context
FROM (SELECT *, generate_subscripts(words, 1)::INT AS word_no FROM worded_pages)
WHERE words[word_no] = 'engine'
"""

WORD_TRENDS_BY_DECADE = f"""{LOADED}
SELECT decade, word, count(*) AS occurrences, count(DISTINCT identifier) AS n_books,
       count(*) * 1e6 / sum(count(*)) OVER (PARTITION BY decade) AS per_million
FROM (SELECT *, year // 10 * 10 AS decade FROM words WHERE known AND year IS NOT NULL)
GROUP BY decade, word
"""

LOOKUP_BY_IDENTIFIER = """
SELECT identifier, title, publisher, date
FROM book_catalogue SEMI JOIN lookup_requests USING (identifier)
"""

CATALOGUE_UNDECLARED_FIELDS = f"""
WITH RECURSIVE nodes AS (
    SELECT identifier, '' AS path, to_json(stored) AS node FROM ({LOADED} FROM books) stored
    UNION ALL
    SELECT identifier,
           path || '/' || replace(replace(step, '~', '~0'), '/', '~1'),
           json_extract(node, '/' || replace(replace(step, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(if(json_type(node) = 'ARRAY',
                              range(json_array_length(node)::BIGINT)::VARCHAR[],
                              json_keys(node))) AS step
          FROM nodes))
SELECT identifier, path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'empty_array' WHEN 'OBJECT' THEN 'empty_object'
            ELSE 'number' END AS kind,
       node ->> '$' AS value, count(*) AS n_records
FROM nodes
WHERE json_type(node) NOT IN ('NULL', 'ARRAY', 'OBJECT') OR node::VARCHAR IN ('[]', '{{}}')
GROUP BY ALL
"""

BOOK_SEARCH_INDEX = f"""{LOADED},
lengths AS (SELECT identifier, count(*) AS n_words FROM words GROUP BY identifier),
totals AS (SELECT count(*) AS n, avg(n_words) AS m FROM lengths),
hits AS (
    SELECT identifier, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM words WHERE word IN ('engine', 'engines') GROUP BY identifier, word)
SELECT identifier, n_words, count(*) AS n_terms, sum(f)::BIGINT AS n_hits,
       sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n_words / m)))
           AS score
FROM hits JOIN lengths USING (identifier), totals GROUP BY identifier, n_words
"""

CORRECTED_PAGE_TEXT = rf"""{LOADED},
fixes AS (SELECT word, correction FROM ({OCR_MISREADING_CANDIDATES}) WHERE n_candidates = 1),
pieces AS (
    SELECT identifier, file_name, position, unnest(cut) AS piece, generate_subscripts(cut, 1) AS n
    FROM (SELECT *, [''] || regexp_extract_all(text, '[\pL\pM]+|[^\pL\pM]+') AS cut
          FROM book_pages))
SELECT identifier, file_name, position,
       string_agg(CASE WHEN correction IS NULL THEN piece
                       WHEN regexp_full_match(piece, '(\P{{Ll}}*\p{{Lu}}){{2}}\P{{Ll}}*')
                           THEN upper(correction)
                       WHEN regexp_matches(piece, '^\p{{Lu}}')
                           THEN upper(correction[1]) || correction[2:]
                       ELSE correction END, '' ORDER BY n) AS corrected_text,
       count(*) FILTER (regexp_matches(piece, '[\pL\pM]')) AS word_count,
       count(correction) AS n_corrected,
       word_count - count(accepted.word) FILTER (regexp_matches(piece, '[\pL\pM]'))
           AS suspicious_before,
       suspicious_before - n_corrected AS suspicious_after,
       coalesce(suspicious_before / nullif(word_count, 0) * 100, 0) AS pct_before,
       coalesce(suspicious_after / nullif(word_count, 0) * 100, 0) AS pct_after
FROM pieces LEFT JOIN fixes ON lower(piece) = fixes.word
     LEFT JOIN accepted ON lower(piece) = accepted.word
GROUP BY identifier, file_name, position
"""
