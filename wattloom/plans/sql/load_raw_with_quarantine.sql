-- DuckDB's parser also admits NaN, Infinity and trailing commas, which are looked for outside strings.
WITH lines AS (
    SELECT *, if(json_valid(line_text) AND regexp_matches(line_text, '^[ \t\r\n]*\{')
                 AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i)nan|inf|,\s*[}\]]'),
                 line_text, NULL)::JSON AS doc
    FROM landing_lines
    WHERE NOT regexp_full_match(line_text, '[ \t\r\n]*')),
fields AS (
    SELECT file_name, line_no, name, json_type(doc, '/' || name) AS kind, doc ->> ('/' || name) AS content,
           regexp_extract(content, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$', ['clock', 'sign', 'h', 'm']) AS t,
           try_cast(t['clock'] AS TIMESTAMP)
               - to_minutes(coalesce(try_cast(t['sign'] || t['h'] AS INT) * 60
                                     + try_cast(t['sign'] || t['m'] AS INT), 0)) AS as_time,
           try_cast(content AS DOUBLE) AS as_number,
           CASE WHEN name IN ('energy_consumption', 'temperature')
                    THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(as_number) OR kind = 'NULL'
                WHEN name IN ('timestamp', 'ingested_at') THEN as_time IS NOT NULL OR kind = 'NULL'
                WHEN name IN ('ingestion_batch_id', 'event_id', 'device_id', 'building_id', 'status', 'source_file')
                    THEN kind IN ('VARCHAR', 'NULL') END AS is_valid
    FROM (SELECT *, unnest(json_keys(doc)) AS name FROM lines)),
judged AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN any_value(doc) IS NULL THEN 'malformed' WHEN count(name) > count(is_valid) THEN 'unknown_field'
                WHEN NOT bool_and(is_valid) THEN 'bad_value' ELSE 'loaded' END AS outcome
    FROM lines LEFT JOIN fields USING (file_name, line_no)
    GROUP BY ALL)
SELECT j.file_name, j.line_no, outcome,
       max(content) FILTER (name = 'ingestion_batch_id') AS ingestion_batch_id,
       max(content) FILTER (name = 'event_id') AS event_id,
       max(content) FILTER (name = 'device_id') AS device_id,
       max(content) FILTER (name = 'building_id') AS building_id,
       max(as_time) FILTER (name = 'timestamp') AS "timestamp",
       max(as_number) FILTER (name = 'energy_consumption') AS energy_consumption,
       max(as_number) FILTER (name = 'temperature') AS temperature,
       max(content) FILTER (name = 'status') AS status,
       max(as_time) FILTER (name = 'ingested_at') AS ingested_at,
       max(content) FILTER (name = 'source_file') AS source_file,
       if(outcome = 'loaded', NULL, line_text) AS rejected_text
FROM judged j LEFT JOIN fields f ON f.file_name = j.file_name AND f.line_no = j.line_no AND outcome = 'loaded'
GROUP BY ALL
