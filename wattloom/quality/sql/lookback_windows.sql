WITH windows AS (
    SELECT started_at, lag(started_at) OVER w AS previous_start,
           if(previous_start IS NULL, NULL,
              coalesce(lag(latest_event_timestamp) OVER w, TIMESTAMP '1970-01-01') - INTERVAL 2 DAY) AS window_start
    FROM (SELECT DISTINCT started_at, latest_event_timestamp FROM ${check_recent_data})
    WINDOW w AS (ORDER BY started_at)),
seen AS (
    SELECT windows.*, ingested_at, previous_start IS NULL OR ingested_at > previous_start AS is_new,
           previous_start IS NULL OR ("timestamp" >= window_start) IS TRUE AS is_read
    FROM windows LEFT JOIN ${meter_readings} ON ingested_at <= started_at)
SELECT started_at, window_start, count(ingested_at) FILTER (is_new) AS new_rows,
       count(ingested_at) FILTER (is_read) AS rows_in_window,
       count(ingested_at) FILTER (is_new AND NOT is_read) AS new_rows_skipped
FROM seen
GROUP BY ALL
