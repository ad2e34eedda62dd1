WITH times AS (
    SELECT device_id, "timestamp" AS t, count(*) AS copies,
           t > lag(t) OVER (PARTITION BY device_id ORDER BY t) + INTERVAL 60 MINUTE AS follows_gap
    FROM meter_readings
    WHERE device_id IS NOT NULL AND t IS NOT NULL
    GROUP BY device_id, t)
SELECT device_id, min(t) AS session_start, max(t) AS session_end, sum(copies)::BIGINT AS raw_rows
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY device_id ORDER BY t) AS session FROM times)
GROUP BY device_id, session
