WITH timed AS (
    SELECT device_id, event_id, try_strptime(regexp_extract(event_id, '_([0-9]{12})$', 1), '%Y%m%d%H%M') AS nominal_at,
           date_diff('minute', nominal_at, time_bucket(INTERVAL 1 MINUTE, event_timestamp)) AS shift_minutes
    FROM ${stage_events}
    WHERE device_id IS NOT NULL)
SELECT device_id, shift_minutes, count(*) AS events, min(nominal_at) AS first_nominal_at,
       max(nominal_at) AS last_nominal_at, count(*) FILTER (has_twin) AS also_unshifted
FROM (SELECT *, bool_or(shift_minutes = 0) OVER (PARTITION BY device_id, event_id) AS has_twin FROM timed)
WHERE shift_minutes <> 0
GROUP BY ALL
