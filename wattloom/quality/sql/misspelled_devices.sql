WITH reported AS (
    SELECT device_id, count(*) AS raw_rows, min("timestamp") AS first_event_at, max("timestamp") AS last_event_at
    FROM meter_readings
    WHERE device_id NOT IN (SELECT device_id FROM device_registry)
    GROUP BY ALL)
SELECT r.device_id, min(d.device_id) AS registered_device_id, raw_rows, first_event_at, last_event_at
FROM reported r
JOIN device_registry d ON nullif(lower(regexp_replace(d.device_id, '[[:^alnum:]]', '', 'g')), '')
                        = lower(regexp_replace(r.device_id, '[[:^alnum:]]', '', 'g'))
GROUP BY ALL
HAVING count(*) = 1
