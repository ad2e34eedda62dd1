SELECT d.device_id, d.building_id, max("timestamp") AS last_event_at,
       (epoch_us(as_of) - epoch_us(max("timestamp"))) // 60000000 AS silent_minutes
FROM (SELECT *, TIMESTAMP '2026-01-05 01:00:00' AS as_of FROM device_registry) d
LEFT JOIN ${meter_readings} r ON r.device_id = d.device_id AND "timestamp" <= as_of AND ingested_at <= as_of
WHERE as_of >= coalesce(installed_at, '-infinity') AND as_of < coalesce(retired_at, 'infinity')
GROUP BY d.device_id, d.building_id, as_of
HAVING (last_event_at + INTERVAL 6 HOUR >= as_of) IS NOT TRUE
