WITH reports AS (
    SELECT device_id, least("timestamp", ingested_at) AS t
    FROM meter_readings
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
watched AS (
    SELECT *, greatest(installed_at, (SELECT min(ingested_at) FROM meter_readings)) AS watched_from
    FROM device_registry),
marks AS (
    SELECT device_id, t FROM reports NATURAL JOIN watched WHERE t >= watched_from
    UNION
    SELECT device_id, watched_from FROM watched),
gaps AS (
    SELECT *, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS returned_at,
           coalesce(returned_at, newest) AS silent_until, (retired_at <= silent_until) IS TRUE AS is_retired
    FROM (SELECT *, (SELECT max(ingested_at) FROM meter_readings) AS newest FROM marks) NATURAL JOIN watched)
SELECT device_id, building_id, t AS silent_since, t + INTERVAL 6 HOUR AS raised_at,
       if(is_retired, retired_at, returned_at) AS cleared_at,
       CASE WHEN is_retired THEN 'retired' WHEN returned_at IS NULL THEN 'standing' ELSE 'cleared' END AS alert_state
FROM gaps
WHERE raised_at < if(is_retired, retired_at, silent_until)
