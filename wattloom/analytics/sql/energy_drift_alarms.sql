WITH RECURSIVE hours AS MATERIALIZED (SELECT * FROM ${known_device_hours}),
scored AS MATERIALIZED (
    SELECT building_id, device_id, event_hour, (avg_energy_kwh - mean) / spread AS z,
           row_number() OVER (PARTITION BY building_id, device_id ORDER BY event_hour) AS step
    FROM hours
    NATURAL JOIN (SELECT building_id, device_id, avg(avg_energy_kwh) AS mean, stddev_samp(avg_energy_kwh) AS spread
                  FROM hours WHERE event_hour < '2025-12-22' GROUP BY ALL HAVING count(*) >= 24 AND spread >= 1e-9)
    WHERE event_hour >= '2025-12-22'),
walk AS (
    SELECT building_id, device_id, event_hour, step, greatest(z - 0.5, 0) AS score FROM scored WHERE step = 1
    UNION ALL
    SELECT s.building_id, s.device_id, s.event_hour, s.step, greatest(if(score > 20, 0, score) + z - 0.5, 0)
    FROM walk w JOIN scored s ON s.building_id = w.building_id AND s.device_id = w.device_id AND s.step = w.step + 1)
SELECT building_id, device_id, event_hour AS alarm_hour,
       row_number() OVER (PARTITION BY building_id, device_id ORDER BY event_hour) AS alarm_number, score AS drift_score
FROM walk
WHERE score > 20
