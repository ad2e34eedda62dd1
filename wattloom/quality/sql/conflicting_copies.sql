WITH copies AS (
    SELECT *, (energy_consumption, temperature, status_normalized) AS content,
           ingested_at = max(ingested_at) OVER (PARTITION BY event_id, device_id, "timestamp") AS is_newest
    FROM ${labelled_readings})
SELECT e.event_id, e.device_id, event_timestamp, count(*) AS copies, count(DISTINCT content) AS contents,
       count(DISTINCT c.ingested_at) AS loads, count(DISTINCT content) FILTER (is_newest) > 1 AS decided_by_tie,
       energy_consumption_kwh AS kept_energy_kwh
FROM copies c
JOIN ${stage_events} e
  ON e.event_id IS NOT DISTINCT FROM c.event_id AND e.device_id IS NOT DISTINCT FROM c.device_id
 AND e.event_timestamp IS NOT DISTINCT FROM c."timestamp"
GROUP BY ALL
HAVING contents > 1
