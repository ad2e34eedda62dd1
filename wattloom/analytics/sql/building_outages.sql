WITH down_slots AS (
    SELECT building_id, time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS slot,
           list(DISTINCT device_id) FILTER (status_normalized = 'offline') AS offline
    FROM ${stage_events}
    WHERE building_id IS NOT NULL AND device_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY building_id, slot
    HAVING len(offline) >= 2 AND 2 * len(offline) >= count(DISTINCT device_id))
SELECT building_id, min(slot) AS outage_start, max(slot) + INTERVAL 15 MINUTE AS outage_end,
       max(len(offline)) AS peak_offline_devices, len(list_distinct(flatten(list(offline)))) AS affected_devices
FROM (SELECT *, slot - to_minutes(15 * row_number() OVER (PARTITION BY building_id ORDER BY slot)) AS run
      FROM down_slots)
GROUP BY building_id, run
