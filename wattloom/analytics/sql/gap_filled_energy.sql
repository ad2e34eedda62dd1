WITH measured AS (
    SELECT device_id, time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS slot_time,
           avg(energy_consumption_kwh) AS energy_kwh
    FROM ${stage_events}
    WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL AND energy_consumption_kwh IS NOT NULL
    GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('minute', slot_time, lead(slot_time) OVER w) AS minutes, lead(energy_kwh) OVER w AS far_kwh
    FROM measured
    WINDOW w AS (PARTITION BY device_id ORDER BY slot_time)
    QUALIFY minutes <= 135)
SELECT *, false AS is_filled FROM measured
UNION ALL
SELECT device_id, slot_time + to_minutes(passed), (energy_kwh * (minutes - passed) + far_kwh * passed) / minutes, true
FROM (SELECT *, unnest(range(15, minutes, 15)) AS passed FROM gaps)
