WITH slots AS (
    SELECT device_id, slot_time::DATE AS slot_date, building_id, covered IS NULL AS is_missing,
           count(covered) OVER (PARTITION BY device_id ORDER BY slot_time) AS stretch
    FROM ${expected_reading_grid}
    LEFT JOIN (SELECT DISTINCT device_id, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS slot_time, true AS covered
               FROM ${meter_readings}) USING (device_id, slot_time))
SELECT device_id, slot_date, building_id, sum(slots)::BIGINT AS expected_slots, sum(missing)::BIGINT AS missing_slots,
       max(missing) AS longest_missing_run, sum(slots - missing) / sum(slots) AS completeness
FROM (SELECT device_id, slot_date, building_id, stretch, count(*) AS slots, count(*) FILTER (is_missing) AS missing
      FROM slots GROUP BY ALL)
GROUP BY ALL
