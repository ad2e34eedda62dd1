SELECT device_id, period_start, count(*) AS raw_rows,
       count(*) FILTER (energy_consumption IS NULL OR temperature IS NULL) AS null_rows,
       null_rows / raw_rows AS null_ratio
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, "timestamp") - to_hours(unnest([0, 6, 12, 18])) AS period_start
      FROM meter_readings
      WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY device_id, period_start
HAVING raw_rows >= 20 AND 100 * null_rows > 15 * raw_rows
