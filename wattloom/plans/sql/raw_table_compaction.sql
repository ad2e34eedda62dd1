SELECT "timestamp"::DATE AS event_date, building_id, count(*) AS raw_rows, count(DISTINCT device_id) AS devices,
       fsum(energy_consumption) AS energy_sum
FROM meter_readings
GROUP BY ALL
