SELECT building_id, device_id, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS event_hour, event_date,
       avg(energy_consumption_kwh) AS avg_energy_kwh, max(energy_consumption_kwh) AS peak_energy_kwh,
       avg(temperature_celsius) AS avg_temperature_celsius, count(*) AS events_in_hour
FROM ${stage_events}
WHERE energy_consumption_kwh IS NOT NULL
GROUP BY ALL
