SELECT h.building_id, h.event_date,
       avg(avg_energy_kwh) AS building_avg_energy_kwh, max(peak_energy_kwh) AS building_peak_energy_kwh,
       avg(avg_temperature_celsius) AS building_avg_temperature_celsius, sum(events_in_hour)::BIGINT AS total_events,
       invalid_negative_energy_events, null_metric_events, avg_null_ratio, offline_events
FROM ${device_hourly_energy} h
LEFT JOIN ${building_quality_rollup} q ON q.building_id = h.building_id AND q.event_date = h.event_date
GROUP BY ALL
