SELECT building_id, device_id, event_date, event_hour, avg_energy_kwh, mean_energy_kwh, stddev_energy_kwh,
       if(stddev_energy_kwh >= 1e-9, (avg_energy_kwh - mean_energy_kwh) / stddev_energy_kwh, NULL) AS z_score,
       (abs(z_score) >= 2) IS TRUE AS is_anomaly
FROM ${device_hourly_energy} NATURAL LEFT JOIN ${device_energy_baselines}
