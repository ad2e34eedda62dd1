SELECT building_id, device_id, count(*) AS hour_count,
       avg(avg_energy_kwh) AS mean_energy_kwh, stddev_samp(avg_energy_kwh) AS stddev_energy_kwh
FROM ${device_hourly_energy}
WHERE building_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY ALL
