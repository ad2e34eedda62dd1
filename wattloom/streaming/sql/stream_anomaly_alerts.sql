WITH hours AS MATERIALIZED ${device_hourly_energy},
     earlier AS (SELECT * FROM hours WHERE event_hour < '2025-12-29')
SELECT building_id, device_id, event_hour, avg_energy_kwh,
       (avg_energy_kwh - mean_energy_kwh) / stddev_energy_kwh AS z_score
FROM hours NATURAL JOIN ${device_energy_baselines device_hourly_energy=earlier}
WHERE event_hour >= '2025-12-29' AND stddev_energy_kwh >= 1e-9 AND abs(z_score) >= 2
