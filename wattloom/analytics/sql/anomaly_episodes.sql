WITH flagged AS (
    SELECT *, if(z_score > 0, 'high', 'low') AS direction,
           event_hour - to_hours(row_number() OVER (PARTITION BY building_id, device_id, z_score > 0
                                                    ORDER BY event_hour)) AS run,
           count(*) OVER (PARTITION BY building_id, event_hour, z_score > 0) - 1 AS neighbours
    FROM ${energy_anomalies}
    WHERE is_anomaly AND event_hour IS NOT NULL)
SELECT building_id, device_id, min(event_hour) AS episode_start, max(event_hour) + INTERVAL 1 HOUR AS episode_end,
       direction, count(*) AS hour_count, max(abs(z_score)) AS peak_abs_z,
       4 * sum(avg_energy_kwh - mean_energy_kwh) AS excess_kwh, arg_min(neighbours, event_hour) AS concurrent_devices
FROM flagged
GROUP BY building_id, device_id, direction, run
