SELECT *, (abs(z_score) >= 2) IS TRUE AS is_anomaly
FROM (SELECT building_id, device_id, event_hour, avg_energy_kwh, count(*) OVER w AS baseline_hours,
             if(count(*) OVER w >= 24 AND stddev_samp(avg_energy_kwh) OVER w >= 1e-9,
                (avg_energy_kwh - avg(avg_energy_kwh) OVER w) / stddev_samp(avg_energy_kwh) OVER w, NULL) AS z_score
      FROM ${known_device_hours}
      WINDOW w AS (PARTITION BY building_id, device_id ORDER BY event_hour
                   RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
