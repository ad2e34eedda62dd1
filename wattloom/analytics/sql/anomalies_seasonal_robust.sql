SELECT * EXCLUDE (peers),
       if(peers >= 5 AND mad_kwh >= 1e-9, 0.6745 * ((avg_energy_kwh - median_kwh) / mad_kwh), NULL) AS robust_score,
       (abs(robust_score) >= 3.5) IS TRUE AS is_anomaly
FROM (SELECT building_id, device_id, event_hour, avg_energy_kwh, median(avg_energy_kwh) OVER w AS median_kwh,
             mad(avg_energy_kwh) OVER w AS mad_kwh, count(*) OVER w AS peers
      FROM ${known_device_hours}
      WINDOW w AS (PARTITION BY building_id, device_id, hour(event_hour), isodow(event_hour) > 5))
