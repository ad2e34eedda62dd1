SELECT building_id, isodow(event_hour) > 5 AS is_weekend, hour(event_hour)::INT AS hour_of_day, count(*) AS hour_count,
       avg(kw) AS mean_load_kw, quantile_cont(kw, 0.5) AS median_load_kw, quantile_cont(kw, 0.9) AS p90_load_kw
FROM (SELECT building_id, event_hour, 4 * sum(avg_energy_kwh) AS kw FROM ${known_device_hours} GROUP BY ALL)
GROUP BY ALL
