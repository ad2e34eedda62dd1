SELECT building_id, device_id, count(*) AS hour_count,
       if(stddev_samp(x) >= 1e-9, if(stddev_samp(y) >= 1e-9, regr_slope(y, x), 0), NULL) AS slope_kwh_per_degree,
       avg(y) - slope_kwh_per_degree * avg(x) AS intercept_kwh,
       if(least(stddev_samp(x), stddev_samp(y)) >= 1e-9, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT *, avg_temperature_celsius AS x, avg_energy_kwh AS y FROM ${known_device_hours})
WHERE x IS NOT NULL
GROUP BY building_id, device_id
HAVING count(*) >= 24
