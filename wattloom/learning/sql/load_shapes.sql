-- The 24-value load shape of each device that has one.
SELECT device_id, list_transform(levels, lambda level: level / list_avg(levels)) AS shape
FROM (SELECT device_id, list(kwh ORDER BY hour_of_day) AS levels
      FROM (SELECT device_id, hour(event_hour) AS hour_of_day, avg(avg_energy_kwh) AS kwh
            FROM ${known_device_hours} GROUP BY ALL)
      GROUP BY ALL)
WHERE len(levels) = 24 AND list_avg(levels) > 0
