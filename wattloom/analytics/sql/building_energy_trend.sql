WITH days AS MATERIALIZED (SELECT building_id, event_date, building_avg_energy_kwh AS kwh FROM ${building_energy_kpis})
SELECT d.building_id, d.event_date, d.kwh AS building_avg_energy_kwh, count(*) AS days_in_window,
       avg(w.kwh) AS moving_avg_kwh, a.kwh AS week_ago_kwh, d.kwh / nullif(a.kwh, 0) AS week_ratio
FROM days d
JOIN days w ON w.building_id = d.building_id AND d.event_date - w.event_date BETWEEN 0 AND 6
LEFT JOIN days a ON a.building_id = d.building_id AND a.event_date = d.event_date - 7
GROUP BY ALL
