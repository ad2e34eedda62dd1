SELECT CASE grouping(building_id, device_id) WHEN 0 THEN 'device' WHEN 1 THEN 'building' ELSE 'fleet' END AS level,
       building_id, device_id, week_start, count(*) AS events, count(DISTINCT device_id) AS devices,
       sum(kwh) AS total_energy_kwh, avg(kwh) AS avg_energy_kwh, max(kwh) AS peak_energy_kwh
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM ${metered_events})
GROUP BY ROLLUP (building_id, device_id), ROLLUP (week_start)
HAVING count(*) > 0
