WITH published AS (SELECT * FROM ${meter_readings} WHERE ingested_at <= TIMESTAMP '2025-12-30 12:00:00')
SELECT building_id, event_date,
       CASE WHEN o.total_events IS NULL THEN 'added' WHEN n.total_events IS NULL THEN 'removed'
            ELSE 'revised' END AS change_type,
       o.total_events AS old_total_events, n.total_events AS new_total_events,
       o.building_avg_energy_kwh AS old_avg_energy_kwh, n.building_avg_energy_kwh AS new_avg_energy_kwh
FROM ${building_energy_kpis meter_readings=published} o
FULL JOIN ${building_energy_kpis} n USING (building_id, event_date)
WHERE building_id IS NOT NULL AND event_date < DATE '2025-12-30'
  AND (o.total_events IS DISTINCT FROM n.total_events
       OR abs(o.building_avg_energy_kwh - n.building_avg_energy_kwh) > 1e-9)
