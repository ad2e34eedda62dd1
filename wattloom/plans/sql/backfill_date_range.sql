WITH backfilled AS MATERIALIZED (
    SELECT * FROM ${stage_events} WHERE event_date BETWEEN '2025-12-18' AND '2025-12-24'
    UNION ALL
    SELECT * FROM ${stage_events_incremental} WHERE (event_date BETWEEN '2025-12-18' AND '2025-12-24') IS NOT TRUE)
SELECT * FROM ${building_energy_kpis stage_events=backfilled}
