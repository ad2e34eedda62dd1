WITH tonight AS MATERIALIZED ${events_after_night}
SELECT * FROM ${building_energy_kpis stage_events=tonight}
