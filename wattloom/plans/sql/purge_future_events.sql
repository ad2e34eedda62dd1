WITH earlier AS (SELECT * FROM pilot_readings WHERE ingested_at <= TIMESTAMP '2026-01-04 07:00:00'),
     stored AS (SELECT * FROM ${stage_events meter_readings=earlier} WHERE (event_timestamp > ingested_at) IS NOT TRUE),
     seen AS (SELECT * FROM pilot_readings WHERE ("timestamp" > ingested_at) IS NOT TRUE),
     repaired AS MATERIALIZED (SELECT * EXCLUDE (restaged) FROM ${merged_events})
SELECT * FROM ${building_energy_kpis stage_events=repaired}
