WITH merged AS MATERIALIZED ${stage_events_incremental}
SELECT f.event_id, f.device_id, f.event_timestamp, if(m.event_sk IS NULL, 'missing', 'outdated') AS drift,
       f.building_id, f.ingested_at AS full_ingested_at, f.energy_consumption_kwh AS full_energy_kwh,
       m.ingested_at AS stored_ingested_at, m.energy_consumption_kwh AS stored_energy_kwh
FROM (SELECT * FROM ${stage_events} EXCEPT SELECT * FROM merged) f
LEFT JOIN merged m ON m.event_id IS NOT DISTINCT FROM f.event_id AND m.device_id IS NOT DISTINCT FROM f.device_id
                  AND m.event_timestamp IS NOT DISTINCT FROM f.event_timestamp
