WITH stored AS ${events_of_previous_run}, seen AS (SELECT * FROM meter_readings)
SELECT n.event_id, n.device_id, n.event_timestamp, if(o.event_sk IS NULL, 'insert', 'update') AS change_type,
       o.energy_consumption_kwh AS old_energy_kwh, n.energy_consumption_kwh AS new_energy_kwh,
       o.status_normalized AS old_status, n.status_normalized AS new_status,
       o.ingested_at AS old_ingested_at, n.ingested_at AS new_ingested_at
FROM (SELECT * FROM ${lookback_events} EXCEPT SELECT * FROM stored) n
LEFT JOIN stored o ON o.event_id IS NOT DISTINCT FROM n.event_id AND o.device_id IS NOT DISTINCT FROM n.device_id
                  AND o.event_timestamp = n.event_timestamp
