SELECT *
FROM (SELECT 'raw' AS layer, event_id, device_id, building_id, "timestamp" AS event_timestamp, source_file,
             energy_consumption AS energy_kwh
      FROM ${meter_readings}
      UNION ALL
      SELECT 'events', event_id, device_id, building_id, event_timestamp, source_file, energy_consumption_kwh
      FROM ${stage_events})
WHERE energy_kwh < 0
