WITH staged AS MATERIALIZED (SELECT * FROM ${stage_events}),
     flagged AS (
         SELECT 'events' AS model, building_id, device_id, event_id, event_timestamp AS row_time,
                unnest(['event_sk', 'device_id', 'building_id', 'event_timestamp']) AS column_name,
                unnest([event_sk IS NULL, device_id IS NULL, building_id IS NULL, event_timestamp IS NULL]) AS lacking
         FROM staged
         UNION ALL
         SELECT 'hourly', building_id, device_id, NULL, event_hour, 'event_hour', event_hour IS NULL
         FROM ${device_hourly_energy stage_events=staged}
         UNION ALL
         SELECT 'kpis', building_id, NULL, NULL, event_date::TIMESTAMP,
                unnest(['building_id', 'event_date']), unnest([building_id IS NULL, event_date IS NULL])
         FROM ${building_energy_kpis stage_events=staged})
SELECT model, column_name, building_id, device_id, event_id, row_time
FROM flagged
WHERE lacking
