-- The outcome of every declared check at the time in the relation "run".
WITH staged AS MATERIALIZED (SELECT * FROM ${stage_events}),
     kpis AS ${building_energy_kpis stage_events=staged}
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('not_null', 'events', 'event_sk', (SELECT count(*) - count(event_sk) FROM staged)),
    ('not_null', 'events', 'device_id', (SELECT count(*) - count(device_id) FROM staged)),
    ('not_null', 'events', 'building_id', (SELECT count(*) - count(building_id) FROM staged)),
    ('not_null', 'events', 'event_timestamp', (SELECT count(*) - count(event_timestamp) FROM staged)),
    ('not_null', 'hourly', 'event_hour',
        (SELECT count(*) - count(event_hour) FROM ${device_hourly_energy stage_events=staged})),
    ('not_null', 'kpis', 'building_id', (SELECT count(*) - count(building_id) FROM kpis)),
    ('not_null', 'kpis', 'event_date', (SELECT count(*) - count(event_date) FROM kpis)),
    ('unique', 'events', 'event_sk',
        (SELECT count(*) FROM (SELECT event_sk FROM staged GROUP BY event_sk HAVING count(event_sk) > 1))),
    ('accepted_values', 'events', 'status_normalized',
        (SELECT count(DISTINCT status_normalized) FROM staged
         WHERE status_normalized NOT IN ('online', 'offline', 'unknown'))),
    ('non_negative', 'events', 'energy_consumption_kwh',
        (SELECT count(*) FROM staged WHERE energy_consumption_kwh < 0)),
    ('null_ratio', 'quality', 'null_ratio', (SELECT count(*) FROM ${check_null_ratio stage_events=staged})),
    ('recent_data', 'events', 'event_timestamp',
        (SELECT if(max(event_timestamp) + INTERVAL 6 HOUR < (FROM run), 1, 0) FROM staged))
) checks(check_name, model, column_name, failing_rows)
