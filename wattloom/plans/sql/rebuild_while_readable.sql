WITH first_seen AS (SELECT * FROM meter_readings WHERE ingested_at <= TIMESTAMP '2025-12-23 12:00:00'),
     stored AS MATERIALIZED ${stage_events meter_readings=first_seen},
     seen AS (SELECT * FROM meter_readings WHERE ingested_at <= TIMESTAMP '2025-12-30 12:00:00'),
     merged AS MATERIALIZED (SELECT * EXCLUDE (restaged) FROM ${merged_events}),
     at_first AS MATERIALIZED ${daily_totals stage_events=stored}
SELECT 'refresh_failed' AS phase, * FROM at_first
UNION ALL SELECT 'rebuilding', * FROM at_first WHERE model = 'anomalies'
UNION ALL SELECT 'rebuilding', * FROM ${daily_totals stage_events=merged} WHERE model <> 'anomalies'
UNION ALL SELECT 'refreshed', * FROM ${daily_totals}
