WITH stored AS MATERIALIZED ${events_of_previous_run},
     seen AS (SELECT * FROM meter_readings),
     merged AS MATERIALIZED (SELECT * EXCLUDE (restaged) FROM ${merged_events}),
     run AS (SELECT TIMESTAMP '2026-01-05 01:00:00'),
     at_first AS MATERIALIZED (
         FROM ${model_sizes stage_events=stored}
         UNION ALL SELECT 'history', 'snapshots', 'table', count(*), max(valid_from)::DATE FROM status_history),
     at_last AS MATERIALIZED (
         FROM ${model_sizes stage_events=merged}
         UNION ALL SELECT 'history', 'snapshots', 'table', count(*), max(valid_from)::DATE
         FROM ${history_after_snapshot stage_events=merged})
SELECT 'published' AS phase, * FROM at_first
UNION ALL SELECT 'merged', * FROM at_first WHERE model NOT IN ('events', 'quality')
UNION ALL SELECT 'merged', * FROM at_last WHERE model IN ('events', 'quality')
UNION ALL SELECT 'rebuilt', * FROM at_last
