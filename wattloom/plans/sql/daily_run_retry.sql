WITH tonight AS ${events_after_night}, run AS (SELECT TIMESTAMP '2026-01-07 01:00:00')
SELECT * FROM ${history_after_snapshot stage_events=tonight}
