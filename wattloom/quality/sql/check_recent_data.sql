SELECT run_id, started_at, max("timestamp") AS latest_event_timestamp,
       (max("timestamp") + INTERVAL 6 HOUR < started_at) IS TRUE AS is_stale
FROM scheduled_runs LEFT JOIN ${meter_readings} ON ingested_at <= started_at
GROUP BY run_id, started_at
