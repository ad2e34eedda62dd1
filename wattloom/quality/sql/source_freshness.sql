SELECT *, (epoch_us(started_at) - epoch_us(max_loaded_at)) // 1000000 AS age_seconds,
       CASE WHEN started_at <= max_loaded_at + INTERVAL 6 HOUR THEN 'pass'
            WHEN started_at <= max_loaded_at + INTERVAL 12 HOUR THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT run_id, started_at, max(ingested_at) AS max_loaded_at
      FROM scheduled_runs LEFT JOIN ${meter_readings} ON ingested_at <= started_at
      GROUP BY ALL)
