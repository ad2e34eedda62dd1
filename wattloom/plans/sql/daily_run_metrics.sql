WITH tonight AS MATERIALIZED ${events_after_night},
     run AS (SELECT TIMESTAMP '2026-01-07 01:00:00'),
     checks AS MATERIALIZED ${check_outcomes stage_events=tonight}
SELECT (FROM run) AS run_at, if(EXISTS (FROM checks WHERE status = 'fail'), 'failed', 'success') AS run_status,
       count(*) FILTER (verdict = 'loaded') AS files_loaded, count(*) FILTER (verdict = 'rejected') AS files_rejected,
       ifnull(sum(rows_added), 0)::BIGINT AS records_ingested,
       (SELECT count(*) FROM tonight) AS event_rows,
       (SELECT count(*) FROM ${device_hourly_energy stage_events=tonight}) AS hourly_rows,
       (SELECT count(*) FROM ${device_daily_quality stage_events=tonight}) AS quality_rows,
       (SELECT count(*) FROM ${building_energy_kpis stage_events=tonight}) AS kpi_rows,
       (SELECT count(*) FROM ${energy_anomalies stage_events=tonight}) AS anomaly_rows,
       (SELECT count(*) FROM ${history_after_snapshot stage_events=tonight}) AS history_rows,
       5::BIGINT AS models_built,
       (SELECT count(*) FROM checks) AS checks_executed,
       (SELECT count(*) FROM checks WHERE status = 'fail') AS checks_failed
FROM ${file_verdicts}
