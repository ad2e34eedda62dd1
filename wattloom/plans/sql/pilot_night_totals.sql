-- The totals of the models after one night, and the state of every device.
WITH run AS (SELECT run_at - max_age + INTERVAL 6 HOUR FROM ${night})
SELECT (SELECT run_at FROM ${night}) AS run_at,
       (SELECT count(*) FROM ${stage_events}) AS event_rows,
       (SELECT count(*) FROM ${device_hourly_energy}) AS hourly_rows,
       (SELECT count(*) FROM ${device_daily_quality}) AS quality_rows,
       (SELECT count(*) FROM ${building_energy_kpis}) AS kpi_rows,
       (SELECT ifnull(sum(building_avg_energy_kwh), 0) FROM ${building_energy_kpis}) AS kpi_energy_sum,
       (SELECT count(*) FROM ${energy_anomalies} WHERE is_anomaly) AS flagged_hours,
       (SELECT list({device_id: device_id, status: status_normalized}) FROM ${latest_device_status}
        WHERE device_id IS NOT NULL) AS states,
       count(*) FILTER (status = 'fail') AS checks_failed, sum(failing_rows)::BIGINT AS failing_rows
FROM ${check_outcomes}
