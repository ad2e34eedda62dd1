WITH stored AS ${events_of_previous_run}, seen AS (SELECT * FROM meter_readings)
SELECT * EXCLUDE (restaged, source_file) REPLACE (if(restaged, had_null_metric, NULL) AS had_null_metric)
FROM ${merged_events}
