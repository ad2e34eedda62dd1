WITH stored AS ${events_of_previous_run}, seen AS (SELECT * FROM meter_readings)
SELECT * EXCLUDE (restaged) FROM ${merged_events}
