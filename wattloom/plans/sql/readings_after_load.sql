-- The raw table after the waiting files were loaded whole or not at all.
SELECT * FROM meter_readings
UNION ALL
SELECT * EXCLUDE (event_date) FROM ${load_raw_files}
