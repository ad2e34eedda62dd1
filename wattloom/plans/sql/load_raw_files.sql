SELECT * EXCLUDE (file_name, line_no, outcome, rejected_text), "timestamp"::DATE AS event_date
FROM ${load_raw_with_quarantine}
QUALIFY count(rejected_text) OVER (PARTITION BY file_name) = 0
