SELECT file_name, count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (outcome <> 'loaded') AS quarantined_rows,
       min("timestamp") AS first_event_at, max("timestamp") AS last_event_at
FROM ${load_raw_with_quarantine}
GROUP BY ALL
