SELECT file_name,
       CASE WHEN lines IS NOT NULL THEN 'waiting'
            WHEN uploaded_at IS NULL THEN 'file_missing'
            WHEN readings IS NOT NULL THEN 'loaded'
            WHEN starts_with(file_name, 'iot_energy_') AND ends_with(file_name, '.jsonl') THEN 'never_loaded'
            ELSE 'stray' END AS state,
       uploaded_at, coalesce(load_times, 0) AS loads, coalesce(readings, 0) AS raw_rows,
       coalesce(lines, 0) AS waiting_lines
FROM landing_files
FULL JOIN (SELECT source_file AS file_name, count(DISTINCT ingested_at) AS load_times, count(*) AS readings
           FROM ${meter_readings} GROUP BY ALL) USING (file_name)
FULL JOIN (SELECT file_name, count(*) AS lines FROM landing_lines GROUP BY ALL) USING (file_name)
