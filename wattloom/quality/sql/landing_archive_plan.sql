SELECT uploaded_at::DATE + 90 AS archive_date, nullif(batch[1:4], '') AS batch_year,
       nullif(batch[5:6], '') AS batch_month, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
       count(*) FILTER (state IN ('waiting', 'never_loaded')) AS unloaded_files
FROM (SELECT *, if(starts_with(file_name, 'iot_energy_'), file_name[12:], file_name) AS batch
      FROM landing_files NATURAL JOIN ${landing_reconciliation})
GROUP BY ALL
