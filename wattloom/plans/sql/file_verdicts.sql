-- What a load of whole files decides about each waiting file.
SELECT file_name, count(rejected_text) AS bad_lines, if(bad_lines = 0, 'loaded', 'rejected') AS verdict,
       if(bad_lines = 0, count(outcome), 0) AS rows_added
FROM landing_lines LEFT JOIN ${load_raw_with_quarantine} USING (file_name, line_no)
GROUP BY file_name
