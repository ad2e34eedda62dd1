SELECT file_name, verdict AS outcome, bad_lines, rows_added, count(source_file) AS raw_rows
FROM ${file_verdicts} LEFT JOIN ${readings_after_load} ON source_file = file_name
GROUP BY ALL
