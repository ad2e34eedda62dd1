WITH run AS (SELECT TIMESTAMP '2026-01-05 01:00:00')
SELECT * FROM ${history_after_snapshot}
