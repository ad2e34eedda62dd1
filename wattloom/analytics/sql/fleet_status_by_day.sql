SELECT noon::DATE AS status_date, building_id, status_normalized, count(*) AS devices
FROM (SELECT DISTINCT ON (noon, device_id) *
      FROM generate_series(TIMESTAMP '2025-10-17 12:00:00', TIMESTAMP '2025-12-15 12:00:00', INTERVAL 1 DAY) days(noon)
      JOIN status_history ON valid_from <= noon AND noon < coalesce(valid_to, 'infinity')
      ORDER BY valid_from DESC)
GROUP BY ALL
