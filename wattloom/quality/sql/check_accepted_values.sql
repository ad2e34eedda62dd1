SELECT layer, status_value, count(*) AS occurrences, count(DISTINCT device_id) AS devices, normalizes_to
FROM (SELECT 'raw' AS layer, status AS status_value, device_id, status_normalized AS normalizes_to
      FROM ${labelled_readings}
      UNION ALL
      SELECT 'events', status_normalized, device_id, 'unknown' FROM ${stage_events})
WHERE status_value NOT IN ('online', 'offline', 'unknown')
GROUP BY ALL
