SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to)
FROM (SELECT * FROM status_history
      QUALIFY status_normalized
          IS DISTINCT FROM lag(status_normalized) OVER (PARTITION BY device_id ORDER BY valid_from))
