WITH staged AS MATERIALIZED (SELECT * FROM ${stage_events})
SELECT *, count(*) AS failing_rows
FROM (SELECT row_time::DATE AS event_date, 'not_null' AS check_name, model, column_name FROM ${check_not_null}
      UNION ALL
      SELECT event_date, 'unique', 'events', 'event_sk' FROM staged GROUP BY event_date, event_sk HAVING count(*) > 1
      UNION ALL
      SELECT event_date, 'accepted_values', 'events', 'status_normalized' FROM staged
      WHERE status_normalized NOT IN ('online', 'offline', 'unknown') GROUP BY event_date, status_normalized
      UNION ALL
      SELECT event_date, 'non_negative', 'events', 'energy_consumption_kwh' FROM staged WHERE energy_consumption_kwh < 0
      UNION ALL
      SELECT event_date, 'null_ratio', 'quality', 'null_ratio' FROM ${check_null_ratio})
GROUP BY ALL
