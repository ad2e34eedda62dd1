SELECT layer, event_sk, count(*) AS occurrences
FROM (SELECT 'raw' AS layer, event_sk FROM ${labelled_readings}
      UNION ALL
      SELECT 'events', event_sk FROM ${stage_events})
GROUP BY ALL
HAVING count(*) > 1
