-- The events of the evening after the merge of one night, whose row has its run time and lookback.
WITH seen AS (SELECT * FROM pilot_readings WHERE ingested_at <= (SELECT run_at FROM ${night}))
SELECT DISTINCT ON (event_id, device_id, event_timestamp) * EXCLUDE (restaged)
FROM (SELECT *, true AS restaged FROM ${stage_events meter_readings=seen}
      WHERE event_timestamp + (SELECT lookback FROM ${night})
            >= (SELECT ifnull(max(event_timestamp), 'epoch') FROM ${evening})
      UNION ALL SELECT *, false FROM ${evening})
ORDER BY restaged DESC
