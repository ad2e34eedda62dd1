SELECT source_file, ingested_at,
       try_strptime(regexp_extract(source_file, '^iot_energy_([0-9]{14})', 1), '%Y%m%d%H%M%S') AS batch_time,
       row_number() OVER (PARTITION BY source_file ORDER BY ingested_at) AS load_number,
       raw_rows, devices, first_event_at, last_event_at, coalesce(survivors, 0) AS surviving_events
FROM (SELECT source_file, ingested_at, count(*) AS raw_rows, count(DISTINCT device_id) AS devices,
             min("timestamp") AS first_event_at, max("timestamp") AS last_event_at
      FROM ${meter_readings} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT source_file, ingested_at, count(*) AS survivors FROM ${stage_events} GROUP BY ALL)
