WITH first_seen AS (SELECT * FROM meter_readings WHERE ingested_at <= TIMESTAMP '2025-12-23 12:00:00'),
     after_second_run AS (
         WITH stored AS ${stage_events meter_readings=first_seen},
              seen AS (SELECT * FROM meter_readings WHERE ingested_at <= TIMESTAMP '2025-12-30 12:00:00')
         SELECT * EXCLUDE (restaged) FROM ${merged_events}),
     stored AS (SELECT * FROM after_second_run),
     seen AS (SELECT * FROM meter_readings)
SELECT * EXCLUDE (restaged) FROM ${merged_events}
