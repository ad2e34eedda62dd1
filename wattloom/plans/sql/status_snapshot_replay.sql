WITH states AS (
    SELECT DISTINCT ON (device_id, started_at)
           device_id, building_id, status_normalized, "timestamp" AS observed_at, started_at AS valid_from
    FROM ${labelled_readings} JOIN (SELECT DISTINCT started_at FROM scheduled_runs) ON ingested_at <= started_at
    WHERE device_id IS NOT NULL
    ORDER BY "timestamp" DESC NULLS LAST, ingested_at DESC, event_id NULLS LAST, energy_consumption DESC NULLS LAST,
             temperature DESC NULLS LAST, status NULLS LAST, ingestion_batch_id, source_file, building_id NULLS LAST)
SELECT *, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to
FROM (SELECT * FROM states
      QUALIFY status_normalized
          IS DISTINCT FROM lag(status_normalized) OVER (PARTITION BY device_id ORDER BY valid_from))
