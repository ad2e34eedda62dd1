SELECT DISTINCT ON (event_id, device_id, "timestamp")
       event_sk, ingestion_batch_id, event_id, device_id, building_id,
       "timestamp" AS event_timestamp, "timestamp"::DATE AS event_date,
       if(energy_consumption >= 0, energy_consumption, NULL) AS energy_consumption_kwh,
       temperature AS temperature_celsius, status_normalized, ingested_at, source_file,
       (energy_consumption < 0) IS TRUE AS had_negative_energy,
       energy_consumption IS NULL OR temperature IS NULL AS had_null_metric
FROM ${labelled_readings}
ORDER BY ingested_at DESC NULLS LAST, energy_consumption DESC NULLS LAST, temperature DESC NULLS LAST,
         status NULLS LAST, ingestion_batch_id NULLS LAST, source_file NULLS LAST, building_id NULLS LAST
