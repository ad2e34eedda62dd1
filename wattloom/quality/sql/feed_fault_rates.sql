SELECT ingestion_batch_id, count(*) AS raw_rows,
       1 - count(DISTINCT (event_id, device_id, "timestamp")) / raw_rows AS resent_share,
       count(*) FILTER (energy_consumption IS NULL OR temperature IS NULL) / raw_rows AS null_metric_share,
       count(*) FILTER (energy_consumption < 0) / raw_rows AS negative_energy_share,
       count(*) FILTER (NOT ends_with(event_id, strftime("timestamp", '_%Y%m%d%H%M'))) / raw_rows AS mistimed_share,
       count(*) FILTER (status_normalized = 'offline') / raw_rows AS offline_share
FROM ${labelled_readings}
GROUP BY ingestion_batch_id
