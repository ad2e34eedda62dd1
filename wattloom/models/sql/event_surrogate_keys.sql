SELECT DISTINCT event_id, device_id, "timestamp" AS event_timestamp, event_sk
FROM ${labelled_readings}
