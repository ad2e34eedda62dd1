-- One event per device and timestamp.
SELECT DISTINCT ON (device_id, event_timestamp) *
FROM ${stage_events}
WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY ingested_at DESC NULLS LAST, event_id NULLS LAST
