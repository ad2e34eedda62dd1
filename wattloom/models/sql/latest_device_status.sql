SELECT DISTINCT ON (device_id) device_id, building_id, status_normalized, event_timestamp AS observed_at
FROM ${stage_events}
ORDER BY event_timestamp DESC NULLS LAST, ingested_at DESC NULLS LAST, event_id NULLS LAST
