-- Instalments follow load time, so the last one to hold an id also holds its newest copy.
SELECT DISTINCT ON (event_id) *
FROM ${stage_events}
WHERE event_id IS NOT NULL
ORDER BY ingested_at DESC, event_timestamp DESC NULLS LAST, device_id NULLS LAST
