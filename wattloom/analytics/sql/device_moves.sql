SELECT device_id, event_timestamp AS moved_at, lag(building_id) OVER w AS from_building_id,
       building_id AS to_building_id, lag(event_timestamp) OVER w AS last_seen_before
FROM ${device_timelines}
WHERE building_id IS NOT NULL
WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp)
QUALIFY from_building_id <> to_building_id
