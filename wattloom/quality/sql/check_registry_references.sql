SELECT device_id, problem, count(*) AS events,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM (SELECT e.device_id, event_timestamp,
             unnest(['unregistered', 'wrong_building', 'before_install', 'after_retirement']) AS problem,
             unnest([r.device_id IS NULL, e.building_id <> r.building_id,
                     event_timestamp < installed_at, event_timestamp >= retired_at]) AS holds
      FROM ${stage_events} e LEFT JOIN device_registry r ON r.device_id = e.device_id
      WHERE e.device_id IS NOT NULL)
WHERE holds
GROUP BY ALL
