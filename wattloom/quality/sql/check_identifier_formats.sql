SELECT problem, building_id, device_id, count(*) AS events
FROM (SELECT building_id, device_id,
             unnest(['building_format', 'device_format', 'device_prefix', 'event_format']) AS problem,
             unnest([regexp_full_match(building_id, 'BLD-([1-9][0-9]*)?[0-9]{3}'),
                     regexp_full_match(device_id, 'BLD-([1-9][0-9]*)?[0-9]{3}-DEV-([1-9][0-9]*)?[0-9]{3}'),
                     starts_with(device_id, building_id || '-DEV-'),
                     starts_with(event_id, device_id)
                         AND regexp_full_match(substr(event_id, length(device_id) + 1), '_[0-9]{12}')]) AS is_kept
      FROM ${stage_events})
WHERE NOT is_kept
GROUP BY ALL
