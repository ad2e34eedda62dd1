SELECT e.building_id, v.status_normalized AS recorded_status, e.status_normalized AS reported_status,
       count(*) AS events, sum(energy_consumption_kwh) AS energy_kwh
FROM ${stage_events} e
LEFT JOIN ${status_snapshot_replay} v
       ON v.device_id = e.device_id
      AND valid_from <= event_timestamp AND event_timestamp < coalesce(valid_to, 'infinity')
GROUP BY ALL
