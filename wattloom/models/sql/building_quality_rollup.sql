WITH usable AS (SELECT DISTINCT building_id, event_date FROM ${device_hourly_energy})
SELECT q.*, EXISTS (FROM usable u
                    WHERE u.building_id IS NOT DISTINCT FROM q.building_id
                      AND u.event_date IS NOT DISTINCT FROM q.event_date) AS has_usable_energy
FROM (SELECT building_id, event_date, count(device_id) AS devices, sum(events_received)::BIGINT AS events_received,
             sum(invalid_negative_energy_events)::BIGINT AS invalid_negative_energy_events,
             sum(null_metric_events)::BIGINT AS null_metric_events,
             sum(offline_events)::BIGINT AS offline_events, avg(null_ratio) AS avg_null_ratio
      FROM ${device_daily_quality}
      GROUP BY ALL) q
