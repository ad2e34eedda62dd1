-- The ratio is rounded in integers, so that halves go up exactly.
SELECT *, ((20000 * null_metric_events + events_received) // (2 * events_received))::DOUBLE / 10000 AS null_ratio
FROM (SELECT building_id, device_id, event_date, count(*) AS events_received,
             count(*) FILTER (had_negative_energy) AS invalid_negative_energy_events,
             count(*) FILTER (had_null_metric) AS null_metric_events,
             count(*) FILTER (status_normalized = 'offline') AS offline_events
      FROM ${stage_events}
      GROUP BY ALL)
