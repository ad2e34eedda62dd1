-- What the totals must be when every model is right.
SELECT e.event_date, raw_rows, raw_rows - events AS dropped_copies, events, negative_events,
       events - usable - negative_events AS no_energy_events,
       events AS quality_events, usable AS hourly_events, usable AS kpi_events, true AS balanced
FROM (SELECT event_date, count(*) AS events, count(*) FILTER (had_negative_energy) AS negative_events,
             count(energy_consumption_kwh) AS usable
      FROM ${stage_events} GROUP BY ALL) e
JOIN (SELECT "timestamp"::DATE AS event_date, count(*) AS raw_rows FROM ${meter_readings} GROUP BY ALL) r
  ON r.event_date IS NOT DISTINCT FROM e.event_date
