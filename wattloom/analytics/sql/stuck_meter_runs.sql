SELECT device_id, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end, count(*) AS events,
       energy_consumption_kwh AS energy_kwh
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp)
                - row_number() OVER (PARTITION BY device_id, energy_consumption_kwh ORDER BY event_timestamp) AS run
      FROM ${device_timelines}
      WHERE energy_consumption_kwh IS NOT NULL)
GROUP BY device_id, energy_consumption_kwh, run
HAVING count(*) >= 8
