SELECT device_id, min(event_timestamp) AS valid_from,
       lead(min(event_timestamp)) OVER (PARTITION BY device_id ORDER BY min(event_timestamp)) AS valid_to,
       status_normalized, first(building_id ORDER BY event_timestamp) AS building_id, count(*) AS events
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp)
                - row_number() OVER (PARTITION BY device_id, status_normalized ORDER BY event_timestamp) AS run
      FROM ${device_timelines})
GROUP BY device_id, status_normalized, run
