WITH flips AS (
    SELECT device_id, event_timestamp
    FROM ${device_timelines}
    WHERE status_normalized <> 'unknown'
    QUALIFY status_normalized <> lag(status_normalized) OVER (PARTITION BY device_id ORDER BY event_timestamp))
SELECT device_id, max(burst) AS max_burst, first(event_timestamp ORDER BY burst DESC, event_timestamp) AS max_burst_at,
       count(*) AS total_flips
FROM (SELECT *, count(*) OVER (PARTITION BY device_id ORDER BY epoch_us(event_timestamp)
                               RANGE 21599999999 PRECEDING) AS burst
      FROM flips)
GROUP BY device_id
HAVING max_burst >= 8
