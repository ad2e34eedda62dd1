SELECT *, online_seconds / nullif(online_seconds + offline_seconds, 0) AS availability
FROM (SELECT device_id, event_date,
             sum(if(status_normalized = 'online', micros, 0)) / 1e6 AS online_seconds,
             sum(if(status_normalized = 'offline', micros, 0)) / 1e6 AS offline_seconds,
             sum(if(status_normalized = 'unknown', micros, 0)) / 1e6 AS unknown_seconds
      FROM (SELECT *, least(900000000, epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp)) AS micros
            FROM ${device_timelines}
            WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp))
      GROUP BY ALL)
