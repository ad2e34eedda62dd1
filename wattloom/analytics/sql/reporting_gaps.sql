SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes,
       status_before, status_after
FROM (SELECT device_id, lag(event_timestamp) OVER w AS gap_start, event_timestamp AS gap_end,
             lag(status_normalized) OVER w AS status_before, status_normalized AS status_after
      FROM ${device_timelines}
      WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp))
WHERE gap_end > gap_start + INTERVAL 60 MINUTE
