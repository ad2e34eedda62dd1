WITH paired AS (
    SELECT *, lead(scd_id) OVER w AS next_scd_id, lead(valid_from) OVER w AS next_from,
           lead(status_normalized) OVER w AS next_status
    FROM ${status_history}
    WINDOW w AS (PARTITION BY device_id ORDER BY valid_from))
SELECT scd_id, problem, device_id, valid_from, next_scd_id
FROM (SELECT *, unnest(['overlap', 'gap', 'same_status', 'not_open', 'empty_interval']) AS problem,
             unnest([coalesce(valid_to, 'infinity') > next_from, valid_to < next_from, status_normalized = next_status,
                     next_scd_id IS NULL AND valid_to IS NOT NULL, valid_to <= valid_from]) AS holds
      FROM paired)
WHERE holds
