-- The stored history after a snapshot at the time in the relation "run".
WITH states AS MATERIALIZED (SELECT * FROM ${latest_device_status} WHERE device_id IS NOT NULL),
     open_versions AS (SELECT * FROM status_history WHERE valid_to IS NULL)
SELECT h.* REPLACE (coalesce(valid_to, if(s.status_normalized <> h.status_normalized, (FROM run), NULL)) AS valid_to)
FROM status_history h LEFT JOIN states s ON s.device_id = h.device_id
UNION ALL
SELECT md5(concat_ws('-', device_id, (FROM run) || '+00',
                     (SELECT ifnull(max(scd_id), '_surrogate_key_null_') FROM open_versions o
                      WHERE o.device_id = s.device_id))),
       s.*, (FROM run), (FROM run), NULL
FROM states s ANTI JOIN open_versions USING (device_id, status_normalized)
