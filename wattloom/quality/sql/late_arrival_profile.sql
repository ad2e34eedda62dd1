WITH lags AS (
    SELECT min(days) AS first_lag, max(days) AS final_lag
    FROM (SELECT *, date_diff('day', "timestamp"::DATE, (ingested_at - ("timestamp" - "timestamp"::DATE))::DATE) AS days
          FROM ${meter_readings} WHERE "timestamp" IS NOT NULL)
    GROUP BY event_id, device_id, "timestamp")
SELECT lag_days,
       (SELECT count(*) FROM lags WHERE first_lag = lag_days) AS first_arrivals,
       (SELECT count(*) FROM lags WHERE final_lag = lag_days) AS final_arrivals,
       (SELECT avg((first_lag <= lag_days)::INT) FROM lags) AS share_arrived,
       (SELECT avg((final_lag <= lag_days)::INT) FROM lags) AS share_final
FROM (SELECT first_lag AS lag_days FROM lags UNION SELECT final_lag FROM lags)
