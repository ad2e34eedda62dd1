WITH slots AS (
    SELECT building_id, event_date, slot, sum(kwh) AS kwh, count(*) AS devices
    FROM (SELECT building_id, device_id, event_date, time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS slot,
                 avg(kwh) AS kwh
          FROM ${metered_events} GROUP BY ALL)
    GROUP BY ALL)
SELECT building_id, event_date, slot AS peak_slot, 4 * kwh AS peak_demand_kw, devices AS devices_at_peak,
       avg(kwh) OVER (PARTITION BY building_id, event_date) / nullif(kwh, 0) AS load_factor
FROM slots
QUALIFY row_number() OVER (PARTITION BY building_id, event_date ORDER BY round(kwh, 6) DESC, slot) = 1
