SELECT building_id, event_date,
       row_number() OVER (PARTITION BY building_id, event_date ORDER BY round(energy_kwh, 6) DESC, device_id)::INT
           AS energy_rank,
       device_id, energy_kwh,
       energy_kwh / nullif(sum(energy_kwh) OVER (PARTITION BY building_id, event_date), 0) AS building_share
FROM (SELECT building_id, event_date, device_id, sum(kwh) AS energy_kwh FROM ${metered_events} GROUP BY ALL)
QUALIFY energy_rank <= 3
