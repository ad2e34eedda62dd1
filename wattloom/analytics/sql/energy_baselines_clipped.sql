WITH RECURSIVE passes AS (
    SELECT building_id, device_id, count(*) AS hours, 0::BIGINT AS pass, list(avg_energy_kwh) AS kept
    FROM ${known_device_hours} GROUP BY building_id, device_id
    UNION ALL
    SELECT building_id, device_id, hours, pass + 1, list_filter(kept, lambda x: abs(x - mean) <= 3 * spread) AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
    WHERE spread >= 1e-9 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * spread)
SELECT DISTINCT ON (building_id, device_id)
       building_id, device_id, pass AS rounds, len(kept) AS kept_hours, hours - len(kept) AS dropped_hours,
       list_avg(kept) AS mean_energy_kwh, list_stddev_samp(kept) AS stddev_energy_kwh
FROM passes
ORDER BY pass DESC
