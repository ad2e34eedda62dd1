SELECT model, event_date, layer, materialized, count(*) AS row_count
FROM (SELECT 'events', event_date, 'staging', 'table' FROM ${stage_events}
      UNION ALL SELECT 'hourly', event_date, 'intermediate', 'table' FROM ${device_hourly_energy}
      UNION ALL SELECT 'quality', event_date, 'intermediate', 'view' FROM ${device_daily_quality}
      UNION ALL SELECT 'kpis', event_date, 'mart', 'table' FROM ${building_energy_kpis}
      UNION ALL SELECT 'anomalies', event_date, 'mart', 'table' FROM ${energy_anomalies}
     ) built(model, event_date, layer, materialized)
GROUP BY ALL
