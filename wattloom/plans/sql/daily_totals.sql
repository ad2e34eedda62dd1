-- The rows and energy on each date of the four tables that are built from the events.
SELECT model, event_date, count(*) AS row_count, sum(energy) AS energy_sum
FROM (SELECT 'events', event_date, energy_consumption_kwh FROM ${stage_events}
      UNION ALL SELECT 'hourly', event_date, avg_energy_kwh FROM ${device_hourly_energy}
      UNION ALL SELECT 'kpis', event_date, building_avg_energy_kwh FROM ${building_energy_kpis}
      UNION ALL SELECT 'anomalies', event_date, avg_energy_kwh FROM ${energy_anomalies}
     ) built(model, event_date, energy)
GROUP BY ALL
