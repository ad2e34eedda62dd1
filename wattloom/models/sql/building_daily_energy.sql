SELECT building_id, event_date, building_avg_energy_kwh, building_peak_energy_kwh,
       building_avg_temperature_celsius, total_events
FROM ${building_energy_kpis}
