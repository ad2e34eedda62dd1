-- The events that have a building, a device, a time and energy.
SELECT *, energy_consumption_kwh AS kwh
FROM ${stage_events}
WHERE building_id IS NOT NULL AND device_id IS NOT NULL AND event_timestamp IS NOT NULL AND kwh IS NOT NULL
