-- The hourly rows that have a building, a device and an hour.
SELECT *
FROM ${device_hourly_energy}
WHERE building_id IS NOT NULL AND device_id IS NOT NULL AND event_hour IS NOT NULL
