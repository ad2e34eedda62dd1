SELECT *, expected_event_id IN (SELECT event_id FROM ${meter_readings} WHERE event_id IS NOT NULL) AS received
FROM (SELECT device_id, slot_time, building_id, device_id || strftime(slot_time, '_%Y%m%d%H%M') AS expected_event_id
      FROM (SELECT *, TIMESTAMP '2026-01-05' - to_minutes(15 * unnest(range(2016))) AS slot_time FROM device_registry)
      WHERE slot_time >= coalesce(installed_at, '-infinity') AND slot_time < coalesce(retired_at, 'infinity'))
