-- The events that a merge run into the relation "stored" stages from the readings "seen".
SELECT * FROM ${stage_events meter_readings=seen}
WHERE event_timestamp + INTERVAL 48 HOUR >= (SELECT ifnull(max(event_timestamp), 'epoch') FROM stored)
