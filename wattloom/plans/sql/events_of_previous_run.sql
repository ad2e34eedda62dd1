-- The event table as a first run on 2025-12-30 leaves it.
WITH earlier AS (SELECT * FROM meter_readings WHERE ingested_at <= TIMESTAMP '2025-12-30 12:00:00')
SELECT * FROM ${stage_events meter_readings=earlier}
