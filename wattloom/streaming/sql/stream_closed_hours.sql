-- Rows count if they are loaded within 49 hours of their hour's start, and aren't dated ahead of their load.
-- An hour has closed when such a row is dated that late, even by a clock that is 15 minutes ahead.
WITH on_time AS (
    SELECT * FROM meter_readings
    WHERE ingested_at < time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 49 HOUR
      AND "timestamp" <= ingested_at + INTERVAL 15 MINUTE)
SELECT * FROM ${device_hourly_energy meter_readings=on_time}
WHERE event_hour + INTERVAL 49 HOUR <= (SELECT max("timestamp") - INTERVAL 15 MINUTE FROM on_time)
