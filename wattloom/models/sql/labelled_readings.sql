-- Every raw reading with the surrogate key of its event and its normalised status.
SELECT r.*,
       md5(array_to_string(list_transform(
           [event_id, device_id,
            regexp_replace(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'), '(\.000)?000$', '') || '+00'],
           lambda part: coalesce(part, '_surrogate_key_null_')), '-')) AS event_sk,
       coalesce(spellings.meaning, 'unknown') AS status_normalized
FROM ${meter_readings} r
LEFT JOIN (VALUES ('online', 'online'), ('1', 'online'), ('true', 'online'),
                  ('offline', 'offline'), ('0', 'offline'), ('false', 'offline')) spellings(word, meaning)
       ON spellings.word = lower(r.status)
