-- The events "stored" after a merge run over the readings "seen", marked if the run staged them.
SELECT DISTINCT ON (event_id, device_id, event_timestamp) *
FROM (SELECT *, true AS restaged FROM ${lookback_events} UNION ALL SELECT *, false FROM stored)
ORDER BY restaged DESC
