WITH merged AS ${stage_events_incremental}
SELECT * FROM ${device_hourly_energy stage_events=merged}
