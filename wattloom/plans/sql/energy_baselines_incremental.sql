WITH merged AS ${stage_events_incremental}
SELECT * FROM ${device_energy_baselines stage_events=merged}
