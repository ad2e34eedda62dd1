-- The event table after the nightly job loaded the waiting files and merged them.
WITH stored AS ${stage_events}, seen AS ${readings_after_load}
SELECT * EXCLUDE (restaged) FROM ${merged_events}
