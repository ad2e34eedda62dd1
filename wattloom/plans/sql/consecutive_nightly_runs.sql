WITH nights AS (
         SELECT day, make_timestamp(2026, 1, day, 7, 0, 0) AS run_at,
                to_days(if(day = 3, 7, 2)) AS lookback, to_hours(if(day = 3, 12, 6)) AS max_age
         FROM range(1, 6) days(day)),
     built_from AS (SELECT * FROM pilot_readings WHERE ingested_at <= TIMESTAMP '2025-12-31 07:00:00'),
     events0 AS MATERIALIZED ${stage_events meter_readings=built_from},
     night1 AS (FROM nights WHERE day = 1),
     events1 AS MATERIALIZED ${pilot_events_after_night evening=events0 night=night1},
     night2 AS (FROM nights WHERE day = 2),
     events2 AS MATERIALIZED ${pilot_events_after_night evening=events1 night=night2},
     night3 AS (FROM nights WHERE day = 3),
     events3 AS MATERIALIZED ${pilot_events_after_night evening=events2 night=night3},
     night4 AS (FROM nights WHERE day = 4),
     events4 AS MATERIALIZED ${pilot_events_after_night evening=events3 night=night4},
     night5 AS (FROM nights WHERE day = 5),
     events5 AS MATERIALIZED ${pilot_events_after_night evening=events4 night=night5},
     totals AS MATERIALIZED (
         FROM ${pilot_night_totals stage_events=events1 night=night1}
         UNION ALL FROM ${pilot_night_totals stage_events=events2 night=night2}
         UNION ALL FROM ${pilot_night_totals stage_events=events3 night=night3}
         UNION ALL FROM ${pilot_night_totals stage_events=events4 night=night4}
         UNION ALL FROM ${pilot_night_totals stage_events=events5 night=night5}),
     versions AS (
         SELECT run_at AS valid_from FROM (SELECT run_at, unnest(states, recursive := true) FROM totals)
         QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY device_id ORDER BY run_at))
SELECT run_at, (SELECT count(*) FROM pilot_readings WHERE ingested_at <= run_at) AS raw_rows,
       (SELECT count(*) FROM pilot_readings WHERE ingested_at <= run_at) - (SELECT count(*) FROM built_from)
           AS replayable_rows,
       event_rows, hourly_rows, quality_rows, kpi_rows, kpi_energy_sum, flagged_hours,
       (SELECT count(*) FROM versions WHERE valid_from <= run_at) AS history_rows, checks_failed, failing_rows
FROM totals
