"""Default timestamps and date ranges (UTC) for the built-in queries."""

from datetime import date, datetime

# As-of time for reports, checks and snapshots of the loaded readings.
AS_OF = datetime(2026, 1, 5, 1)

# Time of the nightly run that ingests the pending files.
NIGHTLY_RUN_AT = datetime(2026, 1, 7, 1)

# Raw table load-time cutoffs for earlier incremental runs.
EARLIER_RUNS = (datetime(2025, 12, 23, 12), datetime(2025, 12, 30, 12))
PREVIOUS_RUN = EARLIER_RUNS[-1]

# Time grid of expected readings: three weeks of 15-minute slots.
LAST_SLOT = datetime(2026, 1, 5)
SLOT_COUNT = 2016

# Baselines and models are fitted on data before these cutoffs.
DRIFT_BASELINE_END = datetime(2025, 12, 22)
TRAINING_END = datetime(2025, 12, 29)

# Pilot fleet: load-time cutoff for the initial warehouse build, and the subsequent nightly runs.
PILOT_BUILT_AT = datetime(2025, 12, 31, 7)
PILOT_NIGHTS = tuple(datetime(2026, 1, day, 7) for day in range(1, 6))
# The catch-up run (longer lookback, relaxed freshness threshold), and the run after which merges have stalled.
PILOT_CATCH_UP_NIGHT = datetime(2026, 1, 3, 7)
PILOT_STALLED_AT = datetime(2026, 1, 4, 7)

# Inclusive date ranges.
BACKFILL_DATES = (date(2025, 12, 18), date(2025, 12, 24))
HISTORY_DATES = (date(2025, 10, 17), date(2025, 12, 15))
