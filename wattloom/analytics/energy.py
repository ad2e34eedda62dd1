"""Energy reports: totals, peak demand, rankings, load profiles, trends and resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lit,
    median,
    percentile,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from wattloom.functions.times import (
    SLOT,
    SLOTS_PER_HOUR,
    WEEK,
    to_utc_date,
    floor_time,
    is_weekend,
    whole_units_between,
)
from wattloom.models.rollups import BUILDING_DAY_KEY, DEVICE_KEY, DEVICE_HOUR_KEY
from wattloom.operators.filters import filter_not_null
from wattloom.operators.ranking import GREATEST, SMALLEST, top_per_key
from wattloom.operators.sequences import with_next_within

_ENERGY_COL = "energy_consumption_kwh"

# Round sums to this precision before comparing, so floating-point summation order can't break ties.
_TIE_DECIMALS = 6


def _filter_metered_events(events: DataFrame) -> DataFrame:
    return filter_not_null(events, *DEVICE_KEY, "event_timestamp", _ENERGY_COL)


def _slot_time() -> Column:
    return floor_time(col("event_timestamp"), SLOT).alias("slot_time")


def compute_energy_totals(events: DataFrame) -> DataFrame:
    """Compute weekly and all-time energy totals and event-weighted means by device, building and fleet."""
    week_start = date_sub("event_date", weekday("event_date")).alias("week_start")
    device_weeks = (
        _filter_metered_events(events)
        .groupBy(*DEVICE_KEY, week_start)
        .agg(
            count("*").alias("events"),
            F.sum(_ENERGY_COL).alias("total"),
            F.max(_ENERGY_COL).alias("peak"),
        )
    )
    grouping_sets = [
        [*level_cols, *period_cols]
        for level_cols in (DEVICE_KEY, ["building_id"], [])
        for period_cols in (["week_start"], [])
    ]
    totals = device_weeks.groupingSets(grouping_sets, *DEVICE_KEY, "week_start").agg(
        F.sum("events").alias("events"),
        count_distinct("device_id").alias("devices"),
        F.sum("total").alias("total_energy_kwh"),
        (F.sum("total") / F.sum("events")).alias("avg_energy_kwh"),
        F.max("peak").alias("peak_energy_kwh"),
    )
    level = when(col("building_id").isNull(), "fleet").when(
        col("device_id").isNull(), "building"
    )
    return totals.select(level.otherwise("device").alias("level"), "*")


def compute_peak_demand(events: DataFrame) -> DataFrame:
    """Compute each building's daily coincident peak demand, peak slot and load factor (mean load / peak load)."""
    building_slots = (
        _filter_metered_events(events)
        .groupBy(*DEVICE_KEY, _slot_time())
        .agg(avg(_ENERGY_COL).alias("energy"))
        .groupBy("building_id", "slot_time")
        .agg(F.sum("energy").alias("energy"), count("*").alias("devices"))
    )
    peak = F.min(
        struct(-F.round("energy", _TIE_DECIMALS), "slot_time", "energy", "devices")
    )
    return (
        building_slots.groupBy(
            "building_id", to_utc_date(col("slot_time")).alias("event_date")
        )
        .agg(peak.alias("peak"), avg("energy").alias("mean_energy"))
        .select(
            *BUILDING_DAY_KEY,
            col("peak.slot_time").alias("peak_slot"),
            (col("peak.energy") * SLOTS_PER_HOUR).alias("peak_demand_kw"),
            col("peak.devices").alias("devices_at_peak"),
            try_divide("mean_energy", "peak.energy").alias("load_factor"),
        )
    )


def get_top_devices(events: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` devices by energy per building and day, with their share of the building total."""
    device_days = (
        _filter_metered_events(events)
        .groupBy(*DEVICE_KEY, "event_date")
        .agg(F.sum(_ENERGY_COL).alias("energy_kwh"))
    )
    building_totals = device_days.groupBy(*BUILDING_DAY_KEY).agg(
        F.sum("energy_kwh").alias("building_kwh")
    )
    rounded_df = device_days.withColumn(
        "rounded_kwh", F.round("energy_kwh", _TIE_DECIMALS)
    )
    share = try_divide("energy_kwh", "building_kwh").alias("building_share")
    return (
        top_per_key(
            rounded_df,
            BUILDING_DAY_KEY,
            {"rounded_kwh": GREATEST, "device_id": SMALLEST},
            n,
            "energy_rank",
        )
        .join(building_totals, list(BUILDING_DAY_KEY))
        .select(*BUILDING_DAY_KEY, "energy_rank", "device_id", "energy_kwh", share)
    )


def compute_load_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each building's weekday and weekend load by hour of day. Each group has one value per day."""
    hour = col("event_hour")
    return (
        filter_not_null(hourly, *DEVICE_HOUR_KEY)
        .groupBy("building_id", hour)
        .agg((F.sum("avg_energy_kwh") * SLOTS_PER_HOUR).alias("load_kw"))
        .groupBy(
            "building_id",
            is_weekend(hour).alias("is_weekend"),
            F.hour(hour).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("hour_count"),
            avg("load_kw").alias("mean_load_kw"),
            median("load_kw").alias("median_load_kw"),
            percentile("load_kw", 0.9).alias("p90_load_kw"),
        )
    )


def compute_weekly_trend(kpis: DataFrame) -> DataFrame:
    """Compute the 7-day moving average and week-over-week ratio of each building's energy KPI, using calendar days."""
    energy_col = "building_avg_energy_kwh"
    date_window = Window.partitionBy("building_id").orderBy(unix_date("event_date"))
    trailing_window = date_window.rangeBetween(1 - WEEK.days, 0)
    week_ago_window = date_window.rangeBetween(-WEEK.days, -WEEK.days)
    return (
        filter_not_null(kpis, *BUILDING_DAY_KEY)
        .select(
            *BUILDING_DAY_KEY,
            energy_col,
            count("*").over(trailing_window).alias("days_in_window"),
            avg(energy_col).over(trailing_window).alias("moving_avg_kwh"),
            F.max(energy_col).over(week_ago_window).alias("week_ago_kwh"),
        )
        .withColumn("week_ratio", try_divide(energy_col, "week_ago_kwh"))
    )


def resample_energy(events: DataFrame, max_gap_slots: int = 8) -> DataFrame:
    """Resample to mean energy per device and slot, linearly interpolating gaps of up to ``max_gap_slots``."""
    observed_slots = (
        filter_not_null(events, "device_id", "event_timestamp", _ENERGY_COL)
        .groupBy("device_id", _slot_time())
        .agg(avg(_ENERGY_COL).alias("energy"))
    )
    max_lookahead = SLOT * (max_gap_slots + 1)
    slot_pairs = with_next_within(
        observed_slots,
        ["device_id"],
        "slot_time",
        ["slot_time", "energy"],
        max_lookahead,
        WEEK,
    )
    start = col("slot_time")
    step = col("step")
    energy = col("energy")
    interpolated_energy = energy + (col("next.energy") - energy) * step / col("steps")
    return (
        slot_pairs.withColumn(
            "steps",
            coalesce(whole_units_between(start, col("next.slot_time"), SLOT), lit(1)),
        )
        .withColumn("step", explode(sequence(lit(0), col("steps") - 1)))
        .select(
            "device_id",
            (start + lit(SLOT) * step).alias("slot_time"),
            when(step > 0, interpolated_energy).otherwise(energy).alias("energy_kwh"),
            (step > 0).alias("is_filled"),
        )
    )
