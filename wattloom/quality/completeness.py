"""Completeness checks that compare expected and received readings for registered devices.

Readings are aggregated into a bitmap per device-day, with one bit per slot, before any join. This
shuffles one row per device-day instead of one per reading.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lpad,
    replace,
    reverse,
    sequence,
    split,
    substr,
    substring,
    when,
    zeroifnull,
)

from wattloom.functions.identifiers import (
    format_building_id,
    format_device_id,
    extract_device_id,
    format_event_id,
    time_in_event_id,
)
from wattloom.functions.times import (
    DAY,
    MINUTE,
    SLOT,
    SLOTS_PER_DAY,
    TICK,
    at,
    to_utc_date,
    period_index,
    period_start,
    whole_units_between,
)
from wattloom.quality.suite import MAX_EVENT_AGE
from wattloom.sources.dataset import filter_loaded_by

_SLOTS_PER_HALF_DAY = SLOTS_PER_DAY // 2


def uniform_registry(
    spark: SparkSession, building_count: int, devices_per_building: int
) -> DataFrame:
    """Generate a registry for a fleet in which every building has the same number of devices, always in service."""
    building_id = format_building_id(floor(col("id") / devices_per_building) + 1)
    return spark.range(building_count * devices_per_building).select(
        format_device_id(building_id, col("id") % devices_per_building + 1).alias(
            "device_id"
        ),
        building_id.alias("building_id"),
        *[
            lit(None).cast("timestamp_ntz").alias(name)
            for name in ("installed_at", "retired_at")
        ],
    )


def _service_days(
    registry: DataFrame, last_slot: datetime, slot_count: int
) -> DataFrame:
    """Return one row per device and ``day`` in service, with its ``first_slot`` and ``last_slot`` indexes."""
    end = period_index(at(last_slot), SLOT)
    first = greatest(
        end - (slot_count - 1), period_index(col("installed_at") - TICK, SLOT) + 1
    )
    last = least(end, period_index(col("retired_at") - TICK, SLOT))
    days = sequence(floor(first / SLOTS_PER_DAY), floor(last / SLOTS_PER_DAY))
    day_start = col("day") * SLOTS_PER_DAY
    return (
        registry.filter(first <= last)
        .withColumn("day", explode(days))
        .select(
            "device_id",
            "building_id",
            "day",
            greatest(first, day_start).alias("first_slot"),
            least(last, day_start + (SLOTS_PER_DAY - 1)).alias("last_slot"),
        )
    )


def _with_coverage(
    service_days: DataFrame, readings: DataFrame, device_id: Column, event_time: Column
) -> DataFrame:
    """Add ``coverage``, a bit string with 1 for each in-service slot containing a reading's ``event_time``, else 0."""
    slots = readings.select(
        device_id.alias("device_id"), period_index(event_time, SLOT).alias("slot")
    )
    slot_of_day = col("slot") % SLOTS_PER_DAY
    bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        (slot_of_day % _SLOTS_PER_HALF_DAY).cast("int"),
    )
    half_day_bitmaps = [
        zeroifnull(bit_or(when(in_half, bit)))
        for in_half in (
            slot_of_day < _SLOTS_PER_HALF_DAY,
            slot_of_day >= _SLOTS_PER_HALF_DAY,
        )
    ]
    # A null device or time maps to sentinel day -1, which never joins. A null filter would evaluate both twice.
    day = coalesce(
        when(isnotnull("device_id"), floor(col("slot") / SLOTS_PER_DAY)), lit(-1)
    )
    daily_bitmaps = slots.groupBy(
        coalesce("device_id", lit("")).alias("device_id"), day.alias("day")
    ).agg(
        concat(
            *[
                reverse(lpad(F.bin(bits), _SLOTS_PER_HALF_DAY, "0"))
                for bits in half_day_bitmaps
            ]
        ).alias("whole_day")
    )
    day_bitmap = coalesce("whole_day", lit("0" * SLOTS_PER_DAY))
    first = col("first_slot")
    last = col("last_slot")
    coverage = substr(
        day_bitmap,
        (first % SLOTS_PER_DAY + 1).cast("int"),
        (last - first + 1).cast("int"),
    )
    return service_days.join(daily_bitmaps, ["device_id", "day"], "left").withColumn(
        "coverage", coverage
    )


def reading_grid(
    readings: DataFrame, registry: DataFrame, last_slot: datetime, slot_count: int
) -> DataFrame:
    """List the readings expected in the ``slot_count`` slots up to ``last_slot``, flagging received event ids."""
    event_id = col("event_id")
    aligned_readings = readings.filter(
        substring(event_id, -2, 2).try_cast("int") % (SLOT // MINUTE) == 0
    )
    days = _service_days(registry, last_slot, slot_count)
    days = _with_coverage(
        days, aligned_readings, extract_device_id(event_id), time_in_event_id(event_id)
    )
    # Repartition explicitly: each row explodes into a day of slots, so input size is a poor guide to task size.
    days = days.repartition(
        int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    slot_time = period_start(col("slot"), SLOT)
    position = (col("slot") - col("first_slot") + 1).cast("int")
    return days.withColumn("slot", explode(sequence("first_slot", "last_slot"))).select(
        "device_id",
        slot_time.alias("slot_time"),
        "building_id",
        format_event_id(col("device_id"), slot_time).alias("expected_event_id"),
        (substr("coverage", position, lit(1)) == "1").alias("received"),
    )


def daily_completeness(
    readings: DataFrame, registry: DataFrame, last_slot: datetime, slot_count: int
) -> DataFrame:
    """Count, per device and day, the :func:`reading_grid` slots that contain no reading timestamp."""
    days = _service_days(registry, last_slot, slot_count)
    days = _with_coverage(days, readings, col("device_id"), col("timestamp"))
    expected = length("coverage").cast("long")
    missing = length(replace("coverage", lit("1"))).cast("long")
    return days.select(
        "device_id",
        to_utc_date(period_start(col("day"), DAY)).alias("slot_date"),
        "building_id",
        expected.alias("expected_slots"),
        missing.alias("missing_slots"),
        length(array_max(split("coverage", "1+")))
        .cast("long")
        .alias("longest_missing_run"),
        ((expected - missing) / expected).alias("completeness"),
    )


def find_silent_devices(
    readings: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    max_silence: timedelta = MAX_EVENT_AGE,
) -> DataFrame:
    """Return devices in service at ``as_of`` that had never reported or last reported over ``max_silence`` earlier."""
    now = at(as_of)
    last_event_at = col("last_event_at")
    in_service = registry.filter(
        (col("installed_at").isNull() | (col("installed_at") <= now))
        & (col("retired_at").isNull() | (col("retired_at") > now))
    )
    last_events = (
        filter_loaded_by(readings, as_of)
        .filter(col("timestamp") <= now)
        .groupBy("device_id")
        .agg(F.max("timestamp").alias("last_event_at"))
    )
    silent_minutes = whole_units_between(last_event_at, now, MINUTE)
    return (
        in_service.join(last_events, "device_id", "left")
        .filter(last_event_at.isNull() | (last_event_at < now - max_silence))
        .select(
            "device_id",
            "building_id",
            "last_event_at",
            silent_minutes.alias("silent_minutes"),
        )
    )
