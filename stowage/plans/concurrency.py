"""How many trips are under way at the same time.

A trip adds one at its pickup and takes one away at its dropoff.  Trips are
first reduced to one net change per moment, and moments are summed within
short time slots.  The number under way when a slot begins is a running sum
over the slots' totals, so each slot finds its own peak and no task ever sorts
all moments of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.plans import trips

# Slots must divide a day, so that no slot spans two dates.
SLOT_MINUTES = 10


def _changes(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``(at, change)``: the net change of the number under way, per moment."""
    moments = F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")),
    )
    return spans.select(F.inline(moments)).groupBy("at").agg(F.sum("change").alias("change"))


def peak_concurrency(spans: DataFrame, start: str, end: str, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per date, the greatest number of ``spans`` under way at one moment, and when it was first reached.

    A span covers its ``start`` up to, but not including, its ``end``, also
    across midnight; a date on which none is under way has no row.  Rows where
    a bound is missing or the end is not after the start are left out.  A peak
    that already holds at midnight starts there.

    Running sums over slots are taken in two steps, within each date and over
    the dates, so the longest sorted run is one date's slots or one row a date.
    """
    if slot_minutes < 1 or 24 * 60 % slot_minutes:
        raise ValueError("a day must hold a whole number of slots")
    spans = spans.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    day = F.col("at").cast("date")
    minute = F.hour("at") * 60 + F.minute("at")
    changes = _changes(spans, start, end).withColumns({"day": day, "slot": F.floor(minute / slot_minutes).cast("int")})

    # Within a slot: the greatest running change, where it is first reached, and the total.
    inside = Window.partitionBy("day", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("running", F.sum("change").over(inside))
    best = F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("best")
    slots = running.groupBy("day", "slot").agg(F.sum("change").alias("total"), F.min("at").alias("first"), best)

    # What is under way when each slot, and then each date, begins.
    earlier_slots = Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = slots.withColumn("before", F.coalesce(F.sum("total").over(earlier_slots), F.lit(0)))
    days = placed.groupBy("day").agg(
        F.sum("total").alias("total"),
        F.min("first").alias("first"),
        F.min(F.struct((F.col("best.less") - F.col("before")).alias("less"), "best.at")).alias("best"),
    )
    by_day = Window.orderBy("day")
    days = days.withColumns({
        "held": F.coalesce(F.sum("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "next_day": F.lead("day").over(by_day),
        "midnight": F.col("day").cast("timestamp_ntz"),
    })

    # What is held from the day before counts until the date's first change.
    own_peak = F.col("held") - F.col("best.less")
    from_midnight = (F.col("first") > F.col("midnight")) & (F.col("held") >= own_peak)
    busy = days.select(
        "day",
        F.when(from_midnight, F.col("held")).otherwise(own_peak).alias("peak"),
        F.when(from_midnight, F.col("midnight")).otherwise(F.col("best.at")).alias("start"),
    )
    # Dates without any change, while spans of several days go on.
    after = F.col("held") + F.col("total")
    gap = F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))
    quiet = days.where((after > 0) & (F.datediff("next_day", "day") > 1)).select(F.explode(gap).alias("day"), after.alias("peak"))
    found = busy.unionByName(quiet.withColumn("start", F.col("day").cast("timestamp_ntz"))).where("peak > 0")
    return found.select("day", F.col("peak").cast("bigint").alias("peak_trips"), F.col("start").alias("peak_start"))


def peak_concurrent_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs needed per day: the most fact trips under way at one moment."""
    valid = trips.valid_trips(trips.raw_trips(spark, data_dir))
    return peak_concurrency(valid, "tpep_pickup_datetime", "tpep_dropoff_datetime")

