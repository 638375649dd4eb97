"""History of rows: the periods during which columns kept their values, and what was in force at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.changes import range_spread
from tidewater.operators.merge import DELETED, VERSION_ORDER, VERSION_TIME


def value_periods(versions: DataFrame, key: str, columns: list[str], partitions: int | None = None) -> DataFrame:
    """One row per key and period, with ``valid_from`` and ``valid_to``.

    ``versions`` holds all versions of all rows, with their hidden columns.  A
    snapshot row has no version time and comes first.  Of versions with equal
    time the last one counts.  A delete ends a period.  Nulls are values.

    Versions are range-partitioned on key and time, and each key's periods are
    joined up over one summary row per partition, so a hot key is spread.
    """
    newest = F.max(F.struct(VERSION_ORDER, DELETED, *columns)).alias("v")
    states = versions.groupBy(key, VERSION_TIME).agg(newest).select(
        key, F.col(VERSION_TIME).alias("valid_from"),
        F.when(~F.col(f"v.{DELETED}"), F.struct(*[f"v.{c}" for c in columns])).alias("state"))
    spread = range_spread(states, [key], ["valid_from"], partitions)
    here = Window.partitionBy("_part", key).orderBy("valid_from")
    parts = Window.partitionBy(key).orderBy("_part")

    last = spread.groupBy("_part", key).agg(F.max(F.struct("valid_from", "state")).alias("_last"))
    last = last.select("_part", key, F.lag("_last.state").over(parts).alias("_earlier"))
    before = F.when(F.row_number().over(here) == 1, F.col("_earlier")).otherwise(F.lag("state").over(here))
    changes = (spread.join(last, ["_part", key]).withColumn("_before", before)
               .where(~F.col("state").eqNullSafe(F.col("_before"))))

    later = parts.rowsBetween(1, Window.unboundedFollowing)
    first = changes.groupBy("_part", key).agg(F.min("valid_from").alias("_first"))
    first = first.select("_part", key, F.min("_first").over(later).alias("_later"))
    ends = F.coalesce(F.lead("valid_from").over(here), F.col("_later"))
    return (changes.join(first, ["_part", key]).withColumn("valid_to", ends)
            .where(F.col("state").isNotNull()).select(key, "state.*", "valid_from", "valid_to"))


def in_force(events: DataFrame, key: str, time: str, periods: DataFrame, columns: list[str],
             partitions: int | None = None) -> DataFrame:
    """Each event with the ``columns`` of its key's period that covers its time, or nulls if none does.

    ``periods`` have the same ``key`` and come from :func:`value_periods`, so
    they don't overlap: the one that began last before the event decides.  A
    null ``valid_from`` or ``valid_to`` sets no limit.  Events without a key or
    time are kept, with nulls.

    Events and periods are sorted together, range-partitioned on key and time,
    and each part learns from one summary row per earlier part what was in
    force when it began.  So neither a key with very many events nor one with
    very many periods is compared pair by pair or held in one task.
    """
    period = F.struct(F.col("valid_from").alias("_at"), "valid_to", *columns)
    starts = periods.where(F.col(key).isNotNull()).select(
        key, F.col("valid_from").alias("_at"), period.alias("_period"))
    asked = events.select(key, F.col(time).alias("_at"), F.struct(*events.columns).alias("_event"))
    spread = range_spread(starts.unionByName(asked, allowMissingColumns=True), [key], ["_at"], partitions)
    # Periods come before events of the same time, which they cover.
    here = Window.partitionBy("_part", key).orderBy("_at", F.col("_event").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = spread.groupBy("_part", key).agg(F.max("_period").alias("_last")).select(
        F.col("_part").alias("_here"), F.col(key).alias("_key"), F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    latest = F.coalesce(F.last("_period", ignorenulls=True).over(here), F.col("_before"))
    found = (spread.join(begun, (F.col("_part") == F.col("_here")) & F.col(key).eqNullSafe(F.col("_key")))
             .withColumn("_latest", latest).where(F.col("_event").isNotNull()))
    covers = F.col("_at").isNotNull() & (F.col("_latest.valid_to").isNull() | (F.col("_latest.valid_to") > F.col("_at")))
    return found.select("_event.*", *[F.when(covers, F.col(f"_latest.{c}")).alias(c) for c in columns])


def daily_counts(periods: DataFrame, key: str, place: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """How many keys are at each place at the end of each UTC day, and how many came and went since the day before.

    ``periods`` come from :func:`value_periods`; those with a null place don't
    count.  Days without anyone at a place, on that day or the day before, have
    no row.  Only days on which a key came or went are computed per key; the
    days between are filled in per place.
    """
    before = first_day - dt.timedelta(days=1)
    stays = periods.where(F.col(place).isNotNull()).select(
        key, place, F.greatest(F.to_date("valid_from"), F.lit(before)).alias("_from"),
        F.to_date("valid_to").alias("_until")).where("_until is null or _from < _until")
    # Who leaves and comes back by the end of the same day has not moved.
    moves = (stays.select(key, place, F.col("_from").alias("day"), F.lit(1).alias("_move"))
             .unionAll(stays.select(key, place, "_until", F.lit(-1)).where("_until is not null"))
             .where(F.col("day") <= F.lit(last_day)).groupBy(key, place, "day").agg(F.sum("_move").alias("_move")))
    changes = moves.groupBy(place, "day").agg(F.count_if(F.col("_move") > 0).alias("arrived"),
                                              F.count_if(F.col("_move") < 0).alias("departed"))
    days = Window.partitionBy(place).orderBy("day")
    held = changes.withColumns({
        "held": F.sum(F.col("arrived") - F.col("departed")).over(days),
        "_next": F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last_day))})
    each = held.select(place, "held", "arrived", "departed", F.col("day").alias("_changed"),
                       F.explode(F.sequence("day", "_next")).alias("day"))
    same = F.col("day") == F.col("_changed")
    return (each.select("day", place, "held", *[F.when(same, F.col(c)).otherwise(0).alias(c)
                                               for c in ("arrived", "departed")])
            .where((F.col("day") >= F.lit(first_day)) & ((F.col("held") > 0) | (F.col("departed") > 0))))
