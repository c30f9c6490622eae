"""Running totals over time, and joins and counts built on them.

Rows of one key are dealt over periods. Totals run within each period, and the totals of
whole periods are carried to the later ones, so that a key with a large share of all rows
spreads over as many tasks as it has periods.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def running(rows: DataFrame, key: list[str], at: str, totals: dict[str, tuple[Callable, Column]],
            before: bool = False, period: int = DAY) -> DataFrame:
    """``rows`` with totals over the rows of the same key up to the time of each.

    ``at`` names a column of microseconds; rows of equal time count for each other, or with
    ``before`` only earlier ones count. A total is ``F.sum`` or ``F.max`` with what it runs
    over, and null where nothing counts. ``key`` must not be null.
    """
    rows = rows.withColumn("_period", F.floor(F.col(at) / period))
    last = -1 if before else Window.currentRow
    within = Window.partitionBy(*key, "_period").orderBy(at).rangeBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.groupBy(*key, "_period").agg(*[total(value).alias(f"_{name}") for name, (total, value) in totals.items()])
    periods = periods.select(*key, "_period", *[total(f"_{name}").over(earlier).alias(f"_{name}")
                                                for name, (total, _) in totals.items()])
    found = rows.withColumns({name: total(value).over(within) for name, (total, value) in totals.items()})
    joined = found.join(periods, [*key, "_period"])
    # Each total of the two parts is that of both; null adds nothing.
    return joined.withColumns({
        name: F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}") if total is F.sum else F.greatest(name, f"_{name}")
        for name, (total, _) in totals.items()}).drop("_period", *[f"_{name}" for name in totals])


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  right_id: str, columns: list[str]) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` of the same key that is not after it.

    Adds ``right_id`` and ``columns`` of that row, null where there is none. Among equally late
    rows the one of the largest ``right_id`` is taken. Keys and times must not be null.
    """
    own = F.struct(*left.columns)
    other = F.struct(F.unix_micros(right_time).alias("_at"), right_id, *columns)
    kind = right.select(other.alias("other")).schema["other"].dataType
    both = left.select(key, F.unix_micros(left_time).alias("_at"), own.alias("own"), F.lit(None).cast(kind).alias("other")) \
        .unionByName(right.select(key, F.unix_micros(right_time).alias("_at"), other.alias("other")), allowMissingColumns=True)
    found = running(both, [key], "_at", {"latest": (F.max, F.col("other"))}).filter("own IS NOT NULL")
    return found.select("own.*", *[F.col(f"latest.{c}").alias(c) for c in (right_id, *columns)])


def connections(legs: DataFrame, hours: float) -> DataFrame:
    """``legs`` (src, dst, dep_ts, ...) with the legs that leave from dst within ``hours`` after each.

    Adds onward_legs, their number, and onward_airports, the number of places they lead to. No
    pairs of legs are made. A leg follows all those that depart at most ``hours`` before it, so
    it opens a span of time at its origin and closes it when it leaves; the legs that follow at
    some time are the spans open then. For places, a leg's span opens once the leg before it to
    the same place has left.
    """
    span = round(hours * 3_600_000_000)
    legs = legs.withColumn("_at", F.unix_micros("dep_ts"))
    departures = running(legs.groupBy("src", "dst", "_at").agg(F.count("*").alias("n")), ["src", "dst"], "_at",
                         {"previous": (F.max, F.col("_at"))}, before=True)
    opened, left = F.col("_at") - span, F.col("_at")

    def change(at: Column, legs: Column | int, places: int) -> Column:
        return F.struct(at.alias("_at"), F.lit(legs).cast("long").alias("legs"), F.lit(places).cast("long").alias("places"))

    changes = departures.select(F.col("src").alias("_place"), F.inline(F.array(
        change(opened, F.col("n"), 0), change(F.greatest(opened, "previous"), 0, 1), change(left, -F.col("n"), -1))))
    asked = legs.select(F.col("dst").alias("_place"), "_at", F.struct(*[c for c in legs.columns if c != "_at"]).alias("leg"))
    open_then = running(asked.unionByName(changes, allowMissingColumns=True), ["_place"], "_at",
                        {"onward_legs": (F.sum, F.col("legs")), "onward_airports": (F.sum, F.col("places"))})
    return open_then.filter("leg IS NOT NULL").select(
        "leg.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("onward_legs", "onward_airports")])
