"""Nearest-in-time join: for each probe, the event of the same group closest in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timestamps import epoch_micros

# Width of the time buckets that split one group's timeline across tasks.
DEFAULT_BUCKET_SECONDS = 3600
# Groups are counted in this many slots by their hash; a slot with more rows than BUSY_ROWS has its timelines split.
SLOTS = 1 << 18
BUSY_ROWS = 50_000


def nearest_in_time(probes: DataFrame, events: DataFrame, by: str, probe_time: str,
                    event_time: str, event_order: str, payload: list[str],
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Match each distinct ``(by, probe_time)`` to the nearest event with equal ``by``.

    The nearest event has the smallest absolute time difference, before or
    after, at any distance; ties go to the smallest ``event_order``.  Rows with
    a null ``by`` or time take no part.  Returns one row per distinct probe with
    ``by``, ``probe_time``, ``event_time``, the ``payload`` columns of the match
    and ``GapMicros``; all null when the group has no event.

    Plan, all in DataFrame operators (no pairwise join):

    1. Events collapse to one per ``(by, time)``, keeping the earliest in
       order; probes collapse to their distinct times.  Both are aggregates,
       so a hot group or repeated rows are reduced map-side.
    2. Each timeline is cut into buckets of ``bucket_seconds``.  A small
       per-bucket table gives, for every bucket holding probes, the last
       event of any earlier bucket and the first of any later one, through
       running windows over the group's buckets.
    3. Within each ``(by, bucket)`` partition, events, the two carried-in
       border events and probes are sorted by time; two running
       ``last(ignorenulls)`` windows give each probe its predecessor and
       successor, and ``least`` of the two candidates picks the match.

    The busiest group is thus spread over as many tasks as its timeline has
    buckets, and per-task work is bounded by the distinct times in a bucket.
    """
    width = int(bucket_seconds) * 1_000_000
    bucket = F.expr(f"_us div {width}")

    ev = (events.where(F.col(by).isNotNull() & F.col(event_time).isNotNull())
          .select(F.col(by).alias("_by"), epoch_micros(event_time).alias("_us"),
                  F.struct(F.col(event_order).alias("o"), F.col(event_time).alias("t"),
                           *[F.col(c) for c in payload]).alias("_e"))
          .groupBy("_by", "_us").agg(F.min("_e").alias("_e"))
          .withColumn("_b", bucket))
    pr = (probes.where(F.col(by).isNotNull() & F.col(probe_time).isNotNull())
          .select(F.col(by).alias("_by"), F.col(probe_time).alias("_pt"))
          .distinct()
          .withColumn("_us", epoch_micros("_pt"))
          .withColumn("_b", bucket))

    point = F.struct("_us", "_e")
    no_point = F.lit(None).cast(ev.select(point.alias("p")).schema["p"].dataType)
    per_bucket = (ev.select("_by", "_b", point.alias("_p"), F.lit(False).alias("_probe"))
                  .unionByName(pr.select("_by", "_b", no_point.alias("_p"), F.lit(True).alias("_probe")))
                  .groupBy("_by", "_b")
                  .agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"),
                       F.max("_probe").alias("_probe")))
    earlier = Window.partitionBy("_by").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy("_by").orderBy(F.col("_b").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    borders = (per_bucket
               .select("_by", "_b", "_probe",
                       F.last("_hi", ignorenulls=True).over(earlier).alias("_prev"),
                       F.last("_lo", ignorenulls=True).over(later).alias("_next"))
               .where("_probe"))
    carried = (borders.select("_by", "_b", F.explode(F.array("_prev", "_next")).alias("_p"))
               .where(F.col("_p").isNotNull()))

    rows = (ev.select("_by", "_b", "_us", F.lit(0).alias("_k"), point.alias("_p"))
            .unionByName(carried.select("_by", "_b", F.col("_p._us").alias("_us"),
                                        F.lit(0).alias("_k"), "_p"))
            .unionByName(pr.select("_by", "_b", "_us", F.lit(1).alias("_k"), no_point.alias("_p"),
                                   "_pt"), allowMissingColumns=True))
    up = (Window.partitionBy("_by", "_b").orderBy("_us", "_k")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy("_by", "_b").orderBy(F.col("_us").desc(), "_k")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sided = (rows.select("_by", "_us", "_k", "_pt",
                         F.last("_p", ignorenulls=True).over(up).alias("_pred"),
                         F.last("_p", ignorenulls=True).over(down).alias("_succ"))
             .where(F.col("_k") == 1))

    def candidate(side: str, gap):
        return F.when(F.col(side).isNotNull(),
                      F.struct(gap.alias("gap"), F.col(f"{side}._e.o").alias("o"),
                               F.col(f"{side}._e").alias("e")))

    best = F.least(candidate("_pred", F.col("_us") - F.col("_pred._us")),
                   candidate("_succ", F.col("_succ._us") - F.col("_us")))
    chosen = sided.select(F.col("_by").alias(by), F.col("_pt").alias(probe_time), best.alias("_m"))
    return chosen.select(by, probe_time, F.col("_m.e.t").alias(event_time),
                         *[F.col(f"_m.e.{c}").alias(c) for c in payload],
                         F.col("_m.gap").alias("GapMicros"))


def with_nearest(rows: DataFrame, events: DataFrame, by: str, probe_time: str, event_time: str, event_order: str,
                 payload: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS, busy_rows: int = BUSY_ROWS,
                 groups: DataFrame | None = None) -> DataFrame:
    """All ``rows`` with the ``event_time``, ``payload`` and ``GapMicros`` of their match in :func:`nearest_in_time`.

    Most groups are small: their rows and events are sorted together in one task, which moves both only once.
    Only groups in slots of over ``busy_rows`` rows and events have their timelines split over many tasks.
    ``groups`` holds one row per group, whose columns are added to the group's rows where these lie together anyway.
    """
    slot = F.pmod(F.xxhash64(by), F.lit(SLOTS))
    counts = rows.select(slot.alias("_slot")).unionByName(events.select(slot.alias("_slot"))).groupBy("_slot").count()
    busy = [r["_slot"] for r in counts.where(F.col("count") > busy_rows).collect()]
    placed = F.col(by).isNotNull() & F.col(probe_time).isNotNull()
    quiet = ~slot.isin(busy) if busy else F.lit(True)

    known = events.where(quiet & F.col(by).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(event_time).alias("_t"), F.lit(0).alias("_k"), F.struct(F.col(event_order).alias("o"), *payload).alias("_e"))
    beside = [c for c in rows.columns if c not in (by, probe_time)]
    asked = rows.where(quiet & placed).select(
        F.col(by).alias("_by"), F.col(probe_time).alias("_t"), F.lit(1).alias("_k"), F.struct(*beside).alias("_row"))
    # One order serves both directions. Of events at one time only the first in source order counts; all come before the rows that look for them.
    in_time = Window.partitionBy("_by").orderBy("_t", "_k", "_e")
    first = ~F.col("_t").eqNullSafe(F.lag("_t").over(in_time))
    event = F.when((F.col("_k") == 0) & first, F.struct("_t", "_e"))
    sided = known.unionByName(asked, allowMissingColumns=True).withColumn("_event", event).select(
        "_by", "_t", "_k", "_row",
        F.last("_event", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_pred"),
        F.expr("lead(_event) ignore nulls over (partition by _by order by _t, _k, _e)").alias("_succ")).where("_k = 1")
    sides = [F.when(F.col(side).isNotNull(), F.struct(
        F.abs(F.col("_t") - F.col(f"{side}._t")).alias("gap"), F.col(f"{side}._e").alias("e"), F.col(f"{side}._t").alias("t")))
        for side in ("_pred", "_succ")]
    found = sided.select("_by", "_t", "_row", F.least(*sides).alias("_m")).select(
        F.col("_by").alias(by), F.col("_t").alias(probe_time), *[F.col(f"_row.{c}").alias(c) for c in beside],
        F.col("_m.t").alias(event_time), *[F.col(f"_m.e.{c}").alias(c) for c in payload],
        F.abs(epoch_micros("_t") - epoch_micros("_m.t")).alias("GapMicros"))

    others = rows.where(~(quiet & placed))
    if busy:
        matches = nearest_in_time(rows.where(~quiet).select(by, probe_time), events.where(~quiet), by, probe_time, event_time,
                                  event_order, payload, bucket_seconds)
        others = others.join(matches, [by, probe_time], "left").select(found.columns)
    if groups is not None:
        found, others = found.join(groups, by, "left"), others.join(groups, by, "left")
    return found.unionByName(others, allowMissingColumns=True)
