"""Every version of each accident's fact, as workbooks landed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.scoring import severity_score
from starmart.functions.timestamps import epoch_micros
from starmart.operators.keys import first_seen_keys
from starmart.operators.merge import first_non_null
from starmart.operators.nearest import nearest_in_time
from starmart.plans import fact, staging
from starmart.session import fresh_dir

# Readings that a stretch of a street's timeline holds on average, from one search to the next.
STRETCHES = (16, 128)
VERSION = ["Date", "Location", "RoadConditionID", "VehiclesInvolved", "SeverityScore"]


def _staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _blocks(number: Column, levels: int, whole_number: Callable[[Column], Column]) -> Column:
    """Blocks of 1, 2, 4, ... landings, each named by its last one; only every other block of a size is used."""
    sizes = F.array(*[F.lit(1 << i).cast("long") for i in range(levels)])
    nth = F.transform(sizes, lambda size: F.struct(size.alias("size"), whole_number(number / size).cast("long").alias("nth")))
    return F.transform(F.filter(nth, lambda b: b["nth"] % 2 == 1), lambda b: b["nth"] * b["size"])


def nearest_as_of(probes: DataFrame, readings: DataFrame, landings: int) -> DataFrame:
    """For every ``Location, ReportedAt, number`` the nearest of the readings whose landing has that number or a lower one.

    ``landings`` is the highest number of a landing. They are grouped in blocks of 1, 2, 4, ... so that all up to any number are a few whole
    blocks. A reading stands in each block that holds it, and a probe asks each of its blocks; the best answer counts.
    """
    levels = landings.bit_length()
    asked, events = (df.select("*", F.explode(_blocks(F.col("number"), levels, whole)).alias("_block")).withColumn(
        "_by", F.struct("Location", "_block")) for df, whole in ((probes, F.floor), (readings, F.ceil)))
    found = nearest_in_time(asked, events, by="_by", probe_time="ReportedAt", event_time="RecordedAt",
                            event_order=staging.ORDER, payload=["ConditionID", staging.ORDER])
    best = F.struct("GapMicros", staging.ORDER, "ConditionID")
    return asked.join(found.where("GapMicros is not null"), ["_by", "ReportedAt"]).groupBy(
        "Location", "ReportedAt", "number").agg(F.min(best).alias("best"))


def nearer_later(spans: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings that landed within a span and are nearer than what it began with: ``AccidentID, landing, best``.

    The times nearer than the first match fill at most two stretches of the next power of two; readings are posted under
    their stretch of every length that a span at their street asks for, and meet no others.
    """
    at, gap = epoch_micros("ReportedAt"), F.col("best.GapMicros")
    whole = F.lit(1 << 60)  # without a first match every reading of the street is nearer
    length = F.when(gap.isNull(), whole).otherwise(F.pow(F.lit(2), F.ceil(F.log2(2.0 * gap + 2))).cast("long"))
    asked = spans.withColumn("_at", at).withColumn("_length", length)
    low, high = (F.floor((F.col("_at") + sign * F.coalesce(gap, F.lit(0))) / F.col("_length")) for sign in (-1, 1))
    asked = asked.withColumn("_stretch", F.explode(F.when(gap.isNull(), F.sequence(F.lit(-1), F.lit(0)).cast("array<bigint>"))
                                                   .otherwise(F.array_distinct(F.array(low, high)))))
    lengths = asked.select("Location", "_length").distinct()
    posted = readings.join(lengths, "Location").withColumn("_us", epoch_micros("RecordedAt")).select(
        "Location", "_length", F.floor(F.col("_us") / F.col("_length")).alias("_stretch"), "_us", staging.ORDER, "ConditionID",
        F.col("landing").alias("_landed"))
    new = F.struct(F.abs(F.col("_us") - F.col("_at")).alias("GapMicros"), F.col(staging.ORDER), F.col("ConditionID"))
    return (asked.join(posted, ["Location", "_length", "_stretch"])
            .where((F.col("_landed") > F.col("landing")) & (F.col("until").isNull() | (F.col("_landed") < F.col("until"))))
            .select("AccidentID", "landing", "_landed", "best", new.alias("new"))
            .where(F.col("best").isNull() | (F.struct("new.GapMicros", f"new.{staging.ORDER}") < F.struct("best.GapMicros", f"best.{staging.ORDER}")))
            .groupBy("AccidentID", "landing", "_landed").agg(F.min("new").alias("new")))


def matches_nearby(spans: DataFrame, readings: DataFrame, per_stretch: int) -> DataFrame:
    """``spans`` with the ``steps`` of their match: the nearest reading landed by then, and each nearer one that landed within the span.

    Every street's timeline is cut into equal stretches that hold ``per_stretch`` readings on average. An accident meets those
    of its own stretch and the two beside it. Where that cannot settle the match, ``steps`` is null: no reading had landed yet that
    is nearer than the edge, or a stretch holds over eight times its share.
    """
    at = epoch_micros("ReportedAt")
    streets = readings.groupBy("Location").agg(F.count(F.lit(1)).alias("_n"), F.min("_us").alias("_from"), F.max("_us").alias("_to")).select(
        "Location", "_from", "_to", F.ceil((F.col("_to") - F.col("_from") + 1) * F.lit(float(per_stretch)) / F.col("_n")).alias("_width"))
    placed = readings.join(streets, "Location").withColumn("_stretch", F.expr("(_us - _from) div _width"))
    around = F.explode(F.sequence(F.col("_stretch") - 1, F.col("_stretch") + 1)).alias("_stretch")
    crowded = placed.groupBy("Location", "_stretch").count().where(F.col("count") > 8 * per_stretch).select("Location", around)
    near = placed.select("Location", around, F.struct("_us", staging.ORDER, "ConditionID", "landing").alias("_r")).join(
        crowded, ["Location", "_stretch"], "left_anti").groupBy("Location", "_stretch").agg(F.collect_list("_r").alias("_near"))

    asked = spans.join(streets, "Location", "left").withColumn("_at", at).withColumn(
        "_stretch", F.expr("greatest(0L, least((_to - _from) div _width, (_at - _from) div _width))"))
    room = F.least(F.when(F.col("_stretch") > 1, F.expr("_at - _from - (_stretch - 1) * _width")),
                   F.when(F.expr("_from + (_stretch + 2) * _width <= _to"), F.expr("_from + (_stretch + 2) * _width - _at")))

    def step(landed: Column, gap: Column, order: Column, condition: Column) -> Column:
        return F.struct(landed.alias("landed"), gap.alias("gap"), order.alias("order"), condition.alias("ConditionID"))

    def nearer(steps: Column, new: Column) -> Column:
        last = F.element_at(steps, -1)
        better = last["gap"].isNull() | (F.struct(new["gap"], new["order"]) < F.struct(last["gap"], last["order"]))
        return F.when(better, F.concat(steps, F.array(new))).otherwise(steps)

    found = (asked.join(near, ["Location", "_stretch"], "left")
             .withColumn("_first", F.array_min(F.transform(F.filter("_near", lambda r: r["landing"] <= F.col("landing")), lambda r: F.struct(
                 F.abs(r["_us"] - F.col("_at")).alias("gap"), r[staging.ORDER].alias("order"), r["ConditionID"].alias("ConditionID")))))
             .withColumn("_later", F.array_sort(F.transform(F.filter("_near", lambda r: (r["landing"] > F.col("landing")) & (
                 F.col("until").isNull() | (r["landing"] < F.col("until"))) & (F.col("_first").isNull() | (
                     F.abs(r["_us"] - F.col("_at")) <= F.col("_first.gap")))), lambda r: step(
                         r["landing"], F.abs(r["_us"] - F.col("_at")), r[staging.ORDER], r["ConditionID"])))))
    first = step(F.col("landing"), F.col("_first.gap"), F.col("_first.order"), F.col("_first.ConditionID"))
    settled = F.col("_width").isNull() | (F.col("_near").isNotNull() & (room.isNull() | F.coalesce(F.col("_first.gap") < room, F.lit(False))))
    steps = F.aggregate(F.coalesce("_later", F.array().cast(found.schema["_later"].dataType)), F.array(first), nearer)
    return found.select(*spans.columns, F.when(settled, F.transform(steps, lambda s: F.struct(
        s["landed"].alias("landed"), s["gap"].isNotNull().alias("Matched"), s["ConditionID"].alias("ConditionID")))).alias("steps"))


def matches_anywhere(spans: DataFrame, readings: DataFrame, folder: str) -> DataFrame:
    """The ``steps`` of :func:`matches_nearby` one by one, each with its accident, found however far the readings lie."""
    readings = readings.join(spans.select("Location").distinct(), "Location", "left_semi")
    landings = spans.select("landing").unionByName(readings.select("landing")).withColumn("_o", F.col("landing"))
    numbers = _staged(first_seen_keys(landings, "landing", "_o", "number").select("number", "landing"), folder, "landings")
    last = numbers.agg(F.max("number")).first()[0]
    readings, spans = (df.join(numbers, "landing") for df in (readings, spans))
    first = nearest_as_of(spans.select("Location", "ReportedAt", "number").distinct(), readings, last)
    matched = _staged(spans.join(first, ["Location", "ReportedAt", "number"], "left"), folder, "matched")
    moments = matched.select("AccidentID", "landing", F.col("landing").alias("_landed"), F.col("best").alias("new")).unionByName(
        nearer_later(matched, readings))
    so_far = Window.partitionBy("AccidentID", "landing").orderBy("_landed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = moments.withColumn("new", F.min("new").over(so_far))
    return moments.join(matched.drop("best", "number"), ["AccidentID", "landing"]).withColumn("step", F.struct(
        F.col("_landed").alias("landed"), F.col("new").isNotNull().alias("Matched"), F.col("new.ConditionID").alias("ConditionID")))


def merged_as_landed(accidents: DataFrame) -> DataFrame:
    """Each accident merged again for every ``landing`` that reports it, from the reports up to then, with the next one in ``until``."""
    reports = staging.parse_accidents(accidents).where("AccidentID is not null and landed_at is not null")
    by_landing = Window.partitionBy("AccidentID").orderBy("landed_at")
    known = by_landing.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = {c: F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(staging.ORDER).alias("o"), F.col(c).alias("v")))).over(known)["v"]
             for c in staging.MERGED_COLUMNS}
    merged = reports.select("AccidentID", F.col("landed_at").alias("landing"), F.lead("landed_at").over(by_landing).alias("until"),
                            *[column.alias(c) for c, column in first.items()])
    return merged.where("until is null or until > landing")


def fact_history(spark: SparkSession, accidents: DataFrame, road_conditions: DataFrame,
                 policy: fact.KeyPolicy = fact.KeyPolicy(), stretches: Sequence[int] = STRETCHES) -> DataFrame:
    """One row for each accident and unbroken time with the same fact, from ``ValidFrom`` up to ``ValidTo``.

    The rows valid at a moment are the facts that a refresh would have built from the rows landed by then. A fact
    changes when a report of its accident lands, or a reading nearer than the one it was matched to. Each accident is merged
    again for every landing that reports it, matched to the readings of that time, and followed by the nearer ones that landed
    until the next report. Readings close in time settle nearly all matches; wider ``stretches`` are searched for the
    rest, and at last the whole street. A last null ``ValidTo`` marks the fact of today.
    """
    folder = fresh_dir(spark, "history")
    files = first_seen_keys(road_conditions.select("src_file", F.col("src_file").alias("_o")), "src_file", "_o", "_file").select("src_file", "_file")
    usable = staging.parse_readings(road_conditions).where("Location is not null and RecordedAt is not null and landed_at is not null")
    order = F.struct("_file", "src_row")  # as in the source, but short
    readings = _staged(usable.join(files, "src_file").groupBy("Location", "RecordedAt", F.col("landed_at").alias("landing")).agg(
        F.min_by("ConditionID", order).alias("ConditionID"), F.min(order).alias(staging.ORDER)).withColumn(
        "_us", epoch_micros("RecordedAt")), folder, "readings")

    left, found = _staged(staging.loadable_accidents(merged_as_landed(accidents)), folder, "spans"), []
    for per_stretch in stretches:
        tried = _staged(matches_nearby(left, readings, per_stretch), folder, f"near_{per_stretch}")
        found.append(tried.where("steps is not null").withColumn("step", F.explode("steps")))
        left = tried.where("steps is null").drop("steps")
    if not left.isEmpty():
        found.append(matches_anywhere(left, readings, folder))

    facts = reduce(DataFrame.unionByName, [df.select("AccidentID", "step.*", "ReportedAt", "Location", "VehiclesInvolved", "Severity") for df in found])
    versions = facts.select("AccidentID", "landed", F.struct(
        F.to_date("ReportedAt").alias("Date"), "Location", fact.condition_key(policy).alias("RoadConditionID"), "VehiclesInvolved",
        severity_score("Severity", default=policy.default_score).alias("SeverityScore")).alias("_version"))
    by_landing = Window.partitionBy("AccidentID").orderBy("landed")
    changes = (versions.withColumn("_before", F.lag("_version").over(by_landing))
               .where(F.col("_before").isNull() | ~F.col("_version").eqNullSafe(F.col("_before"))))
    return changes.select("AccidentID", F.col("landed").alias("ValidFrom"), F.lead("landed").over(by_landing).alias("ValidTo"), "_version.*")
