"""Reports over the stored warehouse tables.

Every report that joins the fact to a dimension first aggregates the fact by
the foreign key (a map-side partial aggregate) and joins the small result.  The
result equals join-then-aggregate, including the multiplication of rows by a
dimension key held several times, but the fact itself is never shuffled on a
key with few values (``VehicleID`` has 200).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEVERE = 3


def _tables(tables: dict[str, DataFrame]):
    return (tables["Fact_Accidents"], tables["Dim_Location"], tables["Dim_Vehicle"],
            tables["Dim_RoadCondition"], tables["Dim_Date"])


def _with_dates(fact: DataFrame, dim_date: DataFrame, *cols: str) -> DataFrame:
    """Inner join of the fact to the date dimension, which is bounded by the calendar."""
    dates = dim_date.select("DateID", *cols)
    return fact.join(dates, "DateID")


def accidents_by_vehicle_type(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """Accidents per vehicle type in one year."""
    fact, _, vehicles, _, dates = _tables(tables)
    per_key = (_with_dates(fact, dates, "Year").where(F.col("Year") == F.lit(year))
               .groupBy("VehicleID").agg(F.count(F.lit(1)).alias("_n")))
    return (per_key.join(vehicles, "VehicleID")
            .groupBy("VehicleType").agg(F.sum("_n").cast("long").alias("AccidentCount")))


def _by_condition(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("RoadConditionID")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("SeverityScore").alias("_score")))


def avg_severity_by_surface(tables: dict[str, DataFrame], surface: str | None = "Snowy") -> DataFrame:
    """Mean severity score on one surface (every surface when ``surface`` is None)."""
    fact, _, _, conditions, _ = _tables(tables)
    dims = conditions if surface is None else conditions.where(F.col("Surface") == F.lit(surface))
    joined = _by_condition(fact).join(dims, F.col("RoadConditionID") == F.col("ConditionID"))
    return (joined.groupBy("Surface")
            .agg((F.sum("_score") / F.sum("_n")).cast("double").alias("AvgSeverity")))


def severity_by_road_condition(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents and mean severity for every surface."""
    fact, _, _, conditions, _ = _tables(tables)
    joined = _by_condition(fact).join(conditions, F.col("RoadConditionID") == F.col("ConditionID"))
    return (joined.groupBy("Surface")
            .agg(F.sum("_n").cast("long").alias("Accidents"),
                 (F.sum("_score") / F.sum("_n")).cast("double").alias("AvgSeverity")))


def severity_by_surface_visibility(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents and mean severity for every surface and visibility pair."""
    fact, _, _, conditions, _ = _tables(tables)
    joined = _by_condition(fact).join(conditions, F.col("RoadConditionID") == F.col("ConditionID"))
    return (joined.groupBy("Surface", "Visibility")
            .agg(F.sum("_n").cast("long").alias("Accidents"),
                 (F.sum("_score") / F.sum("_n")).cast("double").alias("AvgSeverity")))


def _location_counts(fact: DataFrame, locations: DataFrame, count_name: str) -> DataFrame:
    per_key = fact.groupBy("LocationID").agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.join(locations, "LocationID")
            .groupBy("LocationName").agg(F.sum("_n").cast("long").alias(count_name)))


def top_severe_locations(tables: dict[str, DataFrame], score: int | None = SEVERE,
                         k: int = 5) -> DataFrame:
    """The ``k`` locations with the most accidents of one score (any score when None)."""
    fact, locations, _, _, _ = _tables(tables)
    rows = fact if score is None else fact.where(F.col("SeverityScore") == F.lit(score))
    counts = _location_counts(rows, locations, "SevereAccidents")
    return counts.orderBy(F.desc("SevereAccidents"), F.asc("LocationName")).limit(k)


def accident_prone_locations(tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` locations with the most accidents of any severity."""
    fact, locations, _, _, _ = _tables(tables)
    counts = _location_counts(fact, locations, "Accidents")
    return counts.orderBy(F.desc("Accidents"), F.asc("LocationName")).limit(k)


def accidents_by_month_severity(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents per calendar month and severity score, years pooled."""
    fact, _, _, _, dates = _tables(tables)
    return (_with_dates(fact, dates, "Month")
            .groupBy("Month", "SeverityScore").agg(F.count(F.lit(1)).alias("AccidentCount"))
            .orderBy(F.asc_nulls_first("Month"), F.asc_nulls_first("SeverityScore")))


def monthly_accident_frequency(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents and mean severity in each calendar month of each year."""
    fact, _, _, _, dates = _tables(tables)
    return (_with_dates(fact, dates, "Year", "Month")
            .groupBy("Year", "Month")
            .agg(F.count(F.lit(1)).alias("AccidentCount"),
                 F.avg("SeverityScore").cast("double").alias("AvgSeverity"))
            .orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month")))


def accidents_by_visibility(tables: dict[str, DataFrame], visibility: str = "Rainy") -> DataFrame:
    """Accidents per vehicle type under one visibility."""
    fact, _, vehicles, conditions, _ = _tables(tables)
    per_pair = fact.groupBy("VehicleID", "RoadConditionID").agg(F.count(F.lit(1)).alias("_n"))
    seen = conditions.where(F.col("Visibility") == F.lit(visibility)).select("ConditionID")
    return (per_pair.join(seen, F.col("RoadConditionID") == F.col("ConditionID"))
            .groupBy("VehicleID").agg(F.sum("_n").alias("_n"))
            .join(vehicles, "VehicleID")
            .groupBy("VehicleType").agg(F.sum("_n").cast("long").alias("AccidentCount")))


def vehicles_by_location(tables: dict[str, DataFrame]) -> DataFrame:
    """Total vehicles involved per location, largest first, nulls last."""
    fact, locations, _, _, _ = _tables(tables)
    per_key = fact.groupBy("LocationID").agg(F.sum("VehiclesInvolved").alias("_v"))
    return (per_key.join(locations, "LocationID")
            .groupBy("LocationName").agg(F.sum("_v").cast("long").alias("TotalVehicles"))
            .orderBy(F.desc_nulls_last("TotalVehicles"), F.asc("LocationName")))


def _by_vehicle_score(fact: DataFrame) -> DataFrame:
    return fact.groupBy("VehicleID", "SeverityScore").agg(F.count(F.lit(1)).alias("_n"))


def vehicle_type_severity_mix(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents per vehicle type and severity score, all years."""
    fact, _, vehicles, _, _ = _tables(tables)
    return (_by_vehicle_score(fact).join(vehicles, "VehicleID")
            .groupBy("VehicleType", "SeverityScore")
            .agg(F.sum("_n").cast("long").alias("AccidentCount")))


def severity_by_vehicle_type(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents and mean severity per vehicle type."""
    fact, _, vehicles, _, _ = _tables(tables)
    return (_by_vehicle_score(fact).join(vehicles, "VehicleID")
            .groupBy("VehicleType")
            .agg(F.sum("_n").cast("long").alias("Accidents"),
                 (F.sum(F.col("_n") * F.col("SeverityScore")) / F.sum("_n")).cast("double")
                 .alias("AvgSeverity")))


def daily_accident_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents, severe accidents and vehicles involved on each calendar day with facts."""
    fact, _, _, _, dates = _tables(tables)
    return (_with_dates(fact, dates, "Date").groupBy("Date")
            .agg(F.count(F.lit(1)).alias("Accidents"),
                 F.count(F.when(F.col("SeverityScore") == SEVERE, 1)).alias("SevereAccidents"),
                 F.sum("VehiclesInvolved").cast("long").alias("TotalVehicles")))


def location_monthly_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents and severe accidents per location and calendar month.

    The fact is reduced to (location key, date key) counts before either
    dimension join, so the busiest location is pre-aggregated map-side.
    """
    fact, locations, _, _, dates = _tables(tables)
    per_key = (fact.groupBy("LocationID", "DateID")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.count(F.when(F.col("SeverityScore") == SEVERE, 1)).alias("_s")))
    return (_with_dates(per_key, dates, "Year", "Month")
            .groupBy("LocationID", "Year", "Month").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
            .join(locations, "LocationID")
            .groupBy("LocationName", "Year", "Month")
            .agg(F.sum("_n").cast("long").alias("Accidents"),
                 F.sum("_s").cast("long").alias("SevereAccidents")))


def accident_star_view(tables: dict[str, DataFrame]) -> DataFrame:
    """Each fact with the attributes of its four dimensions (left joins; repeated keys multiply).

    Spark broadcasts a dimension when its size in bytes allows; otherwise the
    join shuffles and adaptive execution splits the partitions of hot keys
    (the ring road's location, the 200 synthetic vehicle keys).
    """
    fact, locations, vehicles, conditions, dates = _tables(tables)
    return (fact
            .join(dates.select("DateID", "Date", "Year", "Month"), "DateID", "left")
            .join(locations, "LocationID", "left")
            .join(vehicles, "VehicleID", "left")
            .join(conditions, F.col("RoadConditionID") == F.col("ConditionID"), "left")
            .select("AccidentID", "Date", "Year", "Month", "LocationName", "VehicleType",
                    "Surface", "Visibility", "VehiclesInvolved", "SeverityScore"))


def approx_top_locations(tables: dict[str, DataFrame], k: int = 20) -> DataFrame:
    """The ``k`` locations with the most facts.

    The counts are exact: a grouped count pre-aggregates on the map side and
    ships one row per location, which is no more than a heavy-hitter sketch
    would, and exact counts meet any error bound.
    """
    fact, locations, _, _, _ = _tables(tables)
    counts = _location_counts(fact, locations, "Accidents")
    return (counts.orderBy(F.desc("Accidents"), F.asc("LocationName")).limit(k)
            .select("LocationName", F.col("Accidents").cast("double").alias("Accidents")))


def approx_distinct_locations_by_month(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct locations with facts in each month (HyperLogLog++)."""
    fact, _, _, _, dates = _tables(tables)
    return (_with_dates(fact, dates, "Year", "Month").groupBy("Year", "Month")
            .agg(F.approx_count_distinct("LocationID", rsd).cast("double").alias("Locations")))


QUANTILES = [0.5, 0.9, 0.99]


def approx_match_gap_quantiles(matched: DataFrame, error: float = 0.005) -> DataFrame:
    """Quantiles of the gap, in seconds, between accidents and their matched readings.

    Gaps are counted in buckets whose bounds grow by ``1 + 2 * error``, so each
    value lies within a share ``error`` of the exact quantile, and one row per
    bucket (a few thousand at most) is all that the last step ranks.
    """
    growth = math.log1p(2 * error)
    gap = F.col("GapMicros").cast("double")
    # bucket -1 holds the gaps of zero; a microsecond is the smallest other gap
    bucket = F.when(gap > 0, F.floor(F.log(gap) / growth)).otherwise(-1)
    counts = matched.where(F.col("Matched")).groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    running = counts.select("_b", F.sum("_n").over(Window.orderBy("_b")).alias("_upto"),
                            F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_all"))
    middle = F.when(F.col("_b") < 0, 0.0).otherwise(F.exp((F.col("_b") + 0.5) * growth) / 1e6)
    return (running.select("*", F.explode(F.array(*[F.lit(q) for q in QUANTILES])).alias("Quantile"))
            .where(F.col("_upto") >= F.col("Quantile") * F.col("_all"))
            .groupBy("Quantile").agg(F.min(middle).alias("GapSeconds")))


REPORTS = {
    "accidents_by_vehicle_type": accidents_by_vehicle_type,
    "avg_severity_by_surface": avg_severity_by_surface,
    "top_severe_locations": top_severe_locations,
    "accidents_by_month_severity": accidents_by_month_severity,
    "accidents_by_visibility": accidents_by_visibility,
    "vehicles_by_location": vehicles_by_location,
}


def location_severity_trend(tables: dict[str, DataFrame]) -> DataFrame:
    """Severe accidents per street and month beside the previous calendar month's, with the change.

    Built on :func:`location_monthly_counts`, so the window runs over one row
    per street and month present (bounded by the calendar, not the data); a
    range frame of exactly one month back gives the previous calendar month,
    zero when that month had no accidents there.
    """
    monthly = location_monthly_counts(tables).withColumn(
        "_m", F.col("Year").cast("long") * 12 + F.col("Month"))
    previous = Window.partitionBy("LocationName").orderBy("_m").rangeBetween(-1, -1)
    prior = F.coalesce(F.sum("SevereAccidents").over(previous), F.lit(0)).cast("long")
    return monthly.select("LocationName", "Year", "Month", "SevereAccidents",
                          prior.alias("PreviousSevere"),
                          (F.col("SevereAccidents") - prior).alias("Change"))
