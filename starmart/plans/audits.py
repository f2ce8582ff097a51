"""Data-quality audits, each a DataFrame that can be stored beside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import fold_name
from starmart.functions.timestamps import epoch_micros, parse_timestamp

MICROS_PER_DAY = 86_400_000_000


# -- source checks -----------------------------------------------------------
def missing_sheets(manifest: DataFrame, required: list[str] | None = None) -> DataFrame:
    """``(file_name, missing_sheet)`` for every required sheet a landed workbook lacks.

    Sheet names compare exactly.  Each file's sheet names are gathered into a
    set (a workbook holds a handful), so no file is paired with every sheet
    name by a join.
    """
    needed = F.array(*[F.lit(s) for s in (required or schemas.REQUIRED_SHEETS)])
    per_file = manifest.groupBy("file_name").agg(F.collect_set("sheet_name").alias("_found"))
    return (per_file
            .select("file_name", F.explode(F.filter(needed, lambda s: ~F.array_contains(
                F.col("_found"), s))).alias("missing_sheet")))


class MissingSheetsError(RuntimeError):
    """Raised when landed workbooks lack required sheets."""


def raise_if_missing(missing: DataFrame, where: str) -> None:
    """Stop the load with :class:`MissingSheetsError`, which names every missing sheet, when there is any.

    A workbook lacks three sheets at most, so the list is as short as that of the workbooks.
    """
    found = [f"{r.missing_sheet} in {r.file_name}" for r in missing.orderBy("file_name", "missing_sheet").toLocalIterator()]
    if found:
        raise MissingSheetsError(f"landed workbooks lack required sheets (see {where}): {', '.join(found)}")


def missing_columns(manifest: DataFrame, required: dict[str, list[str]] | None = None) -> DataFrame:
    """``(file_name, sheet_name, missing_column)`` for required columns absent from a sheet header."""
    table = required or schemas.REQUIRED_COLUMNS
    needed = None
    for sheet, cols in table.items():
        arr = F.array(*[F.lit(c) for c in cols])
        needed = (F.when(F.col("sheet_name") == sheet, arr) if needed is None
                  else needed.when(F.col("sheet_name") == sheet, arr))
    return (manifest.where(F.col("sheet_name").isin(list(table)))
            .select("file_name", "sheet_name",
                    F.explode(F.filter(needed, lambda c: ~F.array_contains(F.col("columns"), c)))
                    .alias("missing_column")))


def manifest_reconciliation(manifest: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Sheets whose claimed row count is null or differs from the rows that reached the table."""
    found = None
    for sheet, (name, _) in schemas.SHEETS.items():
        part = (tables[name].groupBy(F.col("src_file").alias("file_name"))
                .agg(F.count(F.lit(1)).alias("Found"))
                .withColumn("sheet_name", F.lit(sheet)))
        found = part if found is None else found.unionByName(part)
    claimed = (manifest.where(F.col("sheet_name").isin(list(schemas.SHEETS)))
               .select("file_name", "sheet_name", F.col("row_count").alias("Claimed")))
    joined = claimed.join(found, ["file_name", "sheet_name"], "full")
    return (joined.select("file_name", "sheet_name", "Claimed",
                          F.coalesce("Found", F.lit(0)).cast("long").alias("Found"))
            .where(F.col("Claimed").isNull() | (F.col("Claimed") != F.col("Found"))))


def duplicate_source_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Files whose rows landed more than once: more rows than distinct positions."""
    out = None
    for name in ("accidents", "vehicles", "road_conditions"):
        per_position = tables[name].groupBy("src_file", "src_row").agg(F.count(F.lit(1)).alias("_n"))
        part = (per_position.groupBy("src_file")
                .agg(F.sum("_n").alias("Rows"), F.count(F.lit(1)).alias("Positions"))
                .where(F.col("Rows") > F.col("Positions"))
                .select(F.lit(name).alias("TableName"), "src_file", "Rows", "Positions"))
        out = part if out is None else out.unionByName(part)
    return out


def dropped_source_rows(vehicles: DataFrame, road_conditions: DataFrame) -> DataFrame:
    """Vehicle and reading rows the dimension builds drop, with the null required columns."""
    def dropped(df: DataFrame, name: str, required: list[str]) -> DataFrame:
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
        return (df.select(F.lit(name).alias("TableName"), "src_file", "src_row", missing.alias("Missing"))
                .where(F.size("Missing") > 0)
                .dropDuplicates(["TableName", "src_file", "src_row"]))
    return (dropped(vehicles, "vehicles", ["VehicleID", "VehicleType"])
            .unionByName(dropped(road_conditions, "road_conditions",
                                 ["ConditionID", "Surface", "Visibility"])))


# -- value profiles -----------------------------------------------------------
def timestamp_parse_failures(accidents: DataFrame, road_conditions: DataFrame) -> DataFrame:
    """Non-null raw time strings that do not parse, with the number of rows holding each."""
    def failures(df: DataFrame, table: str, column: str) -> DataFrame:
        return (df.select(F.col(column).alias("Raw"))
                .where(F.col("Raw").isNotNull() & parse_timestamp("Raw").isNull())
                .groupBy("Raw").agg(F.count(F.lit(1)).alias("Rows"))
                .select(F.lit(table).alias("TableName"), F.lit(column).alias("ColumnName"), "Raw", "Rows"))
    return (failures(accidents, "accidents", "ReportedAt")
            .unionByName(failures(road_conditions, "road_conditions", "RecordedAt")))


def category_profile(accidents: DataFrame, road_conditions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every stored value of the label columns, null included, with its row count."""
    def profile(df: DataFrame, table: str, column: str) -> DataFrame:
        return (df.groupBy(F.col(column).alias("Value")).agg(F.count(F.lit(1)).alias("Rows"))
                .select(F.lit(table).alias("TableName"), F.lit(column).alias("ColumnName"), "Value", "Rows"))
    return (profile(accidents, "accidents", "Severity")
            .unionByName(profile(road_conditions, "road_conditions", "Surface"))
            .unionByName(profile(road_conditions, "road_conditions", "Visibility"))
            .unionByName(profile(vehicles, "vehicles", "VehicleType")))


def location_name_variants(accidents: DataFrame, road_conditions: DataFrame) -> DataFrame:
    """Stored street names that differ only in case, spacing or Unicode form from another.

    Rows are counted per stored value first, so the Python folding runs once
    per distinct name.
    """
    values = (accidents.select("Location").unionByName(road_conditions.select("Location"))
              .where(F.col("Location").isNotNull())
              .groupBy(F.col("Location").alias("Variant")).agg(F.count(F.lit(1)).alias("Rows")))
    folded = values.withColumn("Folded", fold_name("Variant"))
    same = Window.partitionBy("Folded")
    return (folded.withColumn("_variants", F.count(F.lit(1)).over(same))
            .where(F.col("_variants") >= 2)
            .select("Folded", "Variant", "Rows"))


def conflicting_duplicates(parsed_accidents: DataFrame) -> DataFrame:
    """Accidents whose repeated reports hold two or more distinct non-null values in a column.

    Two distinct non-null values exist exactly when ``min`` and ``max``
    differ, so this stays a single partial aggregation per id.
    """
    cols = ["ReportedAt", "Location", "Severity", "VehiclesInvolved"]
    aggs = [F.count(F.lit(1)).alias("Rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    grouped = parsed_accidents.where(F.col("AccidentID").isNotNull()).groupBy("AccidentID").agg(*aggs)
    conflicting = F.array_compact(F.array(*[F.when(F.col(f"_lo_{c}") != F.col(f"_hi_{c}"), F.lit(c))
                                            for c in cols]))
    return (grouped.select("AccidentID", "Rows", conflicting.alias("Columns"))
            .where(F.size("Columns") > 0))


def late_accident_reports(parsed_accidents: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Report rows that landed more than ``threshold_days`` after the accident happened."""
    delay = epoch_micros("landed_at") - epoch_micros("ReportedAt")
    return (parsed_accidents.where(F.col("ReportedAt").isNotNull())
            .withColumn("_delay", delay)
            .where(F.col("_delay") > F.lit(threshold_days * MICROS_PER_DAY))
            .select("src_file", "src_row", "AccidentID", "ReportedAt", "landed_at",
                    F.floor(F.col("_delay") / F.lit(MICROS_PER_DAY)).cast("long").alias("DelayDays"))
            .dropDuplicates(["src_file", "src_row"]))


# -- warehouse checks -----------------------------------------------------------
def unmatched_locations(accidents: DataFrame, road_conditions: DataFrame) -> DataFrame:
    """Accident locations, null included, that no road reading names (exact, null-safe)."""
    return accidents.select("Location").distinct().subtract(road_conditions.select("Location").distinct())


def unmatched_dates(merged: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Calendar dates of merged accidents with no key in ``dim_date``, null matching null."""
    dates = merged.select(F.to_date("ReportedAt").alias("Date")).distinct()
    keys = dim_date.select(F.col("Date").alias("_d")).distinct()
    return dates.join(keys, dates["Date"].eqNullSafe(keys["_d"]), "left_anti")


def stale_date_dimension(dim_date: DataFrame, dropped_year: int = 2024) -> DataFrame:
    """``dim_date`` without the members of one year; the null member stays."""
    return dim_date.where(F.col("Year").isNull() | (F.col("Year") != F.lit(dropped_year)))


def imputed_conditions(keyed: DataFrame) -> DataFrame:
    """Facts whose road-condition key is synthetic."""
    return (keyed.where(F.col("Imputed"))
            .select("AccidentID", "Date", "Location", "RoadConditionID"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(TableName, RowCount)`` of each warehouse table."""
    out = None
    for name in schemas.WAREHOUSE_TABLES:
        part = tables[name].agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias("TableName"), "RowCount")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values of a declared key held by two or more rows."""
    out = None
    for name, column in schemas.PRIMARY_KEYS:
        part = (tables[name].where(F.col(column).isNotNull())
                .groupBy(column).agg(F.count(F.lit(1)).alias("Rows"))
                .where(F.col("Rows") > 1)
                .select(F.lit(name).alias("TableName"), F.lit(column).alias("KeyColumn"),
                        F.col(column).cast("string").alias("KeyValue"), "Rows"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact keys that equal no row of the referenced dimension.

    The fact's distinct keys are compared with the dimension's, so the fact itself meets only the few orphans.
    """
    fact = tables["Fact_Accidents"]
    out = None
    for column, dim_name, dim_column in schemas.FOREIGN_KEYS:
        keys = tables[dim_name].select(F.col(dim_column).alias("KeyValue"))
        rows = fact.select("AccidentID", F.col(column).alias("KeyValue")).where(F.col("KeyValue").isNotNull())
        orphans = rows.select("KeyValue").distinct().join(keys, "KeyValue", "left_anti")
        part = rows.join(orphans, "KeyValue", "left_semi").select(
            "AccidentID", F.lit(column).alias("KeyColumn"), "KeyValue")
        out = part if out is None else out.unionByName(part)
    return out


GAP_BUCKETS = [("<=1h", 3600), ("<=1d", 86_400), ("<=7d", 7 * 86_400), ("<=30d", 30 * 86_400)]
OVER_LAST_BUCKET = ">30d"


def match_gap_profile(spark: SparkSession, matched: DataFrame) -> DataFrame:
    """Matched accidents counted by time gap to their reading, five fixed buckets, zeros kept."""
    bucket = None
    for label, seconds in GAP_BUCKETS:
        cond = F.col("GapMicros") <= F.lit(seconds * 1_000_000)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counts = (matched.where(F.col("Matched"))
              .groupBy(bucket.otherwise(F.lit(OVER_LAST_BUCKET)).alias("Bucket"))
              .agg(F.count(F.lit(1)).alias("_n")))
    labels = spark.createDataFrame([(b,) for b, _ in GAP_BUCKETS] + [(OVER_LAST_BUCKET,)], "Bucket string")
    return (labels.join(counts, "Bucket", "left")
            .select("Bucket", F.coalesce("_n", F.lit(0)).cast("long").alias("Accidents")))


def load_reconciliation(accidents: DataFrame, rejected: DataFrame, keyed: DataFrame) -> DataFrame:
    """How many rows and accidents pass each stage of the accident load."""
    source = accidents.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(F.col("AccidentID").isNull(), 1)).alias("null_id_rows"),
        F.countDistinct("AccidentID").alias("distinct_ids"))
    loaded = keyed.agg(F.count(F.lit(1)).alias("facts"),
                       F.count(F.when(F.col("Imputed"), 1)).alias("imputed"),
                       F.count(F.when(~F.col("Imputed"), 1)).alias("matched"))
    skipped = rejected.agg(F.count(F.lit(1)).alias("rejected"))

    def as_rows(wide: DataFrame, stages: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{s}', {s}" for s in stages)
        return wide.selectExpr(f"stack({len(stages)}, {pairs}) as (Stage, Rows)")

    return (as_rows(source, ["source_rows", "null_id_rows", "distinct_ids"])
            .unionByName(as_rows(skipped, ["rejected"]))
            .unionByName(as_rows(loaded, ["facts", "imputed", "matched"])))


def condition_match_coverage(matched: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Per street: loadable accidents, those matched to any reading, those matched within the window.

    ``Coverage`` is the share matched within ``within_seconds``; a low share
    means the street's road data is too sparse for the condition key to be
    trusted.  A grouped count, reduced map-side, so the busiest street is not
    one task.
    """
    close = F.col("GapMicros") <= F.lit(within_seconds * 1_000_000)
    return (matched.groupBy("Location")
            .agg(F.count(F.lit(1)).alias("Accidents"),
                 F.count(F.when(F.col("Matched"), 1)).alias("Matched"),
                 F.count(F.when(close, 1)).alias("WithinHour"))
            .withColumn("Coverage", (F.col("WithinHour") / F.col("Accidents")).cast("double")))
