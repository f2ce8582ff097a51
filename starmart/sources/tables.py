"""Read the landed sheet tables and the landing manifest with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas

LANDED = {
    "accidents": schemas.ACCIDENTS,
    "vehicles": schemas.VEHICLES,
    "road_conditions": schemas.ROAD_CONDITIONS,
    "sheet_manifest": schemas.SHEET_MANIFEST,
    "accident_vehicles": schemas.ACCIDENT_VEHICLES,
}


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, ``<folder>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three sheet tables of a landing folder, by table name."""
    return {name: read_landed(spark, folder, name)
            for name in ("accidents", "vehicles", "road_conditions")}
