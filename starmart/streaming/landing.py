"""Schema of the landing stream: rows of all three sheets in one wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from starmart import schemas
from starmart.sources.workbooks import WIDE_SCHEMA

LANDING_SCHEMA = StructType(list(WIDE_SCHEMA.fields) + [StructField("landed_at", TimestampNTZType())])


def split_landing(batch: DataFrame) -> dict[str, DataFrame]:
    """The accidents, vehicles and road_conditions rows of a landing batch, with ``landed_at``."""
    out = {}
    for sheet, (table, schema) in schemas.SHEETS.items():
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        out[table] = (batch.where(F.col("sheet") == sheet)
                      .select("src_file", "src_row", *cols, "landed_at"))
    return out
