"""Builders of small landed tables for tests."""

from __future__ import annotations

import datetime as dt

from starmart import schemas

LANDED_AT = dt.datetime(2025, 6, 1, 12, 0, 0)


def landed_rows(spark, schema, rows, file_name="export_a.xlsx", landed_at=LANDED_AT):
    """Rows given as sheet-column tuples in source order; positions 1.. in one file."""
    data = [(file_name, i + 1, *r, landed_at) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def accidents(spark, rows, **kw):
    """rows: (AccidentID, ReportedAt, Location, Severity, VehiclesInvolved[, Notes])."""
    rows = [tuple(r) + (None,) * (6 - len(r)) for r in rows]
    return landed_rows(spark, schemas.ACCIDENTS, rows, **kw)


def readings(spark, rows, **kw):
    """rows: (ConditionID, Location, RecordedAt, Surface, Visibility)."""
    return landed_rows(spark, schemas.ROAD_CONDITIONS, rows, **kw)


def vehicles(spark, rows, **kw):
    """rows: (VehicleID, VehicleType)."""
    return landed_rows(spark, schemas.VEHICLES, rows, **kw)


def rows_of(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
