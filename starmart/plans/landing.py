"""Landing job: a folder of workbooks in, checked sheet tables and a manifest out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import audits, fact
from starmart.plans.refresh import RefreshOutput, warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.sources import workbooks


def land_workbooks(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """Land every workbook below ``folder`` as Parquet tables under ``out_dir``.

    Writes ``sheet_manifest`` (one row per sheet found), ``missing_columns``
    and ``missing_sheets``, and raises :class:`audits.MissingSheetsError`
    before any sheet table is written when a workbook lacks a required sheet.
    A folder without a workbook, and two workbooks of one file name (rows are
    known by file name and position), stop the load before anything is written.
    The workbooks are decoded once, into a staged wide table that gives the manifest and is then
    split into ``accidents``, ``vehicles`` and ``road_conditions``, each row
    carrying its file's landing time.  Returns the landed tables read back.
    """
    out = out_dir.rstrip("/")
    clashes = [f"{row.file_name}: {', '.join(row.paths)}"
               for row in workbooks.clashing_names(spark, folder).orderBy("file_name").limit(20).collect()]
    if clashes:
        raise FileExistsError("workbooks share a file name: " + "; ".join(clashes))
    manifest_path = f"{out}/sheet_manifest.parquet"
    staged = f"{out}/_staged/workbook_rows"
    workbooks.decode_workbooks(spark, folder).write.mode("overwrite").parquet(staged)
    decoded = spark.read.schema(workbooks.DECODED_SCHEMA).parquet(staged)
    workbooks.sheet_manifest(decoded).write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    if manifest.isEmpty():
        raise FileNotFoundError(f"no workbook below {folder}")
    audits.missing_columns(manifest).write.mode("overwrite").parquet(f"{out}/missing_columns")
    missing_path = f"{out}/missing_sheets"
    audits.missing_sheets(manifest).write.mode("overwrite").parquet(missing_path)
    audits.raise_if_missing(spark.read.parquet(missing_path), missing_path)
    landed_at = manifest.groupBy(F.col("file_name").alias("src_file")).agg(F.max("landed_at").alias("landed_at"))
    tables = {}
    for table, df in workbooks.split_sheets(workbooks.workbook_rows(decoded)).items():
        path = f"{out}/{table}.parquet"
        df.join(landed_at, "src_file", "left").write.mode("overwrite").parquet(path)
        tables[table] = spark.read.parquet(path)
    return tables


def refresh_from_workbooks(spark: SparkSession, folder: str, out_dir: str, warehouse: Warehouse,
                           policy: fact.KeyPolicy = fact.KeyPolicy()) -> RefreshOutput:
    """Build the warehouse straight from the workbooks below ``folder``, by way of the landed tables in ``out_dir``.

    Where the folder holds no workbook, or one lacks a required sheet, the load stops before the warehouse is
    touched. The row count of every table is read back and published as ``table_row_counts``.
    """
    built = warehouse_refresh(spark, land_workbooks(spark, folder, out_dir), warehouse, policy)
    counts = warehouse.replace("table_row_counts", built.row_counts)
    return RefreshOutput(warehouse.manifest(), built.tables | {"table_row_counts": counts}, counts)
