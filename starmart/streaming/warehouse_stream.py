"""Keep the warehouse current while workbooks land, with Structured Streaming.

The landing folder receives Parquet files of workbook rows (all three sheets,
see :mod:`starmart.streaming.landing`).  A file stream reads them in arrival
order and ``foreachBatch`` folds each micro-batch into the warehouse: the first
batch builds it, later ones merge through
:func:`starmart.plans.incremental.apply_increment`, which revises re-sent
accidents and matches that a nearer reading changes.  Each batch publishes its
tables and the names of its files in one version.  Files already merged are
left out of later batches, so a batch replayed after a restart, or read again
by a stream with a new checkpoint, counts nothing twice and loses nothing.  The
merge is order-independent, so arrival order and batch sizes do not change the
final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.plans import fact, incremental
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.streaming.landing import LANDING_SCHEMA, split_landing


def _apply_batch(spark: SparkSession, warehouse: Warehouse, batch: DataFrame, policy: fact.KeyPolicy) -> None:
    current = warehouse.manifest()
    if incremental.FILE_STATE in current:
        batch = batch.join(warehouse.table(incremental.FILE_STATE, current), "file_path", "left_anti")
    # no table of the warehouse holds the free text of the notes, which is most of a batch
    staged = warehouse.begin().stage("landing_batch", batch.withColumn("Notes", F.lit(None).cast("string")))
    if staged.isEmpty():
        return
    sources, files = split_landing(staged), staged.select("file_path").distinct()
    if incremental.ACCIDENT_STATE in current:
        incremental.apply_increment(spark, warehouse, sources, policy, landed_files=files)
    elif all(warehouse.table(t, current).isEmpty() for t in schemas.WAREHOUSE_TABLES if t in current):
        warehouse_refresh(spark, sources, warehouse, policy, keep_state=True, landed_files=files)
    else:
        raise ValueError(f"{warehouse.root} was refreshed without keep_state=True, so nothing can be merged into it")


def start_warehouse_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           policy: fact.KeyPolicy = fact.KeyPolicy(),
                           available_now: bool = False) -> StreamingQuery:
    """Start the stream that folds landed workbooks into ``warehouse``.

    A batch takes every file that waits, or ``files_per_batch`` at most.  Each merge also rewrites stored
    accidents, so a stream that has fallen behind catches up with the least work in one batch.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir).select("*", "_metadata.file_path")
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: _apply_batch(spark, warehouse, df, policy))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_facts(warehouse: Warehouse) -> DataFrame:
    """The streamed fact with natural values in place of the location and date keys."""
    m = warehouse.manifest()
    return fact.named_facts({name: warehouse.table(name, m) for name in ("Fact_Accidents", "Dim_Date", "Dim_Location")})


def current_daily_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("daily_counts")
