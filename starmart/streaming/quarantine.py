"""Route failing accident rows to a quarantine as workbooks land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.timestamps import parse_timestamp
from starmart.plans.store import Warehouse
from starmart.streaming.landing import LANDING_SCHEMA, split_landing

REASONS = ["null AccidentID", "missing ReportedAt", "unparseable ReportedAt", "missing Location"]
POSITION = ["src_file", "src_row"]
ROWS, FILES = "quarantined_rows", "judged_files"
QUARANTINE_SCHEMA = "src_file string, src_row int, AccidentID bigint, Reasons array<string>"


def row_reasons(accidents: DataFrame) -> DataFrame:
    """``src_file, src_row, AccidentID, Reasons`` of rows failing at least one check, judged alone."""
    checks = [
        F.col("AccidentID").isNull(),
        F.col("ReportedAt").isNull(),
        F.col("ReportedAt").isNotNull() & parse_timestamp("ReportedAt").isNull(),
        F.col("Location").isNull(),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]))
    return (accidents.select("src_file", "src_row", "AccidentID", reasons.alias("Reasons"))
            .where(F.size("Reasons") > 0))


def _apply_batch(spark: SparkSession, store: Warehouse, batch: DataFrame) -> None:
    run = store.begin()
    accidents = split_landing(batch)["accidents"]
    if FILES in run.base:
        accidents = accidents.join(run.table(FILES), "src_file", "left_anti")
    fresh = run.stage("landed", accidents)
    if fresh.isEmpty():
        return
    run.append(ROWS, row_reasons(fresh).dropDuplicates(POSITION))
    run.append(FILES, fresh.select("src_file").distinct())
    run.commit(carry_over=True)


def start_quarantine_stream(spark: SparkSession, landing_dir: str, quarantine_dir: str,
                            checkpoint_dir: str, files_per_batch: int = 50,
                            available_now: bool = False) -> StreamingQuery:
    """Start the stream that appends failing accident rows, with every reason, to ``quarantine_dir``.

    Each batch publishes its rows together with the names of the workbooks it has judged, and
    leaves out workbooks judged before.  A replayed batch, or a stream with a new checkpoint that reads old files
    again, therefore repeats no row, and a batch costs as much as it holds, however
    large the quarantine is.  A workbook must land whole in one file.
    """
    store = Warehouse(spark, quarantine_dir)
    stream = (spark.readStream.schema(LANDING_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: _apply_batch(spark, store, df))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    store = Warehouse(spark, quarantine_dir)
    tables = store.manifest()
    return store.table(ROWS, tables) if ROWS in tables else spark.createDataFrame([], QUARANTINE_SCHEMA)
