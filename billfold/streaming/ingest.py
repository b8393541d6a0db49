"""Raw delivery lines loaded as they arrive: typed rows, quarantine and line status."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.sinks import fs
from billfold.sources import raw_lines as raw
from billfold.streaming.sources import delivery_stream, run_until_caught_up

LINES_SCHEMA = "extract string, src_file string, line_no int, line string"
#: What a run writes, by table name: rows made of a batch's prepared lines.
OUTPUTS = {
    "status": lambda prepared: raw.line_status(prepared).drop("line"),
    "stats": raw.loaded_stats,
    "usage": raw.loaded_usage,
    "nonusage": raw.loaded_nonusage,
    "quarantine": raw.quarantine,
}


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id=N``, replacing an earlier attempt of it."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_extract_ingest(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Route every line of newly delivered raw files to the typed tables or quarantine.

    Batches take whole delivery files, so a file's header travels with its
    data lines. A file already loaded by an earlier batch (delivered again) is
    skipped, by the list of loaded file names under ``out_root/files``; a
    replayed batch overwrites its own output. Each batch is parsed once.
    """
    lines = delivery_stream(spark, source, LINES_SCHEMA, files_per_trigger)
    files = f"{out_root}/files"

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if fs.exists(session, files):
            loaded = session.read.schema("src_file string, batch_id int").parquet(files)
            batch = batch.join(loaded.where(F.col("batch_id") < batch_id), "src_file", "left_anti")
        prepared = raw.prepare(batch.dropDuplicates(["src_file", "line_no"])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in OUTPUTS.items():
                _write_batch(rows(prepared), f"{out_root}/{name}", batch_id)
            # Last, so that a batch stopped half-way is loaded again.
            _write_batch(prepared.select("src_file").distinct(), files, batch_id)
        finally:
            prepared.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(load), checkpoint)


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One of the OUTPUTS of a run, also if it has received no rows."""
    schema = OUTPUTS[name](raw.prepare(spark.createDataFrame([], LINES_SCHEMA))).schema
    return spark.read.schema(schema).parquet(f"{out_root}/{name}").select(schema.names)
