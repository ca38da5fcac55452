"""Importing CSV uploads as they arrive, each file exactly once.

The uploads table is read as a file stream; each micro-batch is parsed with
the batch import rules and written to folders named by the batch id with
overwrite, so a batch replayed after a restart rewrites the same folder
instead of appending twice. The stream checkpoint records which files were
consumed, so nothing is skipped or imported again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylog.plans.batches import write_batch
from daylog.plans.tables import table_stream
from daylog.sources.tables import spread_scan
from daylog.sources.uploads import IMPORT_COLUMNS, REJECT_COLUMNS, import_csv_uploads, upload_rejects


def uploads_stream(spark: SparkSession, uploads_dir: str, file_pattern: str = "uploads*.parquet", max_files=None):
    return table_stream(spark, uploads_dir, file_pattern, max_files)


def store_uploads(files: DataFrame, out_dir: str, batch: int) -> None:
    """Writes the records of uploaded files: accepted ones to one table, rejected files and records to another."""
    write_batch(import_csv_uploads(files), f"{out_dir}/accepted", batch)
    write_batch(upload_rejects(files), f"{out_dir}/rejected", batch)


def run_upload_import(
    spark: SparkSession, uploads_dir: str, out_dir: str, file_pattern: str = "uploads*.parquet", max_files=None
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = spread_scan(batch).persist()
        store_uploads(files, out_dir, batch_id)
        files.unpersist()

    query = (
        uploads_stream(spark, uploads_dir, file_pattern, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def imported_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/accepted").select(*IMPORT_COLUMNS)


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejected").select(*REJECT_COLUMNS)
