"""Loading the project's Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``. Readers return plain
DataFrames so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NOTES_LOG_COLUMNS = (
    "note_id",
    "revision",
    "user_id",
    "entry_date",
    "note",
    "wellbeing",
    "mood",
    "source",
    "logged_at",
    "received_at",
    "is_deleted",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_notes(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    """The notes change log, as delivered (duplicates and revisions included).

    ``spread=True`` is for jobs that run the text rules on the log rows
    before any shuffle (see :func:`spread_scan`).
    """
    log = read_table(spark, tables_dir, "notes")
    return spread_scan(log) if spread else log


def read_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def read_extra_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extra_terms")


def spread_scan(df: DataFrame) -> DataFrame:
    """Round-robin a freshly read table over the cluster's task slots when the
    files give fewer splits than that.

    Regex work on note text costs far more than moving a row, so a small
    table stored as a single row group is spread before it. Large tables
    arrive in many file splits and are returned unchanged, without a shuffle.
    Only call this on a plain scan: counting its splits plans no job.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def dealt_by(rows: DataFrame, key: str, n_rows: int, most: int = 250_000) -> DataFrame:
    """``n_rows`` rows dealt by ``key`` into parts of about ``most`` rows or fewer.

    Later steps that sort or group by the key use these parts, so the memory of
    a task does not grow with the table. A table that gives each task slot no
    more than one such part is returned unchanged.
    """
    parts = -(-n_rows // most)
    return rows.repartition(parts, key) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows
