"""Bringing a stored daily feature table up to date after new log rows.

Windows count logged days, so a new, edited or deleted note for an old day
changes that person's later rows too. A refresh therefore recomputes all days of
every affected person, and only theirs: the authors of the new rows and the
previous authors of the same notes.

Beside the features at ``<path>`` lie the ids and metrics of all note rows seen so
far (``<path>_notes``) and how far the log has been processed (``<path>_progress``).
So each text is read once, by the first refresh that sees it. A refresh that runs
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylog.operators.daily import DEFAULT_CONFIG, FEATURE_COLUMNS, FeatureConfig, features_from_daily, fill_daily_defaults
from daylog.operators.extract import with_metrics
from daylog.plans.batches import changed_people, read_people, rollup_of, write_batch, write_people


def write_features_table(
    spark: SparkSession, log: DataFrame, features_path: str, processed_until, config: FeatureConfig = DEFAULT_CONFIG
) -> None:
    """Builds the stored table from ``log``, which holds the rows received up to ``processed_until``."""
    _add_rows(spark, log, features_path, 0, config)
    _record_progress(spark, features_path, processed_until, 0)


def refresh_features(
    spark: SparkSession, log: DataFrame, features_path: str, since=None, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Updates the stored table for log rows received after ``since`` (by default the
    recorded progress) and returns the full updated table. Rows without an arrival time
    are taken every time."""
    done = spark.read.parquet(f"{features_path}_progress").first()
    since = since or done["processed_until"]
    latest = log.agg(F.max("received_at")).first()[0]
    fresh = log.where((F.col("received_at") > F.lit(since)) | F.col("received_at").isNull())
    _add_rows(spark, fresh, features_path, done["batch"] + 1, config)
    _record_progress(spark, features_path, max(filter(None, (latest, done["processed_until"]))), done["batch"] + 1)
    return read_features(spark, features_path)


def _add_rows(spark: SparkSession, rows: DataFrame, features_path: str, batch: int, config: FeatureConfig) -> None:
    keyed = ["note_id", "revision", "is_deleted", "user_id", "entry_date"]
    write_batch(with_metrics(rows, "note", keep=keyed), f"{features_path}_notes", batch)
    notes = spark.read.parquet(f"{features_path}_notes")
    people = changed_people(notes, batch)
    days = features_from_daily(fill_daily_defaults(rollup_of(notes, people)), config)
    write_people(people, days, features_path, batch)


def _record_progress(spark: SparkSession, features_path: str, processed_until, batch: int) -> None:
    row = spark.createDataFrame([(processed_until, batch)], "processed_until timestamp, batch int")
    row.write.mode("overwrite").parquet(f"{features_path}_progress")


def processed_until(spark: SparkSession, features_path: str):
    return spark.read.parquet(f"{features_path}_progress").first()["processed_until"]


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    return read_people(spark, features_path).select(*FEATURE_COLUMNS)
