"""Tables kept current batch by batch, as plain Parquet.

A batch is a stream's micro-batch or one run of a refresh. It writes into a folder of
its own, ``<path>/batch=<n>``, and replaces just that folder when it runs again.
Readers pick what is current:

* of note rows, the highest revision of each note;
* of daily tables, each person's rows from the latest batch that changed them. Such a
  batch holds all days of the person, or one row without a date if none is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylog.functions.rules import METRIC_NAMES
from daylog.operators.daily import daily_rollup
from daylog.sources.notes_log import latest_revisions

NUMBERS = ["note_id", "revision", "is_deleted", "user_id", "entry_date", *METRIC_NAMES]


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def changed_people(notes: DataFrame, batch: int) -> DataFrame:
    """The people whose days a batch of note rows can change: all who ever wrote one of its notes."""
    changed = notes.where(F.col("batch") == batch).select("note_id").distinct()
    return notes.select("note_id", "user_id").join(changed, "note_id", "left_semi").select("user_id").distinct()


def rollup_of(notes: DataFrame, people: DataFrame) -> DataFrame:
    """The daily rollup of the given people from stored note rows.

    Revisions are folded first, since the latest one may have another author. Only ids
    and numbers are read and shuffled.
    """
    current = latest_revisions(notes.select(*NUMBERS), NUMBERS).where(~F.col("is_deleted"))
    return daily_rollup(current.join(people, "user_id", "left_semi"))


def write_people(people: DataFrame, days: DataFrame, path: str, batch: int) -> None:
    """Stores all days of the given people, as a batch of a daily table."""
    write_batch(people.join(days, "user_id", "left"), path, batch)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a daily table."""
    table = spark.read.parquet(path)
    latest = table.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return table.where(F.col("date").isNotNull()).join(latest, ["user_id", "batch"], "left_semi").drop("batch")
