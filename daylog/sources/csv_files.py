"""CSV files: reading note logs and exporting the daily feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylog.operators.daily import FEATURE_COLUMNS
from daylog.sources.notes_log import log_from_table
from daylog.sources.uploads import number_in

FEATURES_DDL = (
    "user_id bigint, date date, sleep_hours double, steps double, exercise_min double, coffee_cups double, "
    "water_ml double, screen_time_min double, alcohol_units double, junk_food int, "
    "sleep_hours_roll7_mean double, sleep_hours_roll7_delta double, steps_roll7_mean double, "
    "steps_roll7_delta double, exercise_min_roll7_mean double, exercise_min_roll7_delta double, "
    "coffee_cups_roll7_mean double, coffee_cups_roll7_delta double, water_ml_roll7_mean double, "
    "water_ml_roll7_delta double, screen_time_min_roll7_mean double, screen_time_min_roll7_delta double, "
    "exercise_flag int, streak_exercise bigint, sleep_deficit_7d double, is_weekend boolean"
)


def read_notes_csv(spark: SparkSession, path: str, user_id: int | None = None) -> DataFrame:
    """Diaries kept as CSV (``date,note[,wellbeing]``, optionally ``user_id`` and ``note_id``) as log rows.

    Fields may be quoted and hold commas, doubled quotes and line breaks; the note's
    text stays exactly as it is, and an empty one becomes NULL. Dates must be ISO. A
    wellbeing field that is a number fills ``wellbeing``; any other text, such as
    "good", goes to ``mood`` unchanged. A file without a person column is one person
    (``user_id``, default 0).
    """
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', encoding="UTF-8", enforceSchema=False)
    cols = {c.strip("\ufeff \t").lower(): c for c in raw.columns}
    table = raw.select(*[F.col(f"`{cols[c]}`").alias(c) for c in ("note_id", "user_id", "date", "note", "wellbeing") if c in cols])
    log = log_from_table(
        table.withColumn("note", F.nullif("note", F.lit(""))),
        user_col="user_id" if "user_id" in cols else None,
        label_col="wellbeing" if "wellbeing" in cols else None,
        id_col="note_id" if "note_id" in cols else None,
        default_user=user_id or 0,
    )
    number = number_in(F.col("mood"))
    return log.withColumn("wellbeing", number).withColumn("mood", F.when(number.isNull(), F.nullif("mood", F.lit(""))))


def write_notes_csv(notes: DataFrame, path: str) -> None:
    """Dated notes as UTF-8 CSV files with a header; :func:`read_notes_csv` reads the same texts back.

    The wellbeing field holds the score, or the mood where there is no score.
    """
    notes.select(
        "note_id",
        "user_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "note",
        F.coalesce(F.col("wellbeing").cast("string"), "mood").alias("wellbeing"),
    ).write.csv(
        path,
        header=True,
        quoteAll=True,
        escape='"',
        encoding="UTF-8",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def export_features_csv(features: DataFrame, path: str) -> None:
    """Write the feature table as UTF-8 CSV files with one header line each,
    dates as YYYY-MM-DD and booleans as true/false; replaces an earlier
    export at the same path."""
    (
        features.select(*FEATURE_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURES_DDL).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
