"""Builds small notes change logs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = (
    "note_id bigint, revision int, user_id bigint, entry_date date, note string, wellbeing double, "
    "mood string, source string, logged_at timestamp, received_at timestamp, is_deleted boolean"
)


def log_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; missing fields get defaults (note ids count up)."""
    out = []
    base = dt.datetime(2025, 1, 1, 8, 0, 0)
    for i, r in enumerate(rows):
        d = r.get("date")
        if isinstance(d, str):
            d = dt.date.fromisoformat(d)
        received = r.get("received_at", base + dt.timedelta(days=i))
        out.append(
            (
                r.get("note_id", 1000 + i),
                r.get("revision", 1),
                r.get("user_id", 1),
                d,
                r.get("note"),
                r.get("wellbeing"),
                r.get("mood"),
                r.get("source", "app"),
                r.get("logged_at", received),
                received,
                r.get("is_deleted", False),
            )
        )
    return spark.createDataFrame(out, LOG_SCHEMA)


def day(n: int, start: str = "2025-01-01") -> str:
    return (dt.date.fromisoformat(start) + dt.timedelta(days=n)).isoformat()


def save_table(df: DataFrame, folder: str, name: str) -> None:
    """A table as Spark writes it: a folder of several files."""
    df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
