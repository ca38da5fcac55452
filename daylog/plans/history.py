"""Daily features over the diary and the uploaded history together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylog.functions.rules import METRIC_NAMES
from daylog.operators.daily import (
    DEFAULT_CONFIG,
    SUM_METRICS,
    FeatureConfig,
    daily_rollup,
    features_from_daily,
    fill_daily_defaults,
)
from daylog.operators.extract import with_metrics
from daylog.sources.notes_log import latest_revisions
from daylog.sources.uploads import import_csv_uploads


def features_with_uploads(log: DataFrame, uploads: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily feature table over current notes and the accepted records of uploaded files.

    An uploaded record counts once for each person, day and text, and not at all where
    the person has a note with the same text on that day; so uploading a file again
    changes nothing. Notes always count, even if they repeat each other.

    Equal texts have equal metrics. Entries are therefore grouped by a hash of their
    text, and each group counts as often as it has notes, or once if it has none. That
    takes one aggregation and no join, and only numbers are shuffled.
    """
    text = F.xxhash64("note").alias("text")
    keyed = ["note_id", "revision", "is_deleted", "user_id", "entry_date"]
    extracted = with_metrics(log.select(*keyed, "note", text), keep=[*keyed, "text"])
    current = latest_revisions(extracted, [*keyed, "text", *METRIC_NAMES]).where(
        ~F.col("is_deleted") & F.col("entry_date").isNotNull()
    )
    records = with_metrics(import_csv_uploads(uploads).select("user_id", "entry_date", "note", text), keep=["user_id", "entry_date", "text"])

    columns = ["user_id", "entry_date", "text", *METRIC_NAMES]
    entries = current.select(*columns, F.lit(1).alias("notes")).union(records.select(*columns, F.lit(0)))
    texts = entries.groupBy("user_id", F.col("entry_date").alias("date"), "text").agg(
        *[F.max(m).alias(m) for m in METRIC_NAMES], F.greatest(F.sum("notes"), F.lit(1)).alias("times")
    )
    counted = texts.select("user_id", "date", *[(F.col(m) * F.col("times")).alias(m) if m in SUM_METRICS else m for m in METRIC_NAMES])
    return features_from_daily(fill_daily_defaults(daily_rollup(counted)), config)
