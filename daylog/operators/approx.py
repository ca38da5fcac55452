"""Sketch-based and sampling reports.

Distinct counts use mergeable HLL sketches, quantiles Spark's
approximate-percentile digest, and frequent words an exact count with
map-side combining; samples are chosen by a hash of the note id, so they
repeat across runs and filter before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylog.functions.rules import METRIC_NAMES
from daylog.functions.text import normalize_text
from daylog.operators.daily import DAILY_CTES
from daylog.operators.extract import with_metrics
from daylog.sources.notes_log import merge_note_revisions

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of the quantile digest: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_daily_active_users(current_ids: DataFrame) -> DataFrame:
    """Per entry date, the estimated number of distinct people who logged."""
    return (
        current_ids.where(F.col("entry_date").isNotNull())
        .groupBy("entry_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("long").alias("active_users"))
    )


def approx_sleep_quantiles(features: DataFrame) -> DataFrame:
    """Per date: rows, and approximate median and 90th percentile of sleep."""
    q = F.percentile_approx("sleep_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        features.groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def note_tokens(current: DataFrame) -> DataFrame:
    """One row per word of each current note's clean text that has no digit."""
    clean = current.select(normalize_text("note", True).alias("clean"))
    return clean.select(F.explode(F.split("clean", " ")).alias("token")).where(
        (F.col("token") != "") & ~F.col("token").rlike("[0-9]")
    )


def approx_top_terms(current: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent digit-free words of the notes with their counts.

    Counts are exact (map-side combined per word); the top-k is taken per
    partition and merged, so no task ever holds more than k candidates
    besides its own partial counts.
    """
    counts = note_tokens(current).groupBy("token").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("token").asc()).limit(k)


def sample_predicate(note_id: str = "note_id", prefix: str = "00"):
    """True for notes whose MD5 of 'audit|<note_id>' starts with prefix."""
    return F.md5(F.concat(F.lit("audit|"), F.col(note_id).cast("string"))).startswith(prefix)


def sampled_note_audit(log_or_current: DataFrame, prefix: str = "00", from_log: bool = True) -> DataFrame:
    """A repeatable hash sample of current notes with their extracted metrics.

    The sample depends only on note_id, so it is applied to the log before
    revisions are folded: the fold and the extraction then touch only about
    1 in 16^len(prefix) notes.
    """
    src = log_or_current.where(sample_predicate("note_id", prefix))
    current = merge_note_revisions(src) if from_log else src
    return with_metrics(current, "note", keep=["note_id", "user_id", "source", "note"])


# Reference SQL (DuckDB, tables as views named after them) for tests.
SAMPLED_NOTE_AUDIT_SQL = f"""WITH {DAILY_CTES}
SELECT note_id, user_id, source, note, {", ".join(METRIC_NAMES)} FROM note_metrics
WHERE starts_with(md5('audit|' || note_id), '00')"""
