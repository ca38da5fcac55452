"""Streams over the notes log.

Every job reads the log with a file stream source and handles each
micro-batch in ``foreachBatch``. Progress lives in the query's checkpoint,
and every table update is idempotent, so a batch that is replayed after a
stop or a lost executor changes nothing the second time:

* the note state holds the rows of every micro-batch with their metrics; reading
  folds it with "highest revision wins", which is commutative, associative and
  idempotent, so deleting revisions keep a note deleted when an older revision
  arrives later;
* derived tables (daily rollup, features, alerts) store, per micro-batch, the
  complete recomputed rows of the people whose notes changed, so they always
  equal a full rebuild. Each batch reads the ids and numbers of all stored notes
  for that, so let a batch take many files (`max_files`) when the log is large.

The tables are described in :mod:`daylog.plans.batches`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from daylog.functions.rules import BUILTIN_RULES, RuleSet
from daylog.operators.daily import daily_rollup, features_from_daily, fill_daily_defaults
from daylog.operators.extract import with_metrics
from daylog.plans.batches import changed_people, read_people, rollup_of, write_batch, write_people
from daylog.plans.tables import table_stream
from daylog.sources.notes_log import CURRENT_NOTE_COLUMNS, merge_note_revisions
from daylog.sources.tables import NOTES_LOG_COLUMNS, dealt_by, spread_scan

# A micro-batch takes at most this many files, so a long backlog is worked off in steps.
MAX_FILES = 1000


@dataclass(frozen=True)
class StreamPaths:
    """Where one stream keeps its progress and its tables."""

    root: str
    checkpoint_dir: str | None = None

    @property
    def checkpoint(self) -> str:
        return self.checkpoint_dir or f"{self.root}/_checkpoint"

    @property
    def note_state(self) -> str:
        return f"{self.root}/note_state"

    @property
    def rollup(self) -> str:
        return f"{self.root}/daily_rollup"

    @property
    def features(self) -> str:
        return f"{self.root}/daily_features"

    @property
    def alerts(self) -> str:
        return f"{self.root}/short_sleep_alerts"


def notes_stream(spark: SparkSession, log_dir: str, file_pattern: str = "notes*.parquet", max_files: int = MAX_FILES):
    """The notes log as a stream: the files in ``log_dir`` matching the pattern, or one table there."""
    return table_stream(spark, log_dir, file_pattern, max_files)


def current_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current live notes held by the note state."""
    return merge_note_revisions(spark.read.parquet(state_path))


def short_sleep_alerts(features: DataFrame, hours: float = 6.0) -> DataFrame:
    """Rows whose sleep and the previous logged day's sleep are both short."""
    w = Window.partitionBy("user_id").orderBy("date")
    prev = features.select(
        "user_id",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        "sleep_hours",
        F.lag("sleep_hours").over(w).alias("prev_sleep_hours"),
    )
    return prev.where(
        (F.col("sleep_hours") < F.lit(hours)) & F.col("prev_sleep_hours").isNotNull()
        & (F.col("prev_sleep_hours") < F.lit(hours))
    )


def run_notes_stream(
    spark: SparkSession,
    log_dir: str,
    paths: StreamPaths,
    outputs: tuple[str, ...] = (),
    file_pattern: str = "notes*.parquet",
    max_files: int = MAX_FILES,
    available_now: bool = True,
):
    """Start (or resume from ``paths.checkpoint``) the notes stream.

    ``outputs`` chooses the derived tables kept current besides the note
    state: any of 'rollup', 'features', 'alerts'. With ``available_now`` the
    query processes what is there and stops; the call waits for it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_metrics(spread_scan(batch), keep=list(NOTES_LOG_COLUMNS)), paths.note_state, batch_id)
        if not outputs:
            return
        notes = spark.read.parquet(paths.note_state)
        people = changed_people(notes, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        rollup = rollup_of(notes, people).persist(StorageLevel.MEMORY_AND_DISK)
        features = features_from_daily(fill_daily_defaults(rollup))
        if "rollup" in outputs:
            write_people(people, rollup, paths.rollup, batch_id)
        if "features" in outputs:
            write_people(people, features, paths.features, batch_id)
        if "alerts" in outputs:
            write_people(people, short_sleep_alerts(features), paths.alerts, batch_id)
        rollup.unpersist()
        people.unpersist()

    writer = notes_stream(spark, log_dir, file_pattern, max_files).writeStream.foreachBatch(handle).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    return read_people(spark, path).select(*columns)


CLOSING_COLUMNS = ["note_id", "revision", "is_deleted", "user_id", "entry_date", "received_at"]
DAY_MICROS = 86_400_000_000


def closing_micros(day: str, delay_days: int) -> Column:
    """When a day closes: its end in UTC plus the delay, in microseconds."""
    return (F.unix_date(day).cast("long") + F.lit(1 + delay_days)) * F.lit(DAY_MICROS)


def rollup_at_closing(rows: DataFrame, delay_days: int) -> DataFrame:
    """The daily rollup of each person and day as it stood when the day closed.

    ``rows`` are log rows with metrics. A row counts for its day if it arrived
    by the day's closing time and no higher revision of its note had arrived by
    then. Rows without an arrival time count as in time.
    """
    higher = Window.partitionBy("note_id").orderBy(F.col("revision").desc()).rangeBetween(Window.unboundedPreceding, -1)
    arrived = F.coalesce(F.unix_micros("received_at"), F.lit(0))
    timed = rows.withColumn("arrived", arrived).withColumn("replaced", F.min("arrived").over(higher))
    closing = closing_micros("entry_date", delay_days)
    standing = (F.col("arrived") <= closing) & (F.col("replaced").isNull() | (F.col("replaced") > closing))
    return daily_rollup(timed.where(standing & ~F.col("is_deleted")).dropDuplicates(["note_id", "revision"]))


def rows_of_days(stored: DataFrame, days: Column) -> DataFrame:
    """All stored rows of the notes with a row that meets ``days``, the rows of a note together."""
    notes = stored.where(days).select("note_id").distinct()
    return dealt_by(stored.join(notes, "note_id", "left_semi"), "note_id", stored.count())


def run_watermarked_rollup(
    spark: SparkSession,
    log_dir: str,
    out_dir: str,
    delay_days: int = 7,
    file_pattern: str = "notes*.parquet",
    max_files: int = MAX_FILES,
    rules: RuleSet = BUILTIN_RULES,
) -> DataFrame:
    """Per-day rollup of a stream of notes that finalizes each person's day once.

    The watermark is the latest arrival time seen, never an entry date, so a
    mistyped date years ahead closes no other day. A day closes when the
    watermark passes its end plus ``delay_days``; later rows do not change it.
    Every micro-batch stores its rows' ids and numbers and writes the days that
    close with it, each in a folder of its own, so a replayed batch changes
    nothing. The result also holds the days still open at the end of the input.
    The log must arrive in the order of ``received_at``.
    """
    rows_path, closed_path = f"{out_dir}/rows", f"{out_dir}/closed"

    def watermark(before: int) -> int:
        """The latest arrival in the batches before the given one, in microseconds."""
        seen = stored_rows(before).agg(F.max(F.unix_micros("received_at"))).first()[0]
        return -1 if seen is None else seen

    def stored_rows(before: int) -> DataFrame:
        return spark.read.parquet(rows_path).where(F.col("batch") < before)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_metrics(spread_scan(batch), "note", rules, True, keep=CLOSING_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        last, now = watermark(batch_id), watermark(batch_id + 1)
        closing = closing_micros("entry_date", delay_days)
        stored = stored_rows(batch_id + 1)
        days = rollup_at_closing(rows_of_days(stored, (closing >= last) & (closing < now)), delay_days)
        closes = closing_micros("date", delay_days)
        days.where((closes >= last) & (closes < now)).write.mode("overwrite").parquet(f"{closed_path}/batch={batch_id}")

    query = (
        notes_stream(spark, log_dir, file_pattern, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = spark.read.parquet(rows_path).drop("batch")
    end = stored.agg(F.max(F.unix_micros("received_at"))).first()[0]
    days = rollup_at_closing(rows_of_days(stored, closing_micros("entry_date", delay_days) >= F.lit(end or 0)), delay_days)
    still_open = days.where(closing_micros("date", delay_days) >= F.lit(end or 0))
    return spark.read.parquet(closed_path).select(*still_open.columns).unionByName(still_open)
