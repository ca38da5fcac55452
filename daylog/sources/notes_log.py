"""Folding the notes change log into current notes.

The log holds every delivered row: first versions, later revisions, deleting
revisions and byte-for-byte redeliveries. The current state of a note is its
row with the highest revision; a note whose current row deletes it no longer
exists. Because "keep the highest revision" is commutative, associative and
idempotent, the fold ignores row order and replays, and the same merge
serves batch jobs, incremental refreshes and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURRENT_NOTE_COLUMNS = (
    "note_id",
    "user_id",
    "entry_date",
    "note",
    "wellbeing",
    "mood",
    "source",
    "logged_at",
    "received_at",
    "revision",
)


FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_revisions(log: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per note_id: the given columns of its highest revision.

    ``is_deleted`` is always carried. Rows sharing (note_id, revision) are
    identical, so ties cannot change the result. When every carried column
    is fixed-width, each is folded with ``max_by`` in a hash aggregation
    with map-side combining. Otherwise (text columns) the rows are shuffled
    by note_id once and the top revision is picked by a window, which sorts
    only after the shuffle.
    """
    carried = [c for c in columns if c not in ("note_id", "revision", "is_deleted")]
    if all(isinstance(log.schema[c].dataType, FIXED_WIDTH) for c in carried):
        aggs = [F.max("revision").alias("revision"), F.max_by("is_deleted", "revision").alias("is_deleted")]
        aggs += [F.max_by(c, "revision").alias(c) for c in carried]
        return log.groupBy("note_id").agg(*aggs)
    w = Window.partitionBy("note_id").orderBy(F.col("revision").desc())
    return (
        log.select("note_id", "revision", "is_deleted", *carried, F.row_number().over(w).alias("__rank"))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def merge_note_revisions(log: DataFrame) -> DataFrame:
    """Current live notes: one row per surviving note_id, values unchanged.

    Deleted notes are dropped; NULL dates and NULL or blank text stay. A note
    re-submitted under another note_id is a separate note.
    """
    latest = latest_revisions(log, CURRENT_NOTE_COLUMNS)
    return latest.where(~F.col("is_deleted")).select(*CURRENT_NOTE_COLUMNS)


def prepare_notes(current: DataFrame) -> DataFrame:
    """Note rows the daily jobs use: current notes with a known day.

    ``date`` is ``entry_date`` unchanged, even far outside the usual range.
    Text and labels are copied as they are; equal texts on one day both stay.
    """
    return current.where(F.col("entry_date").isNotNull()).select(
        "note_id",
        "user_id",
        F.col("entry_date").alias("date"),
        "note",
        "wellbeing",
        "mood",
    )


def fill_entry_dates(log: DataFrame, members: DataFrame) -> DataFrame:
    """(note_id, user_id, entry_date, is_inferred) of every current note; all have a date.

    A known date is kept as it is. A missing one becomes the day on which the note was
    written (``logged_at``) in its author's time zone, which is UTC where the author
    is unknown or gave no valid zone. Only notes without a date meet the members.
    """
    cols = ["note_id", "revision", "is_deleted", "user_id", "entry_date", "logged_at"]
    current = latest_revisions(log.select(*cols), cols).where(~F.col("is_deleted"))
    dated = current.where(F.col("entry_date").isNotNull()).select("note_id", "user_id", "entry_date", F.lit(False).alias("is_inferred"))
    # NULL instead of an error for a zone that does not exist.
    known = F.expr("try_make_timestamp(2000, 1, 1, 0, 0, 0, time_zone)").isNotNull()
    zones = members.select("user_id", F.when(known, F.col("time_zone")).alias("zone"))
    local = F.from_utc_timestamp("logged_at", F.coalesce("zone", F.lit("UTC")))
    day = F.date_from_unix_date(F.floor(F.unix_micros(local) / F.lit(86_400_000_000)).cast("int"))
    inferred = (
        current.where(F.col("entry_date").isNull())
        .join(zones, "user_id", "left")
        .select("note_id", "user_id", day.alias("entry_date"), F.lit(True).alias("is_inferred"))
    )
    return dated.union(inferred)


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """The log with byte-for-byte redeliveries counted once.

    Rows sharing (note_id, revision) are identical, so de-duplicating on that
    key equals a full-row distinct while shuffling only the key's hash.
    """
    return log.dropDuplicates(["note_id", "revision"])


# Reference SQL (DuckDB, tables as views named after them) for tests.
CURRENT_NOTES_CTE = """current_notes AS (
  SELECT note_id, user_id, entry_date, note, wellbeing, mood, source, logged_at, received_at, revision
  FROM (SELECT DISTINCT * FROM notes)
  QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY revision DESC) = 1 AND NOT is_deleted
)"""

MERGE_NOTE_REVISIONS_SQL = f"WITH {CURRENT_NOTES_CTE}\nSELECT * FROM current_notes"

PREPARE_NOTES_SQL = f"""WITH {CURRENT_NOTES_CTE}
SELECT note_id, user_id, entry_date AS date, note, wellbeing, mood
FROM current_notes WHERE entry_date IS NOT NULL"""


def log_from_table(
    table: DataFrame,
    date_col: str = "date",
    note_col: str = "note",
    user_col: str | None = None,
    label_col: str | None = None,
    id_col: str | None = None,
    default_user: int = 0,
) -> DataFrame:
    """Any table of dated notes as a notes log the pipeline accepts.

    Dates are cut to the day (timestamps) or parsed as ISO ``yyyy-MM-dd``
    text; with ANSI mode a malformed date raises, and a missing one becomes
    NULL (dropped by the daily jobs). Each row becomes revision 1 of its own
    note, numbered here unless ``id_col`` names its id; a table without a person column is one person (``default_user``).
    A numeric label fills ``wellbeing``, a text label ``mood``.
    """
    dtype = table.schema[date_col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        day = F.to_date(F.col(date_col))
    else:
        text = F.nullif(F.trim(F.col(date_col).cast("string")), F.lit(""))
        day = F.to_date(text, "yyyy-MM-dd")
    if label_col is None:
        wellbeing, mood = F.lit(None).cast("double"), F.lit(None).cast("string")
    elif isinstance(table.schema[label_col].dataType, T.NumericType):
        wellbeing, mood = F.col(label_col).cast("double"), F.lit(None).cast("string")
    else:
        wellbeing, mood = F.lit(None).cast("double"), F.col(label_col).cast("string")
    user = F.col(user_col).cast("long") if user_col else F.lit(default_user).cast("long")
    return table.select(
        (F.col(id_col).cast("long") if id_col else F.monotonically_increasing_id()).alias("note_id"),
        F.lit(1).alias("revision"),
        user.alias("user_id"),
        day.alias("entry_date"),
        F.col(note_col).cast("string").alias("note"),
        wellbeing.alias("wellbeing"),
        mood.alias("mood"),
        F.lit("import").alias("source"),
        F.current_timestamp().alias("logged_at"),
        F.current_timestamp().alias("received_at"),
        F.lit(False).alias("is_deleted"),
    )
