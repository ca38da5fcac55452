"""Audits of the notes log and of the extraction rules.

These jobs measure the defects the pipeline has to absorb (redeliveries,
deletions, blank or misdated notes, late arrivals, near-duplicate
resubmissions, orphaned accounts) and how well the rules read the text.
Aggregations fold per note first and per source or person second, with
map-side combining throughout, so a very active account never lands in a
single task unaggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylog.functions.rules import BUILTIN_RULES, METRIC_NAMES, RuleSet, found_column, found_sql
from daylog.functions.text import blank_sql, is_blank, normalize_sql, normalize_text
from daylog.operators.daily import DAILY_CTES
from daylog.sources.notes_log import CURRENT_NOTES_CTE, latest_revisions

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Largest plausible value of each per-note metric; larger values are flagged.
PLAUSIBLE_LIMITS = {
    "sleep_hours": 24.0,
    "steps": 100000.0,
    "exercise_min": 600.0,
    "coffee_cups": 20.0,
    "water_ml": 10000.0,
    "screen_time_min": 1440.0,
    "alcohol_units": 30.0,
}


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Log rows delivered more than once, with their number of copies.

    Rows sharing (note_id, revision) are identical, so that pair is the key.
    """
    return (
        log.groupBy("note_id", "revision")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def text_key(note: Column | str) -> Column:
    """Cleaned text without surrounding spaces: equal for texts that differ
    only in case, white space or punctuation runs."""
    return F.trim(normalize_text(note, True))


def repeated_note_groups(log: DataFrame) -> DataFrame:
    """Groups of current notes by one person for one day whose text keys are equal.

    Only a 128-bit hash of each text is folded and grouped. ``sample`` names one
    note of the group, from which :func:`near_duplicate_notes` reads the text.
    """
    key = text_key("note")
    cols = ["note_id", "revision", "is_deleted", "user_id", "entry_date", "received_at"]
    hashed = log.select(
        *cols,
        F.when(~is_blank("note"), F.xxhash64(key)).alias("hash"),
        F.when(~is_blank("note"), F.xxhash64(F.lit(1), key)).alias("other_hash"),
    )
    current = latest_revisions(hashed, hashed.columns).where(
        ~F.col("is_deleted") & F.col("entry_date").isNotNull() & F.col("hash").isNotNull()
    )
    return (
        current.groupBy("user_id", "entry_date", "hash", "other_hash")
        .agg(
            F.count(F.lit(1)).alias("n_notes"),
            F.array_sort(F.collect_list("note_id")).alias("note_ids"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.min(F.struct("note_id", "revision")).alias("sample"),
        )
        .where(F.col("n_notes") >= 2)
    )


def near_duplicate_notes(groups: DataFrame, log: DataFrame) -> DataFrame:
    """Notes a person submitted more than once for one day with nearly the
    same text, under different note ids.

    ``groups`` are the log's :func:`repeated_note_groups`. Stored as a table first,
    their measured size lets the planner broadcast them, so no other text moves.
    """
    found = groups.join(
        log.select(F.struct("note_id", "revision").alias("sample"), "note"), "sample"
    ).dropDuplicates(["sample"])
    return found.select(
        "user_id", "entry_date", text_key("note").alias("text_key"), "n_notes", "note_ids", "first_received",
        "last_received",
    )


def lateness_hours(entry_date: str = "entry_date", received_at: str = "received_at") -> Column:
    """Hours from the start of the day after entry_date (00:00 UTC) to arrival."""
    day_after = (F.unix_date(entry_date).cast("long") + 1) * MICROS_PER_DAY
    return (F.unix_micros(received_at) - day_after) / F.lit(float(MICROS_PER_HOUR))


def late_notes(current_ids: DataFrame, hours: float = 48.0) -> DataFrame:
    """Current notes that arrived more than ``hours`` after their day ended."""
    return (
        current_ids.where(F.col("entry_date").isNotNull())
        .select("note_id", "user_id", "entry_date", "received_at", lateness_hours().alias("lateness_hours"))
        .where(F.col("lateness_hours") > F.lit(float(hours)))
    )


def future_date(entry_date: str = "entry_date", received_at: str = "received_at") -> Column:
    """entry_date later than the UTC date of arrival plus one day."""
    arrival_day = F.floor(F.unix_micros(received_at) / F.lit(MICROS_PER_DAY))
    return F.unix_date(entry_date) > arrival_day + 1


def notes_quality_report(log: DataFrame) -> DataFrame:
    """Per source: log rows, distinct rows, deleted notes and defects of the
    current notes (missing or blank text, missing or future dates)."""
    # Rows sharing (note_id, revision) are copies, so one aggregation per
    # (note_id, revision, source) yields both the row and the distinct counts.
    per_source_rows = (
        log.groupBy("note_id", "revision", "source")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("source")
        .agg(F.sum("copies").alias("log_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )
    flagged = log.select(
        "note_id",
        "revision",
        "is_deleted",
        "source",
        "entry_date",
        F.col("note").isNull().alias("null_note"),
        (F.col("note").isNotNull() & is_blank("note")).alias("blank_note"),
        F.col("entry_date").isNull().alias("null_entry_date"),
        F.coalesce(future_date(), F.lit(False)).alias("future_entry_date"),
    )
    latest = latest_revisions(
        flagged,
        ["note_id", "revision", "is_deleted", "source", "null_note", "blank_note", "null_entry_date",
         "future_entry_date"],
    )
    per_note = latest.groupBy("source").agg(
        F.count_if(F.col("is_deleted")).alias("deleted_notes"),
        F.count_if(~F.col("is_deleted")).alias("current_notes"),
        F.count_if(~F.col("is_deleted") & F.col("null_note")).alias("null_note"),
        F.count_if(~F.col("is_deleted") & F.col("blank_note")).alias("blank_note"),
        F.count_if(~F.col("is_deleted") & F.col("null_entry_date")).alias("null_entry_date"),
        F.count_if(~F.col("is_deleted") & F.col("future_entry_date")).alias("future_entry_date"),
    )
    out = per_source_rows.join(per_note, "source", "left")
    counts = ["deleted_notes", "current_notes", "null_note", "blank_note", "null_entry_date", "future_entry_date"]
    return out.select(
        "source",
        F.col("log_rows").cast("long").alias("log_rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
    )


def _found_flags(df: DataFrame, rules: RuleSet = BUILTIN_RULES) -> list[Column]:
    text = F.col("__clean")
    cols = [found_column(text, m).alias(f"found_{m.name}") for m in rules.metrics]
    cols.append(found_column(text, rules.junk).alias(f"found_{rules.junk.name}"))
    return cols


def extraction_coverage(log: DataFrame, rules: RuleSet = BUILTIN_RULES) -> DataFrame:
    """Per (metric, source): non-blank current notes, notes where a rule matched, share.

    The rules read every log row where it lies; only their flags are folded by note.
    """
    ids = ["note_id", "revision", "is_deleted", "source"]
    texts = log.select(
        *ids, F.coalesce(~is_blank("note"), F.lit(False)).alias("has_text"), normalize_text("note", True).alias("__clean")
    )
    found = texts.select(*ids, "has_text", *_found_flags(texts, rules))
    flags = latest_revisions(found, found.columns).where(~F.col("is_deleted") & F.col("has_text"))
    agg = flags.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_notes"),
        *[F.count_if(F.col(f"found_{m}")).alias(f"n_{m}") for m in METRIC_NAMES],
    )
    stack = ", ".join(f"'{m}', n_{m}" for m in METRIC_NAMES)
    long = agg.selectExpr("source", "n_notes", f"stack({len(METRIC_NAMES)}, {stack}) AS (metric, n_found)")
    return long.select(
        "metric",
        "source",
        F.col("n_notes").cast("long").alias("n_notes"),
        F.col("n_found").cast("long").alias("n_found"),
        (F.col("n_found") / F.col("n_notes")).alias("share"),
    )


def unparsed_notes(current: DataFrame, rules: RuleSet = BUILTIN_RULES) -> DataFrame:
    """Non-blank current notes from which no rule could read anything."""
    texts = current.where(~is_blank("note")).select(
        "note_id", "user_id", "entry_date", "note", normalize_text("note", True).alias("__clean")
    )
    any_found = None
    for c in _found_flags(texts, rules):
        any_found = c if any_found is None else (any_found | c)
    return texts.where(~any_found).select("note_id", "user_id", "entry_date", "note")


def orphan_notes(current_ids: DataFrame, members: DataFrame, authors: DataFrame | None = None) -> DataFrame:
    """Current notes whose account is missing from the member registry.

    The registry is compared with distinct accounts first (one row per
    account, however many notes it wrote), and only orphaned accounts are
    joined back to the notes. ``authors`` may be any superset of the
    accounts of the current notes, such as the user_ids of the whole log,
    which avoids folding the log a second time. The planner broadcasts a
    side only when its measured size allows, and splits skewed partitions
    otherwise.
    """
    source = authors if authors is not None else current_ids
    accounts = source.select("user_id").distinct()
    orphans = accounts.join(members.select("user_id"), "user_id", "left_anti")
    return current_ids.join(orphans, "user_id", "left_semi").select("note_id", "user_id", "entry_date", "received_at")


def revision_activity(log: DataFrame) -> DataFrame:
    """Per person: notes, notes edited after sending, notes deleted, and the
    highest revision. A note's rows are attributed to the account that
    wrote them; redelivered rows count once."""
    per_note = log.groupBy("user_id", "note_id").agg(
        F.max(F.when((F.col("revision") > 1) & ~F.col("is_deleted"), 1).otherwise(0)).alias("edited"),
        F.max_by("is_deleted", "revision").alias("deleted"),
        F.max("revision").alias("max_revision"),
    )
    return per_note.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.sum("edited").cast("long").alias("n_edited"),
        F.count_if(F.col("deleted")).alias("n_deleted"),
        F.max("max_revision").cast("int").alias("max_revision"),
    )


def implausible_values(note_metrics: DataFrame, limits: dict | None = None) -> DataFrame:
    """(note, metric) pairs whose extracted value exceeds its plausible limit."""
    lim = dict(PLAUSIBLE_LIMITS)
    lim.update(limits or {})
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE), CAST({float(v)} AS DOUBLE)" for m, v in lim.items())
    long = note_metrics.selectExpr(
        "note_id", "user_id", "entry_date", f"stack({len(lim)}, {stack}) AS (metric, value, limit_value)"
    )
    return long.where(F.col("value") > F.col("limit_value")).select(
        "note_id", "metric", "user_id", "entry_date", "value", "limit_value"
    )


def current_ids(log: DataFrame) -> DataFrame:
    """Current notes' ids, dates and arrival times, folded without the text."""
    cols = ["note_id", "revision", "is_deleted", "user_id", "entry_date", "received_at"]
    return latest_revisions(log.select(*cols), cols).where(~F.col("is_deleted")).drop("is_deleted")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views named after them) for tests
# ---------------------------------------------------------------------------

DUPLICATE_DELIVERIES_SQL = """SELECT note_id, revision, count(*) AS copies
FROM notes GROUP BY note_id, revision HAVING count(*) > 1"""

LATE_NOTES_SQL = f"""WITH {CURRENT_NOTES_CTE}
SELECT * FROM (
  SELECT note_id, user_id, entry_date, received_at,
    (epoch_us(received_at) - (date_diff('day', DATE '1970-01-01', entry_date) + 1) * {MICROS_PER_DAY})
      / {float(MICROS_PER_HOUR)} AS lateness_hours
  FROM current_notes WHERE entry_date IS NOT NULL
) WHERE lateness_hours > 48"""

ORPHAN_NOTES_SQL = f"""WITH {CURRENT_NOTES_CTE}
SELECT note_id, user_id, entry_date, received_at FROM current_notes
WHERE user_id NOT IN (SELECT user_id FROM members)"""

REVISION_ACTIVITY_SQL = """WITH per_note AS (
  SELECT user_id, note_id,
    max(CASE WHEN revision > 1 AND NOT is_deleted THEN 1 ELSE 0 END) AS edited,
    arg_max(is_deleted, revision) AS deleted, max(revision) AS max_revision
  FROM notes GROUP BY user_id, note_id
)
SELECT user_id, count(*) AS n_notes, CAST(sum(edited) AS BIGINT) AS n_edited,
  count(*) FILTER (WHERE deleted) AS n_deleted, CAST(max(max_revision) AS INTEGER) AS max_revision
FROM per_note GROUP BY user_id"""

NOTES_QUALITY_REPORT_SQL = f"""WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM notes)
  QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY revision DESC) = 1
),
log_stats AS (
  SELECT source, count(*) AS log_rows, count(DISTINCT (note_id, revision)) AS distinct_rows
  FROM notes GROUP BY source
),
note_stats AS (
  SELECT source,
    count(*) FILTER (WHERE is_deleted) AS deleted_notes,
    count(*) FILTER (WHERE NOT is_deleted) AS current_notes,
    count(*) FILTER (WHERE NOT is_deleted AND note IS NULL) AS null_note,
    count(*) FILTER (WHERE NOT is_deleted AND note IS NOT NULL AND {blank_sql("note")}) AS blank_note,
    count(*) FILTER (WHERE NOT is_deleted AND entry_date IS NULL) AS null_entry_date,
    count(*) FILTER (WHERE NOT is_deleted AND date_diff('day', DATE '1970-01-01', entry_date)
      > floor(epoch_us(received_at) / {MICROS_PER_DAY}) + 1) AS future_entry_date
  FROM latest GROUP BY source
)
SELECT l.source, l.log_rows, l.distinct_rows,
  coalesce(deleted_notes, 0) AS deleted_notes, coalesce(current_notes, 0) AS current_notes,
  coalesce(null_note, 0) AS null_note, coalesce(blank_note, 0) AS blank_note,
  coalesce(null_entry_date, 0) AS null_entry_date, coalesce(future_entry_date, 0) AS future_entry_date
FROM log_stats l LEFT JOIN note_stats n ON l.source IS NOT DISTINCT FROM n.source"""


def _found_items(text: str) -> str:
    items = [f"{found_sql(text, m)} AS found_{m.name}" for m in BUILTIN_RULES.metrics]
    items.append(f"{found_sql(text, BUILTIN_RULES.junk)} AS found_{BUILTIN_RULES.junk.name}")
    return ", ".join(items)


_FOUND_CTE = f"""found AS (
  SELECT note_id, user_id, entry_date, note, source, {_found_items("t")}
  FROM (SELECT *, {normalize_sql("note", True)} AS t FROM current_notes WHERE NOT {blank_sql("note")})
)"""

EXTRACTION_COVERAGE_SQL = f"""WITH {CURRENT_NOTES_CTE}, {_FOUND_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, source, count(*) AS n_notes, count(*) FILTER (WHERE found_{m}) AS n_found, "
    f"count(*) FILTER (WHERE found_{m}) / count(*) AS share FROM found GROUP BY source"
    for m in METRIC_NAMES
)

UNPARSED_NOTES_SQL = f"""WITH {CURRENT_NOTES_CTE}, {_FOUND_CTE}
SELECT note_id, user_id, entry_date, note FROM found
WHERE NOT ({" OR ".join(f"found_{m}" for m in METRIC_NAMES)})"""

IMPLAUSIBLE_VALUES_SQL = f"""WITH {DAILY_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT note_id, '{m}' AS metric, user_id, entry_date, {m} AS value, {float(v)} AS limit_value "
    f"FROM note_metrics WHERE {m} > {float(v)}"
    for m, v in PLAUSIBLE_LIMITS.items()
)

NEAR_DUPLICATE_NOTES_SQL = f"""WITH {CURRENT_NOTES_CTE}
SELECT user_id, entry_date, text_key, count(*) AS n_notes, list(note_id ORDER BY note_id) AS note_ids,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM (
  SELECT note_id, user_id, entry_date, received_at, trim({normalize_sql("note", True)}, ' ') AS text_key
  FROM current_notes WHERE entry_date IS NOT NULL AND NOT {blank_sql("note")}
) GROUP BY user_id, entry_date, text_key HAVING count(*) >= 2"""

LOGGING_GAPS_SQL = f"""WITH {DAILY_CTES}
SELECT user_id, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) - 1 AS INTEGER) AS missing_days
FROM (SELECT user_id, date AS gap_start, lead(date) OVER (PARTITION BY user_id ORDER BY date) AS gap_end FROM daily)
WHERE gap_end IS NOT NULL AND date_diff('day', gap_start, gap_end) - 1 >= 1"""
