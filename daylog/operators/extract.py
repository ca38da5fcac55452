"""Reading the eight daily metrics out of note text.

All extraction is built-in Spark expressions (``regexp_extract_all``,
``try_element_at``, ``aggregate``): no Python runs per row, and the cleaned
text is computed once per note and shared by every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylog.functions.rules import (
    BUILTIN_RULES,
    METRIC_NAMES,
    TERM_METRICS,
    ExtraTerm,
    RuleSet,
    cue_column,
    extend_rules,
    found_column,
    metric_column,
    metric_columns,
)
from daylog.functions.rules import cue_sql, metric_sql, metrics_sql
from daylog.functions.text import normalize_sql, normalize_text
from daylog.sources.notes_log import CURRENT_NOTES_CTE, latest_revisions


def normalize_notes(notes: DataFrame, keep_marks: bool = True) -> DataFrame:
    """(note_id, clean): each note's text as the extraction rules see it."""
    return notes.select("note_id", normalize_text("note", keep_marks).alias("clean"))


def with_metrics(
    df: DataFrame,
    text_col: str = "note",
    rules: RuleSet = BUILTIN_RULES,
    keep_marks: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """``keep`` columns of ``df`` plus the eight metrics read from ``text_col``.

    The clean text is materialized in its own projection so the ten rule
    regexes read it instead of re-cleaning the note.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != "__clean"]
    cleaned = df.select(*keep, normalize_text(text_col, keep_marks).alias("__clean"))
    return cleaned.select(*keep, *metric_columns(F.col("__clean"), rules))


def extract_metrics(
    current: DataFrame, rules: RuleSet = BUILTIN_RULES, keep_marks: bool = True
) -> DataFrame:
    """One row per current note: note_id, user_id, entry_date and 8 metrics.

    Without a match, summed metrics (coffee, alcohol) are 0, last-value
    metrics NULL and junk_food 0; NULL and empty notes included.
    """
    return with_metrics(current, "note", rules, keep_marks, keep=["note_id", "user_id", "entry_date"])


def extract_one(current: DataFrame, metric: str, keep_marks: bool = True) -> DataFrame:
    """(note_id, <metric>) for a single metric; only that metric's rules run."""
    if metric not in METRIC_NAMES:
        raise ValueError(f"unknown metric {metric!r}")
    cleaned = current.select("note_id", normalize_text("note", keep_marks).alias("__clean"))
    text = F.col("__clean")
    if metric == BUILTIN_RULES.junk.name:
        value = cue_column(text, BUILTIN_RULES.junk)
    else:
        value = metric_column(text, BUILTIN_RULES.metric(metric))
    return cleaned.select("note_id", value.alias(metric))


def current_note_metrics(
    log: DataFrame, rules: RuleSet = BUILTIN_RULES, keep_marks: bool = True
) -> DataFrame:
    """Per-note metrics of current notes, computed straight from the change log.

    Metrics are extracted from every log row *before* the revisions are
    folded, so the shuffle that picks each note's highest revision moves
    only ids and numbers, never the (possibly very long) note text. Returns
    note_id, user_id, entry_date, wellbeing, mood and the eight metrics for
    live (not deleted) notes, NULL dates included.
    """
    keyed = ["note_id", "revision", "is_deleted", "user_id", "entry_date", "wellbeing"]
    extracted = with_metrics(log, "note", rules, keep_marks, keep=keyed)
    latest = latest_revisions(extracted, keyed + list(METRIC_NAMES))
    return latest.where(~F.col("is_deleted")).select("note_id", "user_id", "entry_date", "wellbeing", *METRIC_NAMES)


def current_metric(log: DataFrame, metric: str) -> DataFrame:
    """(note_id, <metric>) of current notes; like :func:`current_note_metrics`,
    the text is read before the revisions are folded and never shuffled."""
    if metric not in METRIC_NAMES:
        raise ValueError(f"unknown metric {metric!r}")
    keyed = ["note_id", "revision", "is_deleted"]
    cleaned = log.select(*keyed, normalize_text("note", True).alias("__clean"))
    text = F.col("__clean")
    junk = metric == BUILTIN_RULES.junk.name
    value = cue_column(text, BUILTIN_RULES.junk) if junk else metric_column(text, BUILTIN_RULES.metric(metric))
    latest = latest_revisions(cleaned.select(*keyed, value.alias(metric)), [*keyed, metric])
    return latest.where(~F.col("is_deleted")).select("note_id", metric)


def load_extra_terms(extra_terms: DataFrame) -> list[ExtraTerm]:
    """Active extra terms (``retired_at`` NULL), ordered by term_id.

    The table is a small configuration that becomes regex alternatives.
    Repeated terms are removed before it is brought to the driver.
    """
    active = extra_terms.where(F.col("retired_at").isNull())
    distinct = active.groupBy("metric", "role", "term", "factor").agg(F.min("term_id").alias("term_id"))
    rows = distinct.orderBy("term_id").collect()
    out = []
    for r in rows:
        metric = (r["metric"] or "").strip().lower()
        if metric not in TERM_METRICS:
            continue
        out.append(ExtraTerm(metric, (r["role"] or "").strip().lower(), r["term"] or "", r["factor"]))
    return out


def rules_with_extra_terms(extra_terms: DataFrame, rules: RuleSet = BUILTIN_RULES) -> RuleSet:
    return extend_rules(rules, load_extra_terms(extra_terms))


def metric_found_columns(text_col: str = "__clean", rules: RuleSet = BUILTIN_RULES):
    """(metric name, boolean Column) pairs: does any pattern of it match."""
    text = F.col(text_col)
    out = [(m.name, found_column(text, m)) for m in rules.metrics]
    out.append((rules.junk.name, found_column(text, rules.junk)))
    return out



# Reference SQL (DuckDB, tables as views named after them) for tests. The
# rule regexes come from the same rule tables as the Spark expressions.
def note_metrics_cte(keep_marks: bool = True, name: str = "note_metrics") -> str:
    return f"""{name} AS (
  SELECT note_id, user_id, entry_date, wellbeing, mood, source, note,
  {metrics_sql("t")}
  FROM (SELECT *, {normalize_sql("note", keep_marks)} AS t FROM current_notes)
)"""


NOTE_METRICS_CTE = note_metrics_cte(True)

NORMALIZE_NOTES_SQL = f"""WITH {CURRENT_NOTES_CTE}
SELECT note_id, {normalize_sql("note", True)} AS clean FROM current_notes"""

EXTRACT_METRICS_SQL = f"""WITH {CURRENT_NOTES_CTE}, {NOTE_METRICS_CTE}
SELECT note_id, user_id, entry_date, {", ".join(METRIC_NAMES)} FROM note_metrics"""

EXTRACT_METRICS_AS_CODED_SQL = f"""WITH {CURRENT_NOTES_CTE}, {note_metrics_cte(False)}
SELECT note_id, user_id, entry_date, {", ".join(METRIC_NAMES)} FROM note_metrics"""


def _one_metric_sql(metric: str) -> str:
    if metric == BUILTIN_RULES.junk.name:
        expr = cue_sql("t", BUILTIN_RULES.junk)
    else:
        expr = metric_sql("t", BUILTIN_RULES.metric(metric))
    return f"""WITH {CURRENT_NOTES_CTE}
SELECT note_id, {expr} AS {metric}
FROM (SELECT note_id, {normalize_sql("note", True)} AS t FROM current_notes)"""


EXTRACT_SLEEP_HOURS_SQL = _one_metric_sql("sleep_hours")
EXTRACT_STEPS_SQL = _one_metric_sql("steps")
EXTRACT_EXERCISE_MIN_SQL = _one_metric_sql("exercise_min")
EXTRACT_COFFEE_CUPS_SQL = _one_metric_sql("coffee_cups")
EXTRACT_WATER_ML_SQL = _one_metric_sql("water_ml")
EXTRACT_SCREEN_TIME_MIN_SQL = _one_metric_sql("screen_time_min")
EXTRACT_ALCOHOL_UNITS_SQL = _one_metric_sql("alcohol_units")
EXTRACT_JUNK_FOOD_SQL = _one_metric_sql("junk_food")


# --- one function per metric ------------------------------------------------------


def extract_sleep_hours(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Hours slept: the last sleep duration in the note (NULL if none)."""
    return extract_one(current, "sleep_hours", keep_marks)


def extract_steps(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Steps: the last 3-6 digit count after a step keyword (NULL if none)."""
    return extract_one(current, "steps", keep_marks)


def extract_exercise_min(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Exercise minutes: the last duration mentioned, not the total."""
    return extract_one(current, "exercise_min", keep_marks)


def extract_coffee_cups(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Cups of coffee, summed over all mentions (0 if none)."""
    return extract_one(current, "coffee_cups", keep_marks)


def extract_water_ml(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Water in ml: a litre mention wins over any ml mention."""
    return extract_one(current, "water_ml", keep_marks)


def extract_screen_time_min(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Screen minutes: an hour mention wins over any minute mention."""
    return extract_one(current, "screen_time_min", keep_marks)


def extract_alcohol_units(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Alcoholic drinks, summed over all mentions (0 if none)."""
    return extract_one(current, "alcohol_units", keep_marks)


def extract_junk_food(current: DataFrame, keep_marks: bool = True) -> DataFrame:
    """1 when any junk-food cue word occurs, else 0."""
    return extract_one(current, "junk_food", keep_marks)
