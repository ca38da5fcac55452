"""Daily rollup and window features per person.

Plan shape for :func:`daily_features` (three exchanges, none carrying text):

1. extract metrics from every log row (narrow projection);
2. fold revisions per ``note_id`` (hash aggregate with map-side combine);
3. roll notes up per ``(user_id, date)`` (hash aggregate with map-side
   combine, so an account with hundreds of notes a day is reduced before the
   shuffle);
4. one Window node per ``user_id`` ordered by date for every rolling
   feature; a person has at most one row per calendar day, so window
   partitions stay small however skewed the notes are.

All windows count rows (logged days), not calendar days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylog.functions.rules import BUILTIN_RULES, METRIC_NAMES, RuleSet
from daylog.operators.extract import NOTE_METRICS_CTE, current_note_metrics
from daylog.sources.notes_log import CURRENT_NOTES_CTE

MAX_METRICS = ("sleep_hours", "steps", "water_ml", "screen_time_min", "junk_food")
SUM_METRICS = ("exercise_min", "coffee_cups", "alcohol_units")
ROLLED_METRICS = ("sleep_hours", "steps", "exercise_min", "coffee_cups", "water_ml", "screen_time_min")

DAILY_COLUMNS = ("user_id", "date") + METRIC_NAMES
FEATURE_COLUMNS = (
    DAILY_COLUMNS
    + tuple(x for m in ROLLED_METRICS for x in (f"{m}_roll7_mean", f"{m}_roll7_delta"))
    + ("exercise_flag", "streak_exercise", "sleep_deficit_7d", "is_weekend")
)
# The 24 model features: every feature column except the keys.
MODEL_FEATURES = FEATURE_COLUMNS[2:]


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters of the daily feature table."""

    window_rows: int = 7  # rolling window length, in logged days
    exercise_minutes: float = 20.0  # a day counts for the streak at this many minutes
    sleep_target_hours: float = 7.0  # per-night target of the sleep deficit


DEFAULT_CONFIG = FeatureConfig()


def user_window() -> Window:
    return Window.partitionBy("user_id").orderBy("date")


def trailing(n: int) -> Window:
    return user_window().rowsBetween(-(n - 1), Window.currentRow)


def daily_rollup(note_metrics: DataFrame) -> DataFrame:
    """One row per (user_id, date) with at least one note.

    Max over the day's notes for sleep, steps, water, screen time and junk
    food; sum for exercise, coffee and alcohol. NULLs are ignored; a max over
    only NULLs stays NULL and a sum over only NULLs is 0.
    """
    src = note_metrics
    if "date" not in src.columns:
        src = src.withColumnRenamed("entry_date", "date")
    src = src.where(F.col("date").isNotNull())
    aggs = []
    for m in METRIC_NAMES:
        if m in SUM_METRICS:
            aggs.append(F.coalesce(F.sum(m), F.lit(0.0)).alias(m))
        else:
            aggs.append(F.max(m).alias(m))
    return src.groupBy("user_id", "date").agg(*aggs).select(*DAILY_COLUMNS)


def fill_daily_defaults(daily: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Unreported daily metrics become their default (0 unless given)."""
    values = {m: 0 for m in METRIC_NAMES}
    values.update(defaults or {})
    cols = []
    for c in daily.columns:
        if c in values:
            cols.append(F.coalesce(F.col(c), F.lit(values[c]).cast(daily.schema[c].dataType)).alias(c))
        else:
            cols.append(F.col(c))
    return daily.select(*cols)


def rolling_mean_columns(n: int = 7) -> list[Column]:
    w = trailing(n)
    return [F.avg(m).over(w).alias(f"{m}_roll7_mean") for m in ROLLED_METRICS]


def rolling_means(daily: DataFrame, n: int = 7) -> DataFrame:
    """Mean of each of six metrics over the row and up to n-1 earlier rows."""
    return daily.select("user_id", "date", *rolling_mean_columns(n))


def rolling_deltas(daily: DataFrame, n: int = 7) -> DataFrame:
    """Each metric minus its own trailing mean (which includes the day)."""
    w = trailing(n)
    return daily.select(
        "user_id", "date", *[(F.col(m) - F.avg(m).over(w)).alias(f"{m}_roll7_delta") for m in ROLLED_METRICS]
    )


def exercise_flag_column(minutes: float = 20.0) -> Column:
    return (F.col("exercise_min") >= F.lit(minutes)).cast("int")


def exercise_flag(daily: DataFrame, minutes: float = 20.0) -> DataFrame:
    return daily.select("user_id", "date", "exercise_min", exercise_flag_column(minutes).alias("exercise_flag"))


def _with_streak(df: DataFrame, flag_col: str = "exercise_flag") -> DataFrame:
    """Adds streak_exercise: consecutive flagged rows ending here, 0 if unflagged.

    streak = row number minus the row number of the latest unflagged row so
    far; both windows share one partitioning and ordering, so no extra
    shuffle or sort is planned.
    """
    w = user_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_rn = df.withColumn("__rn", F.row_number().over(w))
    last_zero = F.max(F.when(F.col(flag_col) == 0, F.col("__rn"))).over(running)
    return with_rn.withColumn(
        "streak_exercise", (F.col("__rn") - F.coalesce(last_zero, F.lit(0))).cast("long")
    ).drop("__rn")


def exercise_streak(daily: DataFrame, minutes: float = 20.0) -> DataFrame:
    flagged = daily.select("user_id", "date", exercise_flag_column(minutes).alias("exercise_flag"))
    return _with_streak(flagged).select("user_id", "date", "streak_exercise")


def sleep_deficit_column(target: float = 7.0, n: int = 7) -> Column:
    return (F.lit(float(target * n)) - F.sum("sleep_hours").over(trailing(n))).alias("sleep_deficit_7d")


def sleep_deficit(daily: DataFrame, target: float = 7.0, n: int = 7) -> DataFrame:
    """target x n minus sleep over the row and up to n-1 earlier rows."""
    return daily.select("user_id", "date", sleep_deficit_column(target, n))


def is_weekend_column(date_col: str = "date") -> Column:
    # weekday(): Monday 0 ... Sunday 6.
    return (F.weekday(date_col) >= 5).alias("is_weekend")


def weekend_flag(daily: DataFrame) -> DataFrame:
    return daily.select("user_id", "date", is_weekend_column())


def features_from_daily(
    daily_filled: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, carry: list[str] | None = None
) -> DataFrame:
    """The 26-column feature table from filled daily values.

    Every rolling expression shares one window partitioning and ordering, so
    the plan has a single exchange on user_id and a single sort.
    """
    n = config.window_rows
    carry = list(carry or [])
    base = daily_filled.select(
        *DAILY_COLUMNS,
        *carry,
        *rolling_mean_columns(n),
        exercise_flag_column(config.exercise_minutes).alias("exercise_flag"),
        sleep_deficit_column(config.sleep_target_hours, n),
        is_weekend_column(),
    )
    # Deltas read the mean columns, so each window mean is computed once.
    deltas = [(F.col(m) - F.col(f"{m}_roll7_mean")).alias(f"{m}_roll7_delta") for m in ROLLED_METRICS]
    return _with_streak(base.select("*", *deltas)).select(*FEATURE_COLUMNS, *carry)


def daily_values(
    log: DataFrame, rules: RuleSet = BUILTIN_RULES, keep_marks: bool = True
) -> DataFrame:
    """Filled daily values (rollup of current notes, NULLs as 0) from the log."""
    return fill_daily_defaults(daily_rollup(current_note_metrics(log, rules, keep_marks)))


def daily_features(
    log: DataFrame,
    config: FeatureConfig = DEFAULT_CONFIG,
    rules: RuleSet = BUILTIN_RULES,
    keep_marks: bool = True,
) -> DataFrame:
    """Notes change log to one feature row per person and logged day.

    Current notes with a known day are rolled up per (user_id, date); days
    without notes are not created. Rolling means and deltas of six metrics,
    the exercise flag and streak, and the sleep deficit use the row and up to
    six earlier rows of the same person, regardless of calendar gaps. One
    person's rows never affect another's.
    """
    return features_from_daily(daily_values(log, rules, keep_marks), config)


def recent_days(features: DataFrame, n_days: int = 7) -> DataFrame:
    """Each person's latest n_days rows, with recency 1 for the latest.

    Columns keep their full-history values. Recency is counted on the
    ascending per-person ordering of the feature windows, so no second sort
    is planned.
    """
    position = F.row_number().over(user_window())
    recency = (F.count(F.lit(1)).over(Window.partitionBy("user_id")) - position + 1).cast("int")
    return features.withColumn("recency", recency).where(F.col("recency") <= n_days).select(*features.columns, "recency")


def calendar_window_features(daily_filled: DataFrame, days: int = 7, target: float = 7.0) -> DataFrame:
    """Rolling means and sleep deficit over the last ``days`` calendar days.

    The window holds the person's rows dated within [date - days + 1, date];
    unlogged days are absent, not zero.
    """
    w = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily_filled.select(
        "user_id",
        "date",
        *[F.avg(m).over(w).alias(f"{m}_cal7_mean") for m in ROLLED_METRICS],
        (F.lit(float(target * days)) - F.sum("sleep_hours").over(w)).alias("sleep_cal7_deficit"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_logged_7"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views named after them) for tests
# ---------------------------------------------------------------------------

_W = "PARTITION BY user_id ORDER BY date"
_W7 = f"({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"

DAILY_CTES = f"""{CURRENT_NOTES_CTE}, {NOTE_METRICS_CTE},
daily AS (
  SELECT user_id, entry_date AS date,
    max(sleep_hours) AS sleep_hours, max(steps) AS steps,
    coalesce(sum(exercise_min), 0.0) AS exercise_min, coalesce(sum(coffee_cups), 0.0) AS coffee_cups,
    max(water_ml) AS water_ml, max(screen_time_min) AS screen_time_min,
    coalesce(sum(alcohol_units), 0.0) AS alcohol_units, max(junk_food) AS junk_food
  FROM note_metrics WHERE entry_date IS NOT NULL GROUP BY user_id, entry_date
),
filled AS (
  SELECT user_id, date, coalesce(sleep_hours, 0.0) AS sleep_hours, coalesce(steps, 0.0) AS steps,
    exercise_min, coffee_cups, coalesce(water_ml, 0.0) AS water_ml,
    coalesce(screen_time_min, 0.0) AS screen_time_min, alcohol_units, coalesce(junk_food, 0) AS junk_food
  FROM daily
),
features_base AS (
  SELECT *,
    {", ".join(f"avg({m}) OVER {_W7} AS {m}_roll7_mean" for m in ROLLED_METRICS)},
    CAST(exercise_min >= 20 AS INTEGER) AS exercise_flag,
    49.0 - sum(sleep_hours) OVER {_W7} AS sleep_deficit_7d,
    isodow(date) >= 6 AS is_weekend,
    row_number() OVER ({_W}) AS rn
  FROM filled
),
features AS (
  SELECT {", ".join(DAILY_COLUMNS)},
    {", ".join(f"{m}_roll7_mean, {m} - {m}_roll7_mean AS {m}_roll7_delta" for m in ROLLED_METRICS)},
    exercise_flag,
    CAST(rn - coalesce(max(CASE WHEN exercise_flag = 0 THEN rn END)
      OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS streak_exercise,
    sleep_deficit_7d, is_weekend
  FROM features_base
)"""

DAILY_ROLLUP_SQL = f"WITH {DAILY_CTES}\nSELECT * FROM daily"
FILL_DAILY_DEFAULTS_SQL = f"WITH {DAILY_CTES}\nSELECT * FROM filled"
DAILY_FEATURES_SQL = f"WITH {DAILY_CTES}\nSELECT * FROM features"
ROLLING_MEANS_SQL = (
    f"WITH {DAILY_CTES}\nSELECT user_id, date, "
    + ", ".join(f"{m}_roll7_mean" for m in ROLLED_METRICS)
    + " FROM features"
)
ROLLING_DELTAS_SQL = (
    f"WITH {DAILY_CTES}\nSELECT user_id, date, "
    + ", ".join(f"{m}_roll7_delta" for m in ROLLED_METRICS)
    + " FROM features"
)
EXERCISE_FLAG_SQL = f"WITH {DAILY_CTES}\nSELECT user_id, date, exercise_min, exercise_flag FROM features"
EXERCISE_STREAK_SQL = f"WITH {DAILY_CTES}\nSELECT user_id, date, streak_exercise FROM features"
SLEEP_DEFICIT_SQL = f"WITH {DAILY_CTES}\nSELECT user_id, date, sleep_deficit_7d FROM features"
WEEKEND_FLAG_SQL = f"WITH {DAILY_CTES}\nSELECT user_id, date, is_weekend FROM features"
RECENT_DAYS_SQL = f"""WITH {DAILY_CTES}
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS INTEGER) AS recency
FROM features QUALIFY recency <= 7"""
CALENDAR_WINDOW_FEATURES_SQL = f"""WITH {DAILY_CTES}
SELECT user_id, date,
  {", ".join(f"avg({m}) OVER wc AS {m}_cal7_mean" for m in ROLLED_METRICS)},
  49.0 - sum(sleep_hours) OVER wc AS sleep_cal7_deficit,
  CAST(count(*) OVER wc AS INTEGER) AS days_logged_7
FROM filled
WINDOW wc AS (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
