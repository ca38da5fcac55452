"""Per-person and per-day summaries of the daily feature table.

All of them group by person (or by day and language) over daily rows,
which hold at most one row per person and calendar day, so no group can
grow with the number of notes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylog.operators.daily import DAILY_CTES, ROLLED_METRICS
from daylog.operators.model import DAILY_LABELS_CTE
from daylog.sources.notes_log import CURRENT_NOTES_CTE


def weekly_rollup(daily_filled: DataFrame) -> DataFrame:
    """Per person and Monday-to-Sunday week: days logged, daily means, totals."""
    week_start = F.date_sub(F.col("date"), F.weekday("date")).alias("week_start")
    return (
        daily_filled.select("*", week_start)
        .groupBy("user_id", "week_start")
        .agg(
            F.count(F.lit(1)).cast("int").alias("days_logged"),
            F.avg("sleep_hours").alias("avg_sleep_hours"),
            F.avg("steps").alias("avg_steps"),
            F.avg("coffee_cups").alias("avg_coffee_cups"),
            F.avg("water_ml").alias("avg_water_ml"),
            F.avg("screen_time_min").alias("avg_screen_time_min"),
            F.sum("exercise_min").alias("total_exercise_min"),
            F.sum("alcohol_units").alias("total_alcohol_units"),
            F.count_if(F.col("junk_food") == 1).cast("int").alias("junk_days"),
        )
    )


PROFILE_METRICS = ROLLED_METRICS + ("alcohol_units",)


def weekday_weekend_profile(features: DataFrame) -> DataFrame:
    """Per person, weekend days against weekdays: day count and metric means."""
    return features.groupBy("user_id", "is_weekend").agg(
        F.count(F.lit(1)).alias("n_days"), *[F.avg(m).alias(f"avg_{m}") for m in PROFILE_METRICS]
    )


def language_of(locale: str = "locale"):
    """App language from a client locale: trimmed, lower case, before '-'."""
    return F.substring_index(F.lower(F.trim(F.col(locale))), "-", 1)


def language_daily_means(features: DataFrame, members: DataFrame) -> DataFrame:
    """Per app language and day: people logging, mean sleep, steps and water.

    People missing from the registry, or without a locale, count as
    'unknown'. The join lets the planner choose broadcast or shuffle from
    the registry's measured size.
    """
    people = members.select("user_id", language_of().alias("language"))
    joined = features.select("user_id", "date", "sleep_hours", "steps", "water_ml").join(people, "user_id", "left")
    return (
        joined.select(F.coalesce("language", F.lit("unknown")).alias("language"), "date", "sleep_hours", "steps",
                      "water_ml")
        .groupBy("language", "date")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.avg("sleep_hours").alias("avg_sleep_hours"),
            F.avg("steps").alias("avg_steps"),
            F.avg("water_ml").alias("avg_water_ml"),
        )
    )


def user_baselines(features: DataFrame) -> DataFrame:
    """Per person: days and mean and sample standard deviation of six metrics."""
    aggs = [F.count(F.lit(1)).alias("n_days")]
    for m in ROLLED_METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_sd")]
    return features.groupBy("user_id").agg(*aggs)


def metric_anomalies(features: DataFrame, z: float = 3.0) -> DataFrame:
    """Days whose metric lies more than z standard deviations from the
    person's own long-run mean (which includes the day itself).

    The baseline is computed with whole-partition window aggregates on the
    per-person partitioning, so no join back to the baselines is needed.
    """
    w = Window.partitionBy("user_id")
    stats = features.select(
        "user_id",
        "date",
        *[F.col(m).alias(f"v_{m}") for m in ROLLED_METRICS],
        *[F.avg(m).over(w).alias(f"mean_{m}") for m in ROLLED_METRICS],
        *[F.stddev_samp(m).over(w).alias(f"sd_{m}") for m in ROLLED_METRICS],
    )
    stack = ", ".join(f"'{m}', v_{m}, mean_{m}, sd_{m}" for m in ROLLED_METRICS)
    long = stats.selectExpr("user_id", "date", f"stack({len(ROLLED_METRICS)}, {stack}) AS (metric, value, mean, sd)")
    return long.where(
        F.col("sd").isNotNull() & (F.col("sd") > 0) & (F.abs(F.col("value") - F.col("mean")) > F.lit(z) * F.col("sd"))
    ).select("user_id", "date", "metric", "value", "mean", "sd", ((F.col("value") - F.col("mean")) / F.col("sd")).alias(
        "score"))


def logging_gaps(daily: DataFrame, min_missing: int = 1) -> DataFrame:
    """Runs of unlogged calendar days between two of a person's logged days."""
    w = Window.partitionBy("user_id").orderBy("date")
    nxt = daily.select("user_id", F.col("date").alias("gap_start"), F.lead("date").over(w).alias("gap_end"))
    return (
        nxt.where(F.col("gap_end").isNotNull())
        .select("user_id", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") - 1).cast("int").alias(
            "missing_days"))
        .where(F.col("missing_days") >= min_missing)
    )


def streak_leaderboard(features: DataFrame, k: int = 100) -> DataFrame:
    """The k people with the longest exercise streak still running on their
    latest logged day; ties by user_id. A top-k report, planned as a
    per-partition top-k followed by a merge of at most k rows per task."""
    latest = features.groupBy("user_id").agg(
        F.max_by("streak_exercise", "date").alias("current_streak"), F.max("date").alias("last_date")
    )
    top = latest.orderBy(F.col("current_streak").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("current_streak").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "current_streak", "last_date")


def longest_streaks(features: DataFrame) -> DataFrame:
    """Each person's longest run of consecutive flagged logged days, with its
    first and last day; ties go to the earliest run."""
    w = Window.partitionBy("user_id").orderBy("date")
    runs = (
        features.select("user_id", "date", "exercise_flag", "streak_exercise", F.row_number().over(w).alias("rn"))
        .where(F.col("exercise_flag") == 1)
        .groupBy("user_id", (F.col("rn") - F.col("streak_exercise")).alias("run"))
        .agg(F.count(F.lit(1)).alias("longest"), F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    )
    best = runs.groupBy("user_id").agg(
        F.max_by(
            F.struct("longest", "start_date", "end_date"),
            F.struct(F.col("longest"), (-F.unix_date("start_date")).alias("s")),
        ).alias("b")
    )
    return best.select("user_id", F.col("b.longest").cast("long").alias("longest"), "b.start_date", "b.end_date")


def signup_retention(members: DataFrame, notes: DataFrame) -> DataFrame:
    """Share of each month's new members who keep their diary, by week since sign-up.

    Week 0 begins on the day of sign-up (UTC). ``n_members`` counts the whole cohort,
    people who never wrote included. Notes from before the sign-up or by unknown people
    do not count. ``notes`` needs user_id and date; a person's notes of one day are
    reduced to one row before they meet the members.
    """
    joined = F.date_from_unix_date(F.floor(F.unix_micros("joined_at") / F.lit(86_400_000_000)).cast("int"))
    cohorts = members.select("user_id", joined.alias("joined")).select(
        "user_id", "joined", F.trunc("joined", "month").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_members"))
    days = notes.select("user_id", "date").distinct()
    week = F.floor(F.datediff("date", "joined") / F.lit(7)).cast("int")
    active = (
        days.join(cohorts, "user_id")
        .where("date >= joined")
        .select("cohort_month", week.alias("week"), "user_id")
        .distinct()
        .groupBy("cohort_month", "week")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "week", "n_members", "n_active", (F.col("n_active") / F.col("n_members")).alias("share")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views named after them) for tests
# ---------------------------------------------------------------------------

WEEKLY_ROLLUP_SQL = f"""WITH {DAILY_CTES}
SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS days_logged,
  avg(sleep_hours) AS avg_sleep_hours, avg(steps) AS avg_steps, avg(coffee_cups) AS avg_coffee_cups,
  avg(water_ml) AS avg_water_ml, avg(screen_time_min) AS avg_screen_time_min,
  sum(exercise_min) AS total_exercise_min, sum(alcohol_units) AS total_alcohol_units,
  CAST(count(*) FILTER (WHERE junk_food = 1) AS INTEGER) AS junk_days
FROM filled GROUP BY user_id, week_start"""

WEEKDAY_WEEKEND_PROFILE_SQL = f"""WITH {DAILY_CTES}
SELECT user_id, is_weekend, count(*) AS n_days,
  {", ".join(f"avg({m}) AS avg_{m}" for m in PROFILE_METRICS)}
FROM features GROUP BY user_id, is_weekend"""

LANGUAGE_DAILY_MEANS_SQL = f"""WITH {DAILY_CTES}
SELECT coalesce(split_part(lower(trim(m.locale, ' ')), '-', 1), 'unknown') AS language, f.date,
  count(*) AS n_users, avg(f.sleep_hours) AS avg_sleep_hours, avg(f.steps) AS avg_steps,
  avg(f.water_ml) AS avg_water_ml
FROM features f LEFT JOIN members m ON f.user_id = m.user_id
GROUP BY 1, 2"""

USER_BASELINES_SQL = f"""WITH {DAILY_CTES}
SELECT user_id, count(*) AS n_days,
  {", ".join(f"avg({m}) AS {m}_mean, stddev_samp({m}) AS {m}_sd" for m in ROLLED_METRICS)}
FROM features GROUP BY user_id"""

METRIC_ANOMALIES_SQL = f"""WITH {DAILY_CTES},
stats AS (
  SELECT user_id, date,
    {", ".join(f"{m} AS v_{m}, avg({m}) OVER (PARTITION BY user_id) AS mean_{m}, stddev_samp({m}) OVER (PARTITION BY user_id) AS sd_{m}" for m in ROLLED_METRICS)}
  FROM features
),
long AS (
  {" UNION ALL ".join(f"SELECT user_id, date, '{m}' AS metric, v_{m} AS value, mean_{m} AS mean, sd_{m} AS sd FROM stats" for m in ROLLED_METRICS)}
)
SELECT user_id, date, metric, value, mean, sd, (value - mean) / sd AS score FROM long
WHERE sd IS NOT NULL AND sd > 0 AND abs(value - mean) > 3 * sd"""

STREAK_LEADERBOARD_SQL = f"""WITH {DAILY_CTES}
SELECT CAST(row_number() OVER (ORDER BY current_streak DESC, user_id) AS INTEGER) AS rank,
  user_id, current_streak, last_date
FROM (SELECT user_id, arg_max(streak_exercise, date) AS current_streak, max(date) AS last_date
      FROM features GROUP BY user_id)
QUALIFY rank <= 100"""

LONGEST_STREAKS_SQL = f"""WITH {DAILY_CTES},
runs AS (
  SELECT user_id, rn - streak_exercise AS run, count(*) AS longest, min(date) AS start_date, max(date) AS end_date
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date) AS rn FROM features)
  WHERE exercise_flag = 1 GROUP BY user_id, run
)
SELECT user_id, longest, start_date, end_date FROM runs
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY longest DESC, start_date) = 1"""


MOODS = ("good", "ok", "bad")


def weekly_mood_mix(labels: DataFrame) -> DataFrame:
    """Per person and Monday-to-Sunday week: days whose mood label (trimmed
    and lower-cased, so ' bad' and 'Good' fold in) was good, ok or bad, and
    the share of good days among them."""
    mood = F.lower(F.trim(F.col("mood")))
    week_start = F.date_sub(F.col("date"), F.weekday("date")).alias("week_start")
    counted = (
        labels.where(F.col("mood").isNotNull())
        .select("user_id", week_start, mood.alias("m"))
        .groupBy("user_id", "week_start")
        .agg(*[F.count_if(F.col("m") == F.lit(m)).cast("int").alias(f"{m}_days") for m in MOODS])
    )
    rated = F.col("good_days") + F.col("ok_days") + F.col("bad_days")
    return counted.where(rated > 0).select("*", (F.col("good_days") / rated).alias("good_share"))

WEEKLY_MOOD_MIX_SQL = f"""WITH {DAILY_CTES}, {DAILY_LABELS_CTE}
SELECT *, good_days / (good_days + ok_days + bad_days) AS good_share FROM (
  SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
    CAST(count(*) FILTER (WHERE lower(trim(mood, ' ')) = 'good') AS INTEGER) AS good_days,
    CAST(count(*) FILTER (WHERE lower(trim(mood, ' ')) = 'ok') AS INTEGER) AS ok_days,
    CAST(count(*) FILTER (WHERE lower(trim(mood, ' ')) = 'bad') AS INTEGER) AS bad_days
  FROM daily_labels WHERE mood IS NOT NULL GROUP BY 1, 2
) WHERE good_days + ok_days + bad_days > 0"""

SIGNUP_RETENTION_SQL = f"""WITH {CURRENT_NOTES_CTE},
cohorts AS (
  SELECT user_id, CAST(joined_at AS DATE) AS joined, CAST(date_trunc('month', joined_at) AS DATE) AS cohort_month FROM members
),
sizes AS (SELECT cohort_month, count(*) AS n_members FROM cohorts GROUP BY ALL),
active AS (
  SELECT cohort_month, CAST((entry_date - joined) // 7 AS INTEGER) AS week, count(DISTINCT user_id) AS n_active
  FROM current_notes JOIN cohorts USING (user_id) WHERE entry_date >= joined GROUP BY ALL
)
SELECT cohort_month, week, n_members, n_active, n_active / n_members AS share FROM active JOIN sizes USING (cohort_month)"""
