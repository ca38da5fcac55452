"""Rollup, fill, windows and features on hand-made logs."""

from __future__ import annotations

from daylog.operators.daily import (
    FEATURE_COLUMNS,
    daily_features,
    daily_rollup,
    recent_days,
)
from daylog.operators.extract import current_note_metrics
from daylog.sources.notes_log import merge_note_revisions
from tests.notes_factory import day, log_rows


def features(spark, notes_by_day, user_id=1):
    rows = []
    for i, notes in enumerate(notes_by_day):
        for n in notes if isinstance(notes, list) else [notes]:
            rows.append({"note": n, "date": day(i), "user_id": user_id, "note_id": 100 * user_id + len(rows)})
    return log_rows(spark, rows)


def test_two_notes_one_day(spark):
    log = log_rows(spark, [{"note": "workout 10 min water 500 ml", "date": "2025-01-01"},
                           {"note": "workout 15 min water 700 ml", "date": "2025-01-01"}])
    r = daily_features(log).collect()
    assert len(r) == 1
    assert (r[0]["exercise_min"], r[0]["exercise_flag"], r[0]["water_ml"]) == (25.0, 1, 700.0)


def test_null_date_dropped_and_sum_of_nulls_is_zero(spark):
    log = log_rows(spark, [{"note": "sleep 7 h", "date": None}, {"note": "nothing", "date": "2025-01-02"}])
    rows = daily_rollup(current_note_metrics(log)).collect()
    assert len(rows) == 1
    assert rows[0]["sleep_hours"] is None and rows[0]["exercise_min"] == 0.0


def test_streak(spark):
    log = features(spark, [f"workout {m} min" for m in (20, 30, 19, 25, 25, 25)])
    got = [r["streak_exercise"] for r in daily_features(log).orderBy("date").collect()]
    assert got == [1, 2, 0, 1, 2, 3]


def test_calendar_gap_does_not_break_streak(spark):
    log = log_rows(spark, [{"note": "workout 30 min", "date": "2025-01-01"},
                           {"note": "workout 30 min", "date": "2025-01-20"}])
    rows = daily_features(log).orderBy("date").collect()
    assert [r["streak_exercise"] for r in rows] == [1, 2]
    assert [r["exercise_min_roll7_mean"] for r in rows] == [30.0, 30.0]


def test_sleep_deficit(spark):
    log = features(spark, ["sleep 8 h"] * 8)
    got = [r["sleep_deficit_7d"] for r in daily_features(log).orderBy("date").collect()]
    assert got == [41.0, 33.0, 25.0, 17.0, 9.0, 1.0, -7.0, -7.0]


def test_value_is_mean_plus_delta_and_users_are_independent(spark):
    a = features(spark, ["sleep 5 h steps 4000", "sleep 9 h steps 12000", "sleep 7 h"], user_id=1)
    b = features(spark, ["sleep 1 h"] * 3, user_id=2)
    both = daily_features(a.unionByName(b))
    alone = daily_features(a)
    assert sorted(both.where("user_id = 1").collect()) == sorted(alone.collect())
    for r in both.collect():
        for m in ("sleep_hours", "steps", "water_ml"):
            assert abs(r[m] - (r[f"{m}_roll7_mean"] + r[f"{m}_roll7_delta"])) < 1e-9
    assert both.columns == list(FEATURE_COLUMNS)


def test_revisions_and_deletions(spark):
    log = log_rows(
        spark,
        [
            {"note_id": 1, "revision": 1, "note": "sleep 5 h", "date": "2025-01-01"},
            {"note_id": 1, "revision": 2, "note": "sleep 8 h", "date": "2025-01-01"},
            {"note_id": 1, "revision": 2, "note": "sleep 8 h", "date": "2025-01-01"},
            {"note_id": 2, "revision": 2, "note": None, "date": None, "is_deleted": True},
            {"note_id": 2, "revision": 1, "note": "sleep 3 h", "date": "2025-01-02"},
        ],
    )
    cur = merge_note_revisions(log).collect()
    assert [(r["note_id"], r["revision"], r["note"]) for r in cur] == [(1, 2, "sleep 8 h")]
    rows = daily_features(log).collect()
    assert [(str(r["date"]), r["sleep_hours"]) for r in rows] == [("2025-01-01", 8.0)]


def test_recent_days(spark):
    log = features(spark, ["sleep 7 h"] * 10)
    rows = recent_days(daily_features(log), 3).orderBy("date").collect()
    assert [r["recency"] for r in rows] == [3, 2, 1]
    assert rows[-1]["date"].isoformat() == day(9)
