"""Named jobs on small diaries made up here, with values worked out by hand. The tables are folders of several files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from daylog import jobs
from daylog.operators.daily import MODEL_FEATURES
from tests.notes_factory import day, log_rows, save_table

# A Friday, a Saturday, a Sunday and a Monday of one person, and three days of another.
FIRST = [
    "sleep 8 h; steps 10000; exercise 30 min; coffee 1 cup; water 2 l; screen 2 h",
    "sleep 5 h; sleep 6 h; steps 2000; exercise 10 min; exercise 25 min; coffee 1 cup; coffee 2 cups; screen 45 min; beer 2 drinks; wine 1 drink",
    "a quiet day",
    "steps 99; exercise 20 min; water 500 ml",
]
SECOND = ["steps 8000; exercise 60 min; water 2 l"] * 2 + ["steps 8000; exercise 60 min; water 2 l; coffee 5 cups"]


@pytest.fixture(scope="module")
def diary(spark):
    folder = tempfile.mkdtemp(prefix="run-diary-", dir="/tmp")
    rows = [{"note_id": i, "user_id": 1, "date": day(i, "2025-01-03"), "note": n} for i, n in enumerate(FIRST)]
    rows += [{"note_id": 10 + i, "user_id": 2, "date": day(i, "2025-01-03"), "note": n} for i, n in enumerate(SECOND)]
    save_table(log_rows(spark, rows), folder, "notes")
    uploads = [(1, 5, dt.datetime(2025, 1, 9), "a.csv", b"date,note\n2025-01-02,sleep 7 h\nbad,x\n"), (2, 5, dt.datetime(2025, 1, 9), "b.csv", b"none")]
    save_table(
        spark.createDataFrame(uploads, "upload_id long, user_id long, uploaded_at timestamp, file_name string, body binary"),
        folder,
        "uploads",
    )
    return folder


@pytest.mark.parametrize(
    ("job", "values"),
    [
        (jobs.extract_sleep_hours, [8.0, 6.0, None, None]),
        (jobs.extract_steps, [10000.0, 2000.0, None, None]),
        (jobs.extract_exercise_min, [30.0, 25.0, None, 20.0]),
        (jobs.extract_coffee_cups, [1.0, 3.0, 0.0, 0.0]),
        (jobs.extract_water_ml, [2000.0, None, None, 500.0]),
        (jobs.extract_screen_time_min, [120.0, 45.0, None, None]),
        (jobs.extract_alcohol_units, [0.0, 3.0, 0.0, 0.0]),
    ],
)
def test_metric_of_each_note(spark, diary, job, values):
    assert [r[1] for r in job(spark, diary).where("note_id < 4").orderBy("note_id").collect()] == values


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        (jobs.rolling_means, "steps_roll7_mean", [10000.0, 6000.0, 4000.0, 3000.0]),
        (jobs.rolling_deltas, "steps_roll7_delta", [0.0, -4000.0, -4000.0, -3000.0]),
        (jobs.exercise_flag, "exercise_flag", [1, 1, 0, 1]),
        (jobs.exercise_streak, "streak_exercise", [1, 2, 0, 1]),
        (jobs.sleep_deficit, "sleep_deficit_7d", [41.0, 35.0, 35.0, 35.0]),
        (jobs.weekend_flag, "is_weekend", [False, True, True, False]),
    ],
)
def test_daily_column(spark, diary, job, column, values):
    assert [r[column] for r in job(spark, diary).where("user_id = 1").orderBy("date").collect()] == values


@pytest.mark.parametrize(
    ("job", "fires_for"),
    [
        (jobs.highlight_low_caffeine, 1),
        (jobs.warn_caffeine_spike, 2),
        (jobs.warn_low_water, 1),
        (jobs.tip_walk_more, 1),
        (jobs.tip_exercise_more, 1),
        (jobs.tip_drink_more, 1),
    ],
)
def test_rule_fires_for_one_person_only(spark, diary, job, fires_for):
    assert {r["user_id"]: r["fired"] for r in job(spark, diary).collect()} == {1: fires_for == 1, 2: fires_for == 2}


def test_streams_read_tables_of_several_files(spark, diary):
    def rows(df):
        return sorted(map(str, df.collect()))

    assert jobs.stream_note_ingest(spark, diary).count() == 7
    assert rows(jobs.stream_daily_rollup(spark, diary)) == rows(jobs.daily_rollup(spark, diary))
    assert rows(jobs.stream_feature_refresh(spark, diary)) == rows(jobs.daily_features(spark, diary))
    assert {r["user_id"] for r in jobs.stream_short_sleep_alerts(spark, diary).collect()} == {1, 2}
    assert rows(jobs.watermarked_daily_rollup(spark, diary)) == rows(jobs.daily_rollup(spark, diary))
    assert [(r["upload_id"], r["note"]) for r in jobs.stream_upload_import(spark, diary).collect()] == [(1, "sleep 7 h")]


def test_stream_jobs_go_on_where_they_stopped(spark):
    folder = tempfile.mkdtemp(prefix="run-resumed-", dir="/tmp")
    first = [{"note_id": i, "user_id": i % 2, "date": day(i), "note": "sleep 5 h"} for i in range(6)]
    later = [
        {"note_id": 0, "user_id": 0, "revision": 2, "date": day(0), "note": "sleep 9 h"},
        {"note_id": 1, "user_id": 1, "revision": 2, "is_deleted": True},
        {"note_id": 9, "user_id": 3, "date": day(2), "note": "sleep 4 h"},
    ]
    pairs = {
        jobs.stream_note_ingest: jobs.merge_note_revisions,
        jobs.stream_daily_rollup: jobs.daily_rollup,
        jobs.stream_feature_refresh: jobs.daily_features,
        jobs.watermarked_daily_rollup: jobs.daily_rollup,
    }
    for rows in (first, later):
        log_rows(spark, rows).write.mode("append").parquet(f"{folder}/notes.parquet")
        for stream, whole in pairs.items():
            for _ in range(2):
                got = stream(spark, folder, f"{folder}/{stream.__name__}").collect()
                assert sorted(map(str, got)) == sorted(map(str, whole(spark, folder).collect()))


def test_scores_and_rankings_of_a_linear_diary(spark):
    # Wellbeing is 10 + 3 x sleep, which the smallest coefficients spread over sleep, its mean and its delta.
    hours = [4 + (i * i + i // 3) % 6 for i in range(80)]
    rows = [{"date": day(i), "note": f"sleep {h} h", "wellbeing": 10.0 + 3 * h} for i, h in enumerate(hours)]
    folder = tempfile.mkdtemp(prefix="run-diary-", dir="/tmp")
    save_table(log_rows(spark, rows), folder, "notes")
    score = jobs.score_predictions(spark, folder).first()
    assert (score["metric"], score["value"]) == ("r2", 1.0)
    top = jobs.top_features(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and {r["term"] for r in top} <= set(MODEL_FEATURES)
    assert [r["term"] for r in top][0] == "sleep_hours"
    assert [round(r["coefficient"], 5) for r in top] == [2.0, 1.0, 1.0] + [0.0] * 7
    person = jobs.personal_wellbeing_models(spark, folder).first()
    assert (person["task"], person["score"]) == ("regression", 1.0)
    assert person["n_train"] + person["n_test"] == 80
