"""CSV read and export round trips, and plan shapes of the main jobs."""

from __future__ import annotations

import os
import tempfile

from daylog import jobs
from daylog.operators.daily import daily_features
from daylog.sources.csv_files import export_features_csv, read_features_csv, read_notes_csv, write_notes_csv
from daylog.sources.notes_log import merge_note_revisions, prepare_notes
from daylog.sources.tables import read_notes
from tests.notes_factory import log_rows

# Rows made up for the test: a quoted comma, number and word labels, CRLF, no final newline.
NOTES_CSV = (
    "date,note,wellbeing\r\n"
    '2025-03-01,"sleep 7.5 h, steps 6100",64\r\n'
    "2025-03-02,นอน 5 ชม. น้ำ 700 ml,good\r\n"
    "2025-03-03,water 2 l,"
)


def test_read_notes_csv_and_features(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    path = os.path.join(folder, "notes.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(NOTES_CSV)
    log = read_notes_csv(spark, path)
    notes = sorted((str(r["entry_date"]), r["wellbeing"], r["mood"]) for r in log.collect())
    assert notes == [("2025-03-01", 64.0, None), ("2025-03-02", None, "good"), ("2025-03-03", None, None)]
    rows = daily_features(log).orderBy("date").collect()
    assert [(r["sleep_hours"], r["steps"], r["water_ml"]) for r in rows] == [
        (7.5, 6100.0, 0.0),
        (5.0, 0.0, 700.0),
        (0.0, 0.0, 2000.0),
    ]


def test_notes_survive_csv_exactly(spark):
    # Texts and labels made up for the test.
    texts = ['say "hi", ok', "a\r\nb\nc\rd", "  edge \t", "\\ back\\slash", '"', '""', "นอน 5 ชม. 😀", ",", None, "", "sleep 7 h\n"]
    labels = [(5e-7, None), (None, "good"), (None, " OK "), (71.123456789012345, "x"), (None, "NaN"), (None, "5d"), (None, None)]
    rows = [
        {"note_id": i, "user_id": 3, "date": "2025-02-03", "note": t, "wellbeing": labels[i % 7][0], "mood": labels[i % 7][1]}
        for i, t in enumerate(texts)
    ]
    notes = prepare_notes(log_rows(spark, rows))
    path = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/notes"
    write_notes_csv(notes, path)
    back = {r["note_id"]: r for r in read_notes_csv(spark, path).collect()}
    assert [back[i]["note"] for i in range(len(texts))] == [t or None for t in texts]
    kept = [(w, None if w is not None else m) for w, m in labels]
    assert [(back[i]["wellbeing"], back[i]["mood"]) for i in range(len(texts))] == [kept[i % 7] for i in range(len(texts))]


def test_features_of_notes_read_from_csv_are_unchanged(spark, odd_dir):
    log = read_notes(spark, odd_dir)
    path = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/notes"
    write_notes_csv(prepare_notes(merge_note_revisions(log)), path)
    back = daily_features(read_notes_csv(spark, path))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, daily_features(log).collect()))


def test_export_round_trip_is_exact_and_replaces(spark, small_dir):
    feats = jobs.daily_features(spark, small_dir)
    path = tempfile.mkdtemp(prefix="run-export-", dir="/tmp") + "/out"
    export_features_csv(feats.limit(5), path)
    export_features_csv(feats, path)
    back = read_features_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, feats.collect()))
    first = next(f for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    with open(os.path.join(path, first), encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == ",".join(feats.columns)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_plans_stay_in_the_jvm_and_partitioned(spark, small_dir):
    features = daily_features(read_notes(spark, small_dir))
    for df in (features, *[job(spark, small_dir) for job in (jobs.insight_digest, jobs.insight_history, jobs.extract_metrics)]):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "SinglePartition" not in plan
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(features._jdf.queryExecution(), "formatted")
    # The note text never crosses a hash shuffle: each hash exchange carries
    # only ids and numbers (a round-robin spread of a tiny scan may carry it).
    blocks = formatted.split("\n\n")
    hashed = [b for b in blocks if "Exchange" in b and "hashpartitioning" in b]
    assert len(hashed) == 3
    for b in hashed:
        inputs = next(line for line in b.split("\n") if line.startswith("Input"))
        assert " note#" not in inputs and "[note#" not in inputs


def test_log_from_any_table(spark):
    import datetime as dt

    import pytest

    from daylog.sources.notes_log import log_from_table

    table = spark.createDataFrame(
        [(7, dt.datetime(2025, 1, 1, 23, 30), "sleep 6 h", "good"), (7, None, "sleep 9 h", None)],
        "person long, at timestamp, text string, feeling string",
    )
    log = log_from_table(table, date_col="at", note_col="text", user_col="person", label_col="feeling")
    rows = daily_features(log).collect()
    assert [(r["user_id"], str(r["date"]), r["sleep_hours"]) for r in rows] == [(7, "2025-01-01", 6.0)]
    assert sorted(r["mood"] or "" for r in log.collect()) == ["", "good"]
    bad = spark.createDataFrame([("2025-13-45", "x")], "date string, note string")
    with pytest.raises(Exception):
        log_from_table(bad).collect()
