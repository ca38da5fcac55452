"""Streams survive stops and restarts and end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from daylog.operators.daily import DAILY_COLUMNS, FEATURE_COLUMNS, daily_features, daily_rollup
from daylog.operators.extract import current_note_metrics
from daylog.plans import incremental as INC
from daylog.sources.notes_log import merge_note_revisions
from daylog.sources.uploads import import_csv_uploads, upload_rejects
from daylog.streaming import notes as S
from daylog.streaming import uploads as SU


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _split_log(spark, tables_dir, parts, name="notes"):
    """The log in arrival order, written as ``parts`` files, plus the path."""
    folder = tempfile.mkdtemp(prefix="run-log-", dir="/tmp")
    log = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    ts = "received_at" if name == "notes" else "uploaded_at"
    ranked = log.withColumn("__part", F.ntile(parts).over(Window.orderBy(ts, log.columns[0])))
    for i in range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    # File stream sources read one folder: move the part files up with names
    # that sort in arrival order.
    for i in range(1, parts + 1):
        sub = f"{folder}/part{i:03d}"
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                os.rename(f"{sub}/{f}", f"{folder}/{name}-{i:03d}.parquet")
    return log, folder


def test_note_streams_with_restarts_equal_batch(spark, small_dir):
    log, folder = _split_log(spark, small_dir, 4)
    paths = S.StreamPaths(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"))
    outputs = ("rollup", "features", "alerts")
    # One file per trigger, restarted three times from the same checkpoint.
    for _ in range(3):
        S.run_notes_stream(spark, folder, paths, outputs, file_pattern="notes-*.parquet", max_files=1)
    # Replaying every file from a fresh checkpoint into the same tables
    # applies each row a second time and must change nothing.
    replay = S.StreamPaths(paths.root, checkpoint_dir=tempfile.mkdtemp(prefix="run-replay-", dir="/tmp"))
    S.run_notes_stream(spark, folder, replay, outputs, file_pattern="notes-*.parquet")
    current = merge_note_revisions(log)
    assert _rows(S.current_from_state(spark, paths.note_state)) == _rows(current)
    expected_rollup = daily_rollup(current_note_metrics(log))
    assert _rows(S.read_output(spark, paths.rollup, DAILY_COLUMNS)) == _rows(expected_rollup)
    expected_features = daily_features(log)
    assert _rows(S.read_output(spark, paths.features, FEATURE_COLUMNS)) == _rows(expected_features)
    alerts = S.short_sleep_alerts(expected_features)
    cols = ("user_id", "date", "prev_date", "sleep_hours", "prev_sleep_hours")
    assert _rows(S.read_output(spark, paths.alerts, cols)) == _rows(alerts, cols)


def test_upload_stream_imports_each_file_once(spark, small_dir):
    uploads, folder = _split_log(spark, small_dir, 3, name="uploads")
    out = tempfile.mkdtemp(prefix="run-up-", dir="/tmp")
    for _ in range(4):
        SU.run_upload_import(spark, folder, out, file_pattern="uploads-*.parquet", max_files=1)
    assert _rows(SU.imported_rows(spark, out)) == _rows(import_csv_uploads(uploads))
    assert _rows(SU.quarantined_rows(spark, out)) == _rows(upload_rejects(uploads))


def test_incremental_refresh_equals_rebuild_and_is_idempotent(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/notes.parquet")
    latest = log.agg(F.max("received_at")).first()[0]
    since = latest - dt.timedelta(days=60)
    path = tempfile.mkdtemp(prefix="run-inc-", dir="/tmp") + "/features"
    INC.write_features_table(spark, log.where(F.col("received_at") <= F.lit(since)), path, since)
    before = _rows(INC.read_features(spark, path))
    changed_notes = log.where(F.col("received_at") > F.lit(since)).select("note_id")
    changed_users = {r["user_id"] for r in log.join(changed_notes, "note_id", "left_semi").collect()}
    first = _rows(INC.refresh_features(spark, log, path))
    assert first == _rows(daily_features(log))
    assert INC.processed_until(spark, path) == latest
    second = _rows(INC.refresh_features(spark, log, path, since=since))
    assert second == first
    untouched = {r[0] for r in before} - changed_users
    assert untouched, "the cut-off should leave some people unchanged"
    after = _rows(INC.read_features(spark, path))
    assert [r for r in after if r[0] in untouched] == [r for r in before if r[0] in untouched]


def _write_files(spark, batches):
    from tests.notes_factory import log_rows

    folder = tempfile.mkdtemp(prefix="run-wm-", dir="/tmp")
    for i, rows in enumerate(batches, 1):
        sub = f"{folder}/b{i}"
        log_rows(spark, rows).coalesce(1).write.parquet(sub)
        part = next(f for f in os.listdir(sub) if f.endswith(".parquet"))
        os.rename(f"{sub}/{part}", f"{folder}/notes-{i:03d}.parquet")
    return folder


def test_days_close_once_by_arrival_time(spark):
    t0 = dt.datetime(2025, 3, 1, 8)
    days = [t0.date() + dt.timedelta(days=n) for n in range(40)]

    def note(note_id, day, text, arrived, **more):
        return {"note_id": note_id, "date": day, "note": text, "received_at": t0 + dt.timedelta(days=arrived), **more}

    batches = [
        # A date years ahead is kept and closes no other day.
        [note(d, days[d], "sleep 7 h", d) for d in range(10)] + [note(50, dt.date(2031, 1, 1), "sleep 4 h", 9)],
        # Day 9 is open: the edit counts. Day 1 closed at the start of day 4: the new note and the edit do not.
        [note(9, days[9], "sleep 5 h", 10, revision=2), note(100, days[1], "sleep 9 h", 10),
         note(0, days[0], "sleep 2 h", 10, revision=2)],
        # Note 8 moves from day 8, still open, to day 12; note 2 moves from a closed day and counts on both.
        [note(8, days[12], "sleep 6 h", 10.5, revision=2), note(2, days[11], "sleep 3 h", 10.5, revision=2)],
        [note(200, days[20], "sleep 8 h", 20)],
    ]
    expected = {days[d]: 7.0 for d in range(8)} | {
        days[9]: 5.0, days[11]: 3.0, days[12]: 6.0, days[20]: 8.0, dt.date(2031, 1, 1): 4.0
    }
    folder = _write_files(spark, batches)
    for max_files in (1, 2, 1000):
        out = tempfile.mkdtemp(prefix="run-wm-out-", dir="/tmp")
        for _ in range(2):  # The second run resumes from the checkpoint and finds nothing new.
            got = S.run_watermarked_rollup(spark, folder, out, 2, "notes-*.parquet", max_files).collect()
        assert len(got) == len(expected)
        assert {r["date"]: r["sleep_hours"] for r in got} == expected


def test_unlimited_delay_equals_the_daily_rollup(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-wm-all-", dir="/tmp")
    got = S.run_watermarked_rollup(spark, small_dir, out, 1_000_000, "notes.parquet")
    assert _rows(got) == _rows(daily_rollup(current_note_metrics(spark.read.parquet(f"{small_dir}/notes.parquet"))))


def test_notes_moving_between_accounts(spark):
    d1 = dt.date(2025, 5, 1)
    t = dt.datetime(2025, 5, 2, 9)
    batches = [
        [{"note_id": 1, "revision": 1, "user_id": 10, "date": d1, "note": "sleep 5 h", "received_at": t},
         {"note_id": 2, "revision": 1, "user_id": 10, "date": d1, "note": "steps 4000", "received_at": t}],
        # Note 1 is edited under another account.
        [{"note_id": 1, "revision": 3, "user_id": 20, "date": d1, "note": "sleep 8 h", "received_at": t}],
        # An older revision by a third account arrives late and must lose.
        [{"note_id": 1, "revision": 2, "user_id": 30, "date": d1, "note": "sleep 1 h", "received_at": t}],
        # Note 2 is deleted.
        [{"note_id": 2, "revision": 2, "user_id": 10, "date": None, "note": None, "is_deleted": True,
          "received_at": t}],
    ]
    folder = _write_files(spark, batches)
    paths = S.StreamPaths(tempfile.mkdtemp(prefix="run-move-", dir="/tmp"))
    S.run_notes_stream(spark, folder, paths, ("rollup", "features"), file_pattern="notes-*.parquet", max_files=1)
    log = spark.read.parquet(*[f"{folder}/notes-{i:03d}.parquet" for i in range(1, 5)])
    assert _rows(S.read_output(spark, paths.rollup, DAILY_COLUMNS)) == _rows(daily_rollup(current_note_metrics(log)))
    assert _rows(S.read_output(spark, paths.features, FEATURE_COLUMNS)) == _rows(daily_features(log))
    got = {(r["user_id"], r["sleep_hours"]) for r in S.read_output(spark, paths.rollup, DAILY_COLUMNS).collect()}
    assert got == {(20, 8.0)}
