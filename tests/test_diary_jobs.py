"""Uploaded history, extra terms, time zones, retention, forecasts, personal models and intents on data made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daylog.operators import  personal, profiles
from daylog.operators.daily import daily_features
from daylog.operators.terms import extra_term_effects
from daylog.plans.history import features_with_uploads
from daylog.sources.notes_log import fill_entry_dates, merge_note_revisions, prepare_notes
from daylog.sources.tables import dealt_by, read_notes, read_uploads
from daylog.streaming.notes import rows_of_days
from tests.notes_factory import day, log_rows

UPLOAD_SCHEMA = "upload_id long, user_id long, uploaded_at timestamp, file_name string, body binary"
TERM_SCHEMA = "term_id long, metric string, role string, term string, factor double, retired_at timestamp"


def test_uploaded_history_counts_once(spark):
    log = log_rows(
        spark,
        [
            {"user_id": 1, "date": "2025-01-01", "note": "coffee 1 cup"},
            {"user_id": 1, "date": "2025-01-01", "note": "coffee 1 cup"},
        ],
    )
    body = b"date,note\n2025-01-01,coffee 1 cup\n2025-01-01,coffee 4 cups\n2025-01-01,coffee 4 cups\n2025-01-02,\n"
    at = dt.datetime(2025, 2, 1)
    uploads = [(1, 1, at, "a.csv", body), (2, 1, at, "again.csv", body), (3, 9, at, "only.csv", body)]
    found = features_with_uploads(log, spark.createDataFrame(uploads, UPLOAD_SCHEMA)).collect()
    coffee = {(r["user_id"], r["date"].day): (r["coffee_cups"], r["coffee_cups_roll7_mean"]) for r in found}
    assert coffee == {(1, 1): (6.0, 6.0), (1, 2): (0.0, 3.0), (9, 1): (5.0, 5.0), (9, 2): (0.0, 2.5)}


def test_without_uploads_features_are_unchanged(spark, odd_dir):
    log, uploads = read_notes(spark, odd_dir), read_uploads(spark, odd_dir)
    plain = sorted(map(str, daily_features(log).collect()))
    assert sorted(map(str, features_with_uploads(log, uploads.limit(0)).collect())) == plain
    once = sorted(map(str, features_with_uploads(log, uploads).collect()))
    assert once != plain and sorted(map(str, features_with_uploads(log, uploads.union(uploads)).collect())) == once


def test_each_extra_term_is_judged_alone(spark):
    notes = ["yoga 30 min", "exercise 10 min yoga 30 min", "yoga", "beer 2 cans", "beer 1 drink beer 2 cans", "YOGA 5 min", "fries", None]
    retired = dt.datetime(2025, 1, 1)
    terms = [
        (1, "exercise", "keyword", " Yoga", None, None),
        (2, "exercise", "keyword", "yoga", None, None),
        (3, "alcohol", "unit", "cans", 1.5, None),
        (4, "junk", "cue", "fries", None, None),
        (5, "coffee", "keyword", "mocha", None, None),
        (6, "junk", "cue", "yoga", None, retired),
        (7, "mood", "keyword", "yoga", None, None),
    ]
    log = log_rows(spark, [{"date": "2025-01-01", "note": n} for n in notes])
    found = extra_term_effects(log, spark.createDataFrame(terms, TERM_SCHEMA)).collect()
    assert {r["term_id"]: (r["term"], r["n_filled"], r["n_changed"]) for r in found} == {
        1: (" Yoga", 2, 1),
        2: ("yoga", 2, 1),
        3: ("cans", 1, 1),
        4: ("fries", 1, 0),
        5: ("mocha", 0, 0),
        7: ("yoga", 0, 0),
    }


def test_missing_dates_become_the_authors_day(spark):
    zones = {1: "Asia/Bangkok", 2: "Mars/Base", 3: None, 4: "+07:00", 5: "Europe/London", 6: "-11:00"}
    members = spark.createDataFrame(list(zones.items()), "user_id long, time_zone string")
    evening, summer = dt.datetime(2025, 3, 9, 18, 30), dt.datetime(2025, 7, 1, 23, 30)
    rows = [{"user_id": u, "logged_at": evening} for u in (1, 2, 3, 4, 99)]
    rows += [{"user_id": 5, "logged_at": summer}, {"user_id": 6, "logged_at": dt.datetime(2025, 1, 1, 5)}]
    rows += [{"user_id": 1, "date": "1925-01-01", "logged_at": evening}]
    found = fill_entry_dates(log_rows(spark, rows), members).orderBy("note_id").collect()
    days = [(r["entry_date"].isoformat(), r["is_inferred"]) for r in found]
    assert days == [
        ("2025-03-10", True),
        ("2025-03-09", True),
        ("2025-03-09", True),
        ("2025-03-10", True),
        ("2025-03-09", True),
        ("2025-07-02", True),
        ("2024-12-31", True),
        ("1925-01-01", False),
    ]


def test_retention_counts_silent_members(spark):
    joined = [(1, dt.datetime(2025, 1, 30, 23)), (2, dt.datetime(2025, 1, 1)), (3, dt.datetime(2025, 1, 5)), (4, dt.datetime(2025, 2, 1))]
    members = spark.createDataFrame(joined, "user_id long, joined_at timestamp")
    days = [(1, "2025-02-05"), (1, "2025-02-06"), (1, "2025-01-29"), (2, "2025-01-07"), (2, "2025-01-06"), (2, "2025-01-08"), (8, "2025-02-01")]
    notes = prepare_notes(log_rows(spark, [{"user_id": u, "date": d} for u, d in days]))
    found = {(r["cohort_month"].month, r["week"]): tuple(r)[2:] for r in profiles.signup_retention(members, notes).collect()}
    assert found == {(1, 0): (3, 2, pytest.approx(2 / 3)), (1, 1): (3, 2, pytest.approx(2 / 3))}


def test_parts_of_a_log_keep_their_size(spark):
    log = log_rows(spark, [{"note_id": i, "date": day(i), "note": "sleep 7 h"} for i in range(100)])
    current = merge_note_revisions(dealt_by(log, "note_id", 100, most=4))
    assert current.count() == 100 and current.rdd.getNumPartitions() == 25
    assert dealt_by(log, "note_id", 100) is log
    assert rows_of_days(log, F.col("note_id") < 10).count() == 10


def test_least_squares_has_the_smallest_norm():
    x = np.random.default_rng(3).normal(size=(30, 4))
    x = np.column_stack([x, x[:, 0] - x[:, 1]])
    coefficients, intercept = personal.least_squares(x, 2 + 3 * x[:, 0])
    assert np.allclose(coefficients, [2, 1, 0, 0, 1]) and np.isclose(intercept, 2)
