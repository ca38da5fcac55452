"""Text cleaning and the eight extraction rules, in both mark modes."""

from __future__ import annotations

import time

import pytest

from daylog.operators.daily import daily_values
from daylog.operators.extract import extract_metrics, normalize_notes
from daylog.sources.notes_log import merge_note_revisions
from tests.notes_factory import log_rows

COLS = ["sleep_hours", "steps", "exercise_min", "coffee_cups", "water_ml", "screen_time_min", "alcohol_units",
        "junk_food"]


def extract(spark, notes, keep_marks=True):
    log = log_rows(spark, [{"note": n, "date": "2025-01-01"} for n in notes])
    rows = extract_metrics(merge_note_revisions(log), keep_marks=keep_marks).orderBy("note_id").collect()
    return [{c: r[c] for c in COLS} for r in rows]


EDGE_CASES = [
    (None, {"coffee_cups": 0.0, "alcohol_units": 0.0, "junk_food": 0, "sleep_hours": None, "steps": None}),
    ("", {"coffee_cups": 0.0, "alcohol_units": 0.0, "junk_food": 0, "water_ml": None}),
    ("นอน ๘ ชม.", {"sleep_hours": 8.0}),
    ("SLEEP 6h, sleep 2 hours", {"sleep_hours": 2.0}),
    ("sleep: 7 h", {"sleep_hours": None}),
    ("steps 10,000", {"steps": None}),
    ("8000 steps", {"steps": None}),
    ("steps 99", {"steps": None}),
    ("steps 1234567", {"steps": 123456.0}),
    ("workout 10 min workout 25 min", {"exercise_min": 25.0}),
    ("exercise 5 miles", {"exercise_min": 5.0}),
    ("workout then water 500 ml", {"exercise_min": 500.0, "water_ml": 500.0}),
    ("coffee 1 cup, coffee 2 cups", {"coffee_cups": 3.0}),
    ("coffee 1.5 cups", {"coffee_cups": 0.0}),
    ("water 2 l, water 300 ml", {"water_ml": 2000.0}),
    ("screen 2 h, screen 30 min", {"screen_time_min": 120.0}),
    ("sunscreen 30 min", {"screen_time_min": 30.0}),
    ("beer and wine 2 drinks", {"alcohol_units": 2.0}),
    ("no junk today", {"junk_food": 1}),
    ("fast food", {"junk_food": 0}),
]


@pytest.mark.parametrize("keep_marks", [True, False])
def test_edge_cases(spark, keep_marks):
    got = extract(spark, [n for n, _ in EDGE_CASES], keep_marks)
    for (note, expected), row in zip(EDGE_CASES, got):
        for k, v in expected.items():
            assert row[k] == v, (note, k, row[k], v)


def test_thai_marks_kept_or_erased(spark):
    note = "หลับ 8 ชั่วโมง"
    assert extract(spark, [note], True)[0]["sleep_hours"] == 8.0
    assert extract(spark, [note], False)[0]["sleep_hours"] is None


def test_normalize_text(spark):
    log = log_rows(
        spark,
        [
            {"note": "  Soda!  "},
            {"note": "A​B\tC\r\nD"},
            {"note": None},
            {"note": "นอน ๖ ชม."},
        ],
    )
    clean = [r["clean"] for r in normalize_notes(merge_note_revisions(log)).orderBy("note_id").collect()]
    assert clean == ["soda ", "a b c d", "", "นอน 6 ชม."]
    # Cleaning strips only the original text, so cleaning twice differs from
    # cleaning once by the edge spaces alone.
    again = log_rows(spark, [{"note": c} for c in clean])
    assert [r["clean"] for r in normalize_notes(again).orderBy("note_id").collect()] == [c.strip(" ") for c in clean]


# A week of notes made up for the tests, with its hand-derived daily values.
WEEK = [
    "หลับ 7 ชั่วโมง เดิน 4200 ก้าว ลาเต้ 1 แก้ว จอ 45 นาที น้ำ 900 ml โยคะ 15 นาที",
    "short night: sleep 4.5 h; steps 3100; beer 1 drink",
    "workout 40 mins, water 2.2 l, coffee 2 cups",
    "sleep 8 hrs, steps 12000, screen 90 mins",
    "นอน 6.5 ชม. ขนม",
    "wine 2 drinks and junk food, sleep 5 h",
    "exercise 25 min, steps 7500, water 600 ml",
]
KEPT = [
    (7, 4200, 15, 1, 900, 45, 0, 0),
    (4.5, 3100, 0, 0, 0, 0, 1, 0),
    (0, 0, 40, 2, 2200, 0, 0, 0),
    (8, 12000, 0, 0, 0, 90, 0, 0),
    (6.5, 0, 0, 0, 0, 0, 0, 1),
    (5, 0, 0, 0, 0, 0, 2, 1),
    (0, 7500, 25, 0, 600, 0, 0, 0),
]
# Without vowel and tone marks the first note's keywords or units are lost.
AS_CODED = [(0, 0, 0, 0, 0, 0, 0, 0), *KEPT[1:]]


@pytest.mark.parametrize("keep_marks,expected", [(True, KEPT), (False, AS_CODED)])
def test_sample_week_daily_values(spark, keep_marks, expected):
    log = log_rows(spark, [{"note": n, "date": f"2025-08-{17 + i}"} for i, n in enumerate(WEEK)])
    rows = daily_values(log, keep_marks=keep_marks).orderBy("date").collect()
    got = [tuple(r[c] for c in COLS) for r in rows]
    assert got == [tuple(float(v) if i < 7 else v for i, v in enumerate(e)) for e in expected]


def test_text_of_keywords_without_numbers_is_read_in_linear_time(spark):
    log = log_rows(spark, [{"note": "water " * 170_000 + "3 l"}, {"note": "water or coffee, coffee 2 cups"}])
    start = time.monotonic()
    rows = extract_metrics(merge_note_revisions(log)).orderBy("note_id").collect()
    assert time.monotonic() - start < 60
    assert [r["water_ml"] for r in rows] == [3000.0, None]
    assert [r["coffee_cups"] for r in rows] == [0.0, 2.0]
