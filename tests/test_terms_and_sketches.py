"""Extra terms, candidate terms and the sketch-based reports."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from daylog import jobs
from daylog.functions.rules import BUILTIN_RULES, ExtraTerm, extend_rules
from daylog.operators.extract import extract_metrics, rules_with_extra_terms
from daylog.operators.terms import candidate_terms
from daylog.sources.notes_log import merge_note_revisions
from tests.notes_factory import log_rows

TERMS_SCHEMA = "term_id bigint, metric string, role string, term string, factor double, added_at timestamp, retired_at timestamp"


def _terms(spark, rows):
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, m, r, term, f, t, ret) for i, (m, r, term, f, ret) in enumerate(rows)], TERMS_SCHEMA)


def _extract(spark, notes, rules):
    log = log_rows(spark, [{"note": n, "date": "2025-01-01"} for n in notes])
    return [r.asDict() for r in extract_metrics(merge_note_revisions(log), rules).orderBy("note_id").collect()]


def test_extra_terms_extend_the_rules(spark):
    terms = _terms(
        spark,
        [
            ("sleep", "keyword", " Slept ", None, None),
            ("sleep", "unit", "hours", 1.0, None),
            ("water", "unit", "ลิตร", 1000.0, None),
            ("water", "unit", "glass", 250.0, None),
            ("screen", "keyword", "PHONE", None, None),
            ("screen", "keyword", "phone", None, None),
            ("alcohol", "unit", "cans", 1.0, None),
            ("alcohol", "keyword", "cocktail", None, dt.datetime(2025, 2, 1)),
            ("junk", "cue", "fries ", None, None),
        ],
    )
    rules = rules_with_extra_terms(terms)
    rows = _extract(
        spark,
        [
            "slept 7 hours",
            "water 2 ลิตร",
            "water 3 glass",
            "phone 2 h",
            "beer 2 cans beer 1 drink",
            "cocktail 3 drinks",
            "fries",
        ],
        rules,
    )
    assert rows[0]["sleep_hours"] == 7.0
    assert rows[1]["water_ml"] == 2000.0
    assert rows[2]["water_ml"] == 750.0
    assert rows[3]["screen_time_min"] == 120.0
    assert rows[4]["alcohol_units"] == 3.0
    assert rows[5]["alcohol_units"] == 0.0  # retired keyword
    assert rows[6]["junk_food"] == 1


def test_no_active_terms_equals_builtin(spark, small_dir):
    terms = _terms(spark, [("sleep", "keyword", "nap", None, dt.datetime(2025, 1, 2))])
    rules = rules_with_extra_terms(terms)
    log = spark.read.parquet(f"{small_dir}/notes.parquet")
    a = extract_metrics(merge_note_revisions(log), rules)
    b = jobs.extract_metrics(spark, small_dir)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_repeated_terms_count_once():
    once = extend_rules(BUILTIN_RULES, [ExtraTerm("exercise", "keyword", "yoga")])
    twice = extend_rules(BUILTIN_RULES, [ExtraTerm("exercise", "keyword", "yoga"), ExtraTerm("exercise", "keyword", " YOGA")])
    assert once == twice


def test_candidate_terms_find_unread_phrases(spark):
    log = log_rows(
        spark,
        [{"note": "meditated 10 min, 8000 steps", "date": "2025-01-01", "user_id": u} for u in (1, 2, 3)]
        + [{"note": "sleep 7 h", "date": "2025-01-02"}],
    )
    got = {(r["role"], r["term"]): r["n_notes"] for r in candidate_terms(merge_note_revisions(log), BUILTIN_RULES).collect()}
    assert got[("keyword", "meditated")] == 3
    assert got[("unit", "steps")] == 3
    assert ("keyword", "sleep") not in got


def _exact(tables_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW notes AS SELECT * FROM read_parquet('{tables_dir}/notes.parquet')")
    return con.execute(sql).fetchall()


CURRENT = """WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM notes)
  QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY revision DESC) = 1 AND NOT is_deleted)"""


def test_daily_active_users_error_bound(spark, small_dir):
    exact = dict(_exact(small_dir, CURRENT + " SELECT entry_date, count(DISTINCT user_id) FROM cur "
                                             "WHERE entry_date IS NOT NULL GROUP BY 1"))
    got = {r["entry_date"]: r["active_users"] for r in jobs.approx_daily_active_users(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_sleep_quantiles_rank_bound(spark, small_dir):
    feats = jobs.daily_features(spark, small_dir).select("date", "sleep_hours").toPandas()
    got = jobs.approx_sleep_quantiles(spark, small_dir).toPandas().set_index("date")
    for day, grp in feats.groupby("date"):
        values = sorted(grp["sleep_hours"])
        n = len(values)
        assert got.loc[day, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got.loc[day, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_terms_counts(spark, small_dir):
    got = jobs.approx_top_terms(spark, small_dir).collect()
    assert len(got) == 50
    tokens = (
        jobs.normalize_notes(spark, small_dir)
        .select(F.explode(F.split("clean", " ")).alias("t"))
        .where((F.col("t") != "") & ~F.col("t").rlike("[0-9]"))
        .groupBy("t")
        .count()
    )
    exact = {r["t"]: r["count"] for r in tokens.collect()}
    for r in got:
        assert r["est_count"] == exact[r["token"]]
    kth = sorted(exact.values(), reverse=True)[49]
    assert min(r["est_count"] for r in got) == kth
