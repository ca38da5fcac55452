"""CSV upload import against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import duckdb
import pytest

from daylog.sources.uploads import import_csv_uploads, upload_rejects
from tests.conftest import tables

UPLOAD_SCHEMA = "upload_id bigint, user_id bigint, uploaded_at timestamp, file_name string, body binary"


def brute_force(files):
    acc, rej = [], []
    for uid, user, body in files:
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            rej.append((uid, 0, "not_utf8"))
            continue
        text = text[1:] if text.startswith("﻿") else text
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r and not (len(r) == 1 and not r[0].strip())]
        hdr = [h.strip().lower() for h in recs[0]] if recs else []
        if "date" not in hdr or "note" not in hdr:
            rej.append((uid, 0, "bad_header"))
            continue
        for i, r in enumerate(recs[1:], 1):
            if len(r) != len(hdr):
                rej.append((uid, i, "field_count"))
                continue
            d = r[hdr.index("date")].strip()
            try:
                day = dt.date.fromisoformat(d) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) else None
            except ValueError:
                day = None
            if day is None:
                rej.append((uid, i, "bad_date"))
                continue
            label = r[hdr.index("wellbeing")].strip() if "wellbeing" in hdr else ""
            acc.append((uid, i, day, r[hdr.index("note")], label or None))
    return sorted(acc), sorted(rej)


def run(spark, df):
    acc = sorted((r.upload_id, r.record_no, r.entry_date, r.note, r.label) for r in import_csv_uploads(df).collect())
    rej = sorted((r.upload_id, r.record_no, r.reason) for r in upload_rejects(df).collect())
    return acc, rej


# Made-up upload files covering quoting, line ends, headers and bad bytes.
EDGE_FILES = [
    (1, 7, b'date,note,wellbeing\r\n2025-01-01,"a, ""quoted"" note",70\r\n2025-01-02,plain,\r\n'),
    (2, 7, b'\xef\xbb\xbf Note ,DATE,tags\n"multi\nline",2025-01-03,x\n\n,2025-01-04,y'),
    (3, 7, b'date,note\n2025-02-30,bad day\n2025-2-3,unpadded\n 2025-03-01 ,leading blank\n2025-03-02,a,extra'),
    (4, 7, b'\xe0\xb8\x99\xe0\xb8\xad\xe0\xb8\x99,x\n2025-01-01,thai header'),
    (5, 7, b'date,note\n2025-01-01,\xff\xfe broken'),
    (6, 7, b'date,note,wellbeing\n2025-01-05,"unterminated, 5\n2025-01-06,next,n/a'),
    (7, 7, b''),
    (8, 7, b'date,note,wellbeing\n2025-01-07,"x"y,1.5\n2025-01-08,ok,Good'),
]


def test_edge_files(spark):
    df = spark.createDataFrame([(u, us, dt.datetime(2025, 1, 1), "f.csv", b) for u, us, b in EDGE_FILES], UPLOAD_SCHEMA)
    assert run(spark, df) == brute_force(EDGE_FILES)
    labels = {(r.upload_id, r.record_no): (r.label, r.wellbeing) for r in import_csv_uploads(df).collect()}
    assert labels[(1, 1)] == ("70", 70.0)
    assert labels[(8, 2)] == ("Good", None)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_brute_force_on_tables(spark, which):
    path = f"{tables(which)}/uploads.parquet"
    files = duckdb.sql(f"SELECT upload_id, user_id, body FROM read_parquet('{path}')").fetchall()
    assert run(spark, spark.read.parquet(path)) == brute_force(files)
