"""The source audit against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from daylog.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_audit(docs, min_documents, top):
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        seen[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    rows = set()
    for lang, documents in seen.items():
        kept = [t for t, n in documents.items() if n >= min_documents]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s, p in own.items():
            pairs = {o: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for o, q in own.items() if o != s}
            terms = {t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t]) for t in kept if groups[s][t] and p[t] > whole[t]}
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
                rows |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return rows


@pytest.mark.parametrize("slice_bits", [12, 2])
def test_audit_equals_plain_counts(spark, monkeypatch, slice_bits):
    monkeypatch.setattr(divergence, "SLICE_BITS", slice_bits)
    rng = random.Random(1)
    words = [*"abcdefghij", "Zeta", "zeta", "Äpfel", "äpfel", "naïve", "日本", "x1y", "it's", " "]
    docs = [
        (rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", "É", None]), " ".join(rng.choices(words, k=rng.randrange(30))))
        for _ in range(300)
    ]
    docs += [("fr", "s1", None), ("fr", "s2", "rare words"), ("fr", "s2", ""), ("it", "s1", "12 34"), ("en", "silent", "7")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, n int").repartition(5)
    found = divergence.audit_sources(frame, min_documents=10, top_terms=4).collect()
    assert {tuple(r) for r in found} == plain_audit(docs, 10, 4)
    assert len(found) == len(set(found))


def test_counts_passed_on_early_add_up(monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 3)
    batch = pa.record_batch({"lang": ["en", "en"], "source": ["s", "s"], "text": ["a b a", "B c!"]})
    totals = Counter()
    for part in divergence.term_counts(iter([batch, batch])):
        for row in part.to_pylist():
            totals.update({(row["term"], "n"): row["n"], (row["term"], "documents"): row["documents"]})
    assert {t: totals[t, "n"] for t in (b"a", b"b", b"c", b"")} == {b"a": 4, b"b": 4, b"c": 2, b"": 0}
    assert totals[b"b", "documents"] == totals[b"", "documents"] == 4


def test_shares_stay_exact_for_large_counts(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(divergence.share(F.lit(10**15), F.lit(3 * 10**15), F.lit(7)).alias("p")).first()
    assert row["p"] == 1 + 10**9 * (10**15 + 2) // (3 * 10**15 + 14)


def test_an_empty_table_has_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
