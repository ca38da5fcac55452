"""Near duplicates, mixing, url rules, archives and the quality classifier on small tables made up here."""

import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daylog.llm import mixing, near_duplicates, quality, url_rules, warc
from daylog.session import new_work_dir

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(3)
    base = words(rng, 400)
    near = [*base[:200], "changed", *base[201:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(words(rng, 400)), None, "", "short text"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6}
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 6]


def template_family(rng, n_pairs):
    """Texts made up from one template: two of a pair differ in ten words of 500, other texts in fourteen."""
    template = words(rng, 504)

    def changed(text, slots):
        return [f"x{rng.randrange(10**9)}" if i % 5 == 0 and i // 5 in slots else w for i, w in enumerate(text)]

    texts = []
    for _ in range(n_pairs):
        slots = rng.sample(range(1, 100), 12)
        base = changed(template, slots[:2])
        texts += [changed(base, slots[2:7]), changed(base, slots[7:])]
    return texts


def classes_by_all_pairs(texts):
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    classes = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if len(a & b) >= 0.8 * len(a | b) and classes[i] != classes[j]:
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return dict(enumerate(classes))


@pytest.mark.parametrize(("n_pairs", "block_items"), [(10, 1 << 17), (150, 1 << 17), (150, 20_000)])
def test_near_duplicates_within_template_families(spark, monkeypatch, n_pairs, block_items):
    monkeypatch.setattr(near_duplicates, "BLOCK_ITEMS", block_items)
    texts = template_family(random.Random(8), n_pairs)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == classes_by_all_pairs(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def water_fill(sizes, weights, total, most):
    """Shares by weight, the excess over each limit shared again until there is none."""
    targets, open_ = {}, dict(weights)
    while open_:
        level = (total - sum(targets.values())) / sum(open_.values())
        full = [s for s in open_ if level * open_[s] > most * sizes[s]]
        if not full:
            return targets | {s: level * w for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            del open_[s]
    return targets


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "b"), (None, "one two", "c"), (None, "one two", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).collect()
    assert plan and sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs.repartition(7)).collect()))
    size, taken, target = {}, {}, {}
    for r in plan:
        size[r["source"]] = size.get(r["source"], 0) + r["size"] * r["n_rows"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["n_rows"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, "d": 5.0, None: 2.0}
    assert target == pytest.approx(water_fill(size, weights, 1.5 * sum(size.values()), 2.0))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] * r["n_rows"] for r in plan)


def test_longest_fitting_url_rule_decides(spark):
    urls = [
        "http://www.example.com/en/1", "https://m.example.com/en/1?x=/es/", "http://example.com/fr", "http://Example.NET/es/",
        "http://net/es/#a", "ftp://other.org/en/", "no url", "", None, None, "http://badexample.com/en/", "http://com",
    ]
    pages = spark.createDataFrame([(i // 2 * 2 if u is None else i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    rows = sorted(url_rules.judge_urls(pages, rules).collect())
    expected = []
    for page_id, url in pages.collect():
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
            host, slash, tail = rest.partition("/")
            host, path = host.lower(), slash + tail
        fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        expected.append((page_id, host, path, best and best[0] + best[1], best[2] if best else "allow"))
    assert [tuple(r) for r in rows] == sorted(expected, key=lambda x: x[0])


def test_archive_round_trip_and_pushdown(spark):
    htmls = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "x" * 200_000]
    pages = spark.createDataFrame([(i, f"http://h{i}/", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    path = new_work_dir(spark, "test-archive")
    warc.write_warc(pages, path)
    rows = {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    for i, html in enumerate(htmls):
        row, data = rows[f"<urn:page:{i}>"], (html or "").encode()
        revisit = {0: 1, 2: 3}.get(i)
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["record_type"] == ("response" if revisit is None else "revisit")
        assert row["refers_to"] == (None if revisit is None else f"<urn:page:{revisit}>")
        assert bytes(row["payload"]) == (data if revisit is None else b"")
    some = warc.read_warc(spark, path, payload=False).where("record_type = 'revisit' and target_uri like 'http://h0%'").collect()
    assert [(r["target_uri"], r["payload"]) for r in some] == [("http://h0/", None)]


def test_packed_features_are_read_back():
    for features in ([0], [0, 1, 65535, 65536, 131072, 262143]):
        assert quality.unpack_features(quality.pack_features(np.array(features))).tolist() == features


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        text = words(rng, 80)
        bad = i % 3 == 0
        if bad:
            text[rng.randrange(80)] = "awful"
            text = [w + "##" for w in text] if i % 2 else text
        # The column `label` of the documents must not be taken for the labels.
        rows.append((i, " ".join(text), "en", f"s{i % 5}", "x"))
        if i < 400:
            labels.append((i, 0 if bad else 1, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scored = quality.score_quality(docs, model).where("doc_id >= 400").collect()
    right = sum((r["quality_score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in scored)
    assert right >= 0.9 * len(scored)


def test_quality_learns_from_every_unlabelled_document(spark):
    rng = random.Random(4)
    ids = [r["id"] for r in spark.range(10_500).orderBy(F.xxhash64("id")).collect()]
    rows, labels = [], []
    for place, i in enumerate(ids):
        bad = place % 2 == 0
        text = [f"w{rng.randrange(50)}" for _ in range(8)] + (["####"] * 12 if bad else [])
        if bad and place >= 10_300:
            text.append("rotten")
        rows.append((i, " ".join(text), "xx" if bad else "en", "s"))
        if place < 4500:
            labels.append((i, 0 if bad else 1, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert model.content[quality.content_features(quality.plain_words("rotten"))[1]] < 0


def test_quality_training_copies_no_whole_feature_table():
    rng = np.random.default_rng(5)
    features = [np.unique(np.append(rng.integers(1, quality.WORD_FEATURES, 500), 0)) for _ in range(6000)]
    metadata = np.column_stack([rng.random((6000, quality.TEXT_FEATURES)), np.tile([20, 30], (6000, 1))])
    table = pa.table(
        {
            "chosen_id": np.arange(6000),
            "label": pa.array([float(i % 2) if i < 4000 else None for i in range(6000)], pa.float64()),
            "words": pa.array([quality.pack_features(f) for f in features], pa.binary()),
            "values": pa.array(list(metadata.astype(np.float32)), pa.list_(pa.float32())),
        }
    )
    tracemalloc.start()
    quality.co_train(*quality.training_rows(table))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(map(len, features))


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, None), (2, "text")], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert model is None
    assert quality.score_quality(docs, model).where(quality.is_kept()).count() == 2
