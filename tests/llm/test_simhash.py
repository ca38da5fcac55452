"""SimHash fingerprints and components against comparisons of all pairs."""

import random

import numpy as np
import xxhash

from daylog.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The lowest place reachable from each over links of at most two bits."""
    names = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and names[i] != names[j]:
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = [new if n == old else n for n in names]
    return names


def test_fingerprints():
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "One Two", "É x y A\tB\x0bC\x1cD", "a b c d " * 40_000]
    texts += [" ".join(rng.choice("abcdefÄ") for _ in range(rng.randrange(60))) for _ in range(200)]
    assert [simhash.simhash((t or "").encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_bucket_links_reach_whole_components(monkeypatch):
    monkeypatch.setattr(simhash, "LANES", 50)
    rng = random.Random(2)
    prints = sorted({rng.randrange(1 << 9) << 50 for _ in range(180)} | {rng.randrange(1 << 16) for _ in range(200)})
    joined = list(range(len(prints)))
    for a, b in simhash.bucket_links(np.array(prints, np.uint64).view(np.int64)):
        joined = [joined[a] if n == joined[b] else n for n in joined]
    wanted = components(prints)
    assert len(set(zip(joined, wanted))) == len(set(joined)) == len(set(wanted))


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(400)}" for _ in range(1500)]
    texts = [None, "", "short", "short", "Short"]
    for _ in range(150):
        changed = list(base)
        for _ in range(rng.choice([0, 1, 3, 30])):
            changed[rng.randrange(len(base))] = f"x{rng.randrange(9999)}"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i + 10, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_components(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert len(set(prints)) > 20
    assert found == {i + 10: (f"{p:016x}", c + 10) for i, (p, c) in enumerate(zip(prints, components(prints)))}
    assert simhash.simhash_components(docs.limit(0)).count() == 0
    assert simhash.simhash_components(docs.union(docs)).count() == 2 * len(texts)
