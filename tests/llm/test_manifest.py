"""The Merkle manifest against trees built one level at a time in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from daylog.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_levels(leaves):
    """The root, and each leaf's siblings from left to right and level by level."""
    proofs, places, nodes = [""] * len(leaves), list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % 8
            proofs[i] += "".join(n for j, n in enumerate(nodes[first : first + 8], first) if j != place)
        places = [p // 8 for p in places]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    """{leaf: (subroot, root, proof digest)} for rows of (group, key, leaf)."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in groups:
        own = sorted(((k is not None, k, leaf) for group, k, leaf in rows if group == g), key=lambda r: (r[0], r[1] or 0, r[2]))
        leaves = [leaf for _, _, leaf in own]
        trees[g] = (leaves, *tree_by_levels(leaves))
    root, upper = tree_by_levels([trees[g][1] for g in groups])
    return {
        leaf: (subroot, root, sha(proof + above))
        for (leaves, subroot, proofs), above in zip(trees.values(), upper)
        for leaf, proof in zip(leaves, proofs)
    }


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 64, 65, 513, 4096])
def test_witnesses_grow_with_appended_leaves(n):
    leaves = [sha(str(i)) for i in range(n)]
    tree = manifest.Witnesses()
    for leaf in leaves:
        tree.append(leaf)
    root, proofs = tree_by_levels(leaves)
    assert tree.finish(whole_tree=True) == root
    assert ["".join(map("".join, zip(*sides))) for sides in zip(tree.before, tree.after)] == proofs


@pytest.mark.parametrize("sizes", [[1], [4096, 4097, 8200, 3, 1, 1, 1, 65, 8, 9]])
def test_proofs_equal_a_tree_built_by_levels(spark, sizes):
    names = [None, "", "en", "é", "z", "Z", "de", "a b", "ü", "fr"]
    rows = [(names[g], k * 7, sha(f"{g}/{k}")) for g, size in enumerate(sizes) for k in range(size)]
    leaves = spark.createDataFrame(rows, "lang string, id long, leaf string").repartition(3)
    proofs = manifest.build_manifest(leaves, group="lang", key="id")
    proof = manifest.witness_digest(F.col("before"), F.col("after"))
    valid = manifest.folded_root(F.col("leaf"), F.col("before"), F.col("after")) == F.col("root")
    found = proofs.select("leaf", "subroot", "root", proof, valid).collect()
    assert {r[0]: tuple(r[1:4]) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r[4] for r in found)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "en", None), (2, "en", ""), (3, "en", "-")]
    docs = spark.createDataFrame(rows, "id long, lang string, text string")
    leaves = docs.withColumn("leaf", manifest.leaf_digest(F.col("id"), F.col("text"))).withColumn("root", F.lit("clash"))
    found = manifest.build_manifest(leaves, group="lang", key="id").collect()
    assert len(found) == 5 and len({r["leaf"] for r in found}) == 4
    assert {r["root"] for r in found} == {next(iter(expected([(r["lang"], r["id"], r["leaf"]) for r in found]).values()))[1]}
    assert leaves.where("id = 3").first()["leaf"] == sha("1:31:-")
    assert leaves.where("id is null").first()["leaf"] == sha("--")
    assert manifest.build_manifest(leaves.limit(0), group="lang", key="id").count() == 0


def test_an_altered_leaf_misses_the_root(spark):
    leaves = spark.createDataFrame([("en", i, sha(str(i))) for i in range(20)], "lang string, id long, leaf string")
    other = F.when(F.col("id") == 7, F.sha2(F.lit("altered"), 256)).otherwise(F.col("leaf"))
    proofs = manifest.build_manifest(leaves, group="lang", key="id")
    valid = manifest.folded_root(other, F.col("before"), F.col("after")) == F.col("root")
    assert [r["id"] for r in proofs.where(~valid).collect()] == [7]
