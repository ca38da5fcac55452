"""Mixing sources to target weights with whole copies of documents.

Every source gets a target number of words by its weight, at most `max_copies`
times what it has; what it cannot use goes to the others by weight. All documents
of a source then deserve the same fractional number of copies. Pivotal rounding
makes the copies whole without moving the total: two documents with fractional
parts trade words at random until one of them has a whole number, and the other
goes on to trade with the next. Folding starts in small groups; what is left of
each group meets in groups of the next level, and so on up a tree, so no source,
however large, is ever gathered in one task.

Chances come from hashes of the document ids and a seed, so reruns agree, also
after lost executors.

Defined results: a null text has no words and is never taken beyond size 0. A null
source is one source, ordered last. Rows equal in id, source and size count as one
unit: they get the same number of copies. The table of sources, one row each, is
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylog.llm.line_rules import words_of
from daylog.llm.cluster import stored

GROUP = 64


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: float = 2.0
) -> DataFrame:
    """Rows (source, source_size, n_units, target) from rows (source, size, n_rows).

    Sources in code point order, null last, take the weights in turn.
    """
    every = Window.partitionBy(F.lit(0))
    sources = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count(F.lit(1)).alias("n_units")
    )
    place = (F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)).withColumn(
        "most", F.col("source_size") * F.lit(float(max_copies))
    )
    # Sources fill up in the order of most / weight. The level is what a unit of weight
    # gets once all sources before the first that doesn't fill up have their most.
    fill = every.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(every) * F.lit(float(share))
    levels = weighted.withColumn("level", (total - before) / after)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every)
    return levels.withColumn("final", level).select(
        "source",
        "source_size",
        "n_units",
        F.coalesce(F.least("most", F.col("final") * F.col("weight")), F.col("most")).alias("target"),
    )


def chance(*parts: Column) -> Column:
    """A repeatable number in [0, 1) for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def trade(a: Column, b: Column, seed: int) -> Column:
    """Both units after moving words between them at random until one has a whole part.

    The move keeps the words of both together, and each one's expected part.
    """
    up = F.least((1 - a["part"]) * a["words"], b["part"] * b["words"])
    down = F.least(a["part"] * a["words"], (1 - b["part"]) * b["words"])
    rises = chance(F.lit(seed), a["key"], b["key"]) * (up + down) < down

    def moved(unit: Column, words: Column, rising: Column) -> Column:
        room = F.when(rising, (1 - unit["part"]) * unit["words"]).otherwise(unit["part"] * unit["words"])
        whole = F.when(rising, 1.0).otherwise(0.0)
        part = F.when(rising, unit["part"] + words / unit["words"]).otherwise(unit["part"] - words / unit["words"])
        return unit.withField("part", F.when(words >= room, whole).otherwise(part))

    words = F.when(rises, up).otherwise(down)
    return F.array(moved(a, words, rises), moved(b, words, ~rises))


def fold_group(units: Column, seed: int) -> Column:
    """Trades through a group of units: struct of `settled` units and the `open` one, if any."""

    def is_open(unit: Column) -> Column:
        return (unit["part"] > 0) & (unit["part"] < 1)

    none = F.filter(units, lambda u: F.lit(False))

    def step(state: Column, unit: Column) -> Column:
        pair = F.when(F.size(state["open"]) == 0, F.array(unit)).otherwise(trade(F.get(state["open"], F.lit(0)), unit, seed))
        return F.get(
            F.transform(
                F.array(pair),
                lambda p: F.struct(
                    F.concat(state["settled"], F.filter(p, lambda u: ~is_open(u))).alias("settled"),
                    F.filter(p, is_open).alias("open"),
                ),
            ),
            F.lit(0),
        )

    return F.aggregate(units, F.struct(none.alias("settled"), none.alias("open")), step)


def round_parts(units: DataFrame, largest: int, seed: int) -> DataFrame:
    """`units` (source, n_units, unit) with every unit's part rounded to 0 or 1.

    `largest` is the number of units of the largest source; it sets the tree's height.
    """
    settled, level = None, 0
    while True:
        groups = F.ceil(F.col("n_units") / float(GROUP ** (level + 1)))
        folded = stored(
            units.groupBy("source", "n_units", F.pmod(F.xxhash64(F.lit(seed + level), "unit.key"), groups).alias("group"))
            .agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select("source", "n_units", fold_group(F.col("units"), seed + level).alias("fold")),
            "mixing",
        )
        done = folded.select("source", F.explode("fold.settled").alias("unit"))
        settled = done if settled is None else settled.unionByName(done)
        units = folded.select("source", "n_units", F.explode("fold.open").alias("unit"))
        level += 1
        if GROUP**level >= largest:
            break
    last = units.select(
        "source",
        F.col("unit").withField(
            "part", (chance(F.lit(seed), F.col("unit.key")) < F.col("unit.part")).cast("double")
        ).alias("unit"),
    )
    return settled.unionByName(last)


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: float = 2.0, seed: int = 17
) -> DataFrame:
    """Copies of every document: rows (doc_id, source, size, n_rows, source_size, target, copies).

    `size` is the number of words; `n_rows` equal rows share one line of the plan.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
        .groupBy("doc_id", "source", "size")
        .agg(F.count(F.lit(1)).alias("n_rows")),
        "mixing",
    )
    targets = stored(source_targets(sizes, weights, share, max_copies), "mixing")
    largest = targets.agg(F.max("n_units")).first()[0] or 0
    deserved = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("whole", F.floor(deserved))
        .select(
            "source",
            "n_units",
            F.struct(
                F.xxhash64("doc_id", "size").alias("key"),
                (deserved - F.col("whole")).alias("part"),
                (F.col("size") * F.col("n_rows")).cast("double").alias("words"),
                "doc_id",
                "size",
                "n_rows",
                "source_size",
                "target",
                "whole",
            ).alias("unit"),
        )
    )
    trading = (F.col("unit.part") > 0) & (F.col("unit.words") > 0)
    rounded = round_parts(units.where(trading), largest, seed).unionByName(
        units.where(~trading).select("source", F.col("unit").withField("part", F.lit(0.0)).alias("unit"))
    )
    return rounded.select(
        "unit.doc_id",
        "source",
        "unit.size",
        "unit.n_rows",
        "unit.source_size",
        "unit.target",
        (F.col("unit.whole") + F.col("unit.part")).cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """`docs` with every row repeated as often as the mix takes it; rows not taken are gone."""
    plan = plan_mix(docs, **settings).select(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("size").alias("mix_size"), "copies"
    )
    row = docs.select(F.struct("*").alias("row"), F.size(words_of(F.col("text"))).cast("long").alias("row_size"))
    return (
        row.join(
            plan.where("copies > 0"),
            F.col("row.doc_id").eqNullSafe(F.col("mix_id"))
            & F.col("row.source").eqNullSafe(F.col("mix_source"))
            & (F.col("row_size") == F.col("mix_size")),
        )
        .select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
        .select("row.*")
    )
