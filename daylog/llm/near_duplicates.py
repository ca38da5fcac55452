"""Near-duplicate documents by BagMinHash signatures, banding and verified overlap.

Documents are compared by their runs of five words, counted with repetition; two
texts are near duplicates at a weighted Jaccard similarity of `SIMILARITY` or more.
Classes are the connected groups of near duplicates.

Equal texts become one text first. BagMinHash signatures of the distinct texts are cut
into bands, and texts that agree in a band share a bucket. First every member is
compared with two leaders, the text with the most neighbours over all bands, which is
the one closest to the common original, and one drawn by hash. Members that no leader
of the bucket reached then form a bucket of their own and are compared with new
leaders, for `PASSES` passes. That joins most copies at little cost. Where a bucket
still holds several classes, all its members outside the largest class are compared
with all others, block by block. Only comparisons of the exact counts make a link.
Links are contracted to classes by repeated grouping.

Defined results: a null text is treated as empty, and all texts without words in the
same spelling are one class. A document without copies is a class of its own. A class
is named by its lowest doc_id (null if it has none). Repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylog.llm.cluster import ship_package, stored
from daylog.llm.word_hashes import BASE, GOLDEN, mixed, word_hashes

SIMILARITY = 0.8
PASSES = 2

SHINGLE = 5
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS

# A block of texts to compare has about so many items, and at most about so many texts.
BLOCK_ITEMS, BLOCK_TEXTS = 1 << 17, 512
# Distinct items that are compared at once.
BLOCK_WIDTH = 2048


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of five words, with their counts; a shorter text is one run."""
    if not len(words):
        return words, np.zeros(0, np.int64)
    width = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = mixed(runs + GOLDEN) ^ words[i : len(words) - width + 1 + i]
    return np.unique(mixed(runs), return_counts=True)


def signature(items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """BagMinHash signature of a weighted set: two are equal in a register with the probability of their weighted Jaccard similarity.

    The axis of weights is cut into blocks [0, 1), [1, 2), [2, 4), [4, 8) and so on. Each
    item has a Poisson process in every block it reaches, as dense as the block is long,
    whose points carry a time, a register and a weight. A register keeps the earliest
    point whose weight lies below the item's. Points come in the order of time, so
    processes later than every register stop.
    """
    levels = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    row = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    length = np.maximum(low, 1.0)
    weight = weights[row].astype(float)
    seeds = mixed(items[row] + level.astype(np.uint64) * BASE)
    times, drawn = np.zeros(len(row)), 0
    registers = np.full(REGISTERS, np.inf)
    count = max(1, -(-8 * REGISTERS // len(row)))
    while len(seeds):
        numbers = np.arange(2 * drawn + 1, 2 * (drawn + count) + 1, dtype=np.uint64) * GOLDEN
        random = mixed(seeds[:, None] + numbers[None, :])
        waits = -np.log(((random[:, ::2] >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / length[:, None]
        points = times[:, None] + np.cumsum(waits, axis=1)
        second = random[:, 1::2]
        places = low[:, None] + length[:, None] * (second & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32
        valid = places < weight[:, None]
        np.minimum.at(registers, ((second >> np.uint64(32)) % np.uint64(REGISTERS))[valid].astype(np.int64), points[valid])
        times, drawn, count = points[:, -1], drawn + count, 1 if len(seeds) > REGISTERS else 16
        active = times < registers.max()
        seeds, times, length, low, weight = seeds[active], times[active], length[active], low[active], weight[active]
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    bits = registers.view(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys + GOLDEN) ^ bits[:, i]
    return mixed(keys).view(np.int64)


def overlap_items(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A weighted set as plain numbers, one for each repetition, so that common numbers count the overlap."""
    first = np.repeat(np.cumsum(counts) - counts, counts)
    repetition = (np.arange(len(first)) - first).astype(np.uint64)
    return (mixed(np.repeat(items, counts) + repetition * GOLDEN) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def text_bands(words: np.ndarray) -> np.ndarray:
    return band_keys(signature(*shingles(words))) if len(words) else np.zeros(0, np.int64)


def text_items(words: np.ndarray) -> np.ndarray:
    return overlap_items(*shingles(words))


def over_words(work: Callable[[np.ndarray], np.ndarray], kind: pa.DataType, sql_type: str) -> Callable[[Column], Column]:
    """A column function that applies `work` to the word hashes of each text."""

    @F.arrow_udf(f"array<{sql_type}>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [work(word_hashes(np.frombuffer((t.as_py() or "").encode(), np.uint8))) for t in texts]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            values = np.concatenate([*rows, np.zeros(0, kind.to_pandas_dtype())])
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))

    return apply


def bucket_leaders(buckets: DataFrame) -> DataFrame:
    """Two leaders (band, leader) for every bucket of (band, text_id, neighbours) with several texts."""
    central = F.max(F.struct("neighbours", "text_id"))
    drawn = F.max(F.struct(F.xxhash64("band", "text_id"), "text_id"))
    return (
        buckets.groupBy("band")
        .agg(central.alias("central"), drawn.alias("drawn"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("band", F.explode(F.array_distinct(F.array("central.text_id", "drawn.text_id"))).alias("leader"))
    )


def verified_links(buckets: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the buckets' members and leaders whose exact similarity suffices."""
    pairs = (
        buckets.select("band", "text_id")
        .join(bucket_leaders(buckets), "band")
        .where("text_id <> leader")
        .select("leader", "text_id")
        .distinct()
    )
    led = pairs.join(items.select(F.col("text_id").alias("leader"), F.col("items").alias("leader_items")), "leader")
    both = led.join(items, "text_id")
    common = F.size(F.array_intersect("items", "leader_items"))
    close = common >= F.lit(similarity) * (F.size("items") + F.size("leader_items") - common)
    return both.where(close).select(F.col("text_id").alias("a"), F.col("leader").alias("b"))


def nearest_groups(items: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Compares all texts with each other; the first text of the connected group of each.

    `items` has the items of all texts one after the other, `sizes` their numbers.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    column = np.unique(items, return_inverse=True)[1]
    repeated = np.bincount(column) > 1
    rows, column = rows[repeated[column]], (np.cumsum(repeated) - 1)[column[repeated[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sizes), len(sizes)))
    for start in range(0, int(repeated.sum()), BLOCK_WIDTH):
        part = slice(*np.searchsorted(column, [start, start + BLOCK_WIDTH]))
        has = np.zeros((len(sizes), BLOCK_WIDTH), np.float32)
        has[rows[part], column[part] - start] = 1
        common += has @ has.T
    close = common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(close, True)
    groups = np.arange(len(sizes))
    while True:
        lower = np.where(close, groups[None, :], len(sizes)).min(axis=1)
        if (lower == groups).all():
            return groups
        groups = lower


def remaining_links(buckets: DataFrame, roots: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all near duplicates which share a bucket but not yet a root.

    The largest class of a bucket and its other members are dealt into blocks. Each
    block of the others meets every other block of the bucket in one group, where all
    texts are compared. Two leaders have already settled buckets of two texts.
    """
    weighed = items.select("text_id", F.greatest(F.size("items"), F.lit(BLOCK_ITEMS // BLOCK_TEXTS)).alias("weight"))
    known = buckets.join(roots, "text_id", "left").select("band", "text_id", F.coalesce("root", "text_id").alias("root"))
    classes = known.join(weighed, "text_id").groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"))
    largest = F.max(F.struct("n", "root", "weight"))
    several = (
        classes.groupBy("band")
        .agg(largest.alias("top"), F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("classes"))
        .where("classes > 1 and n > 2")
        .select(
            "band",
            F.col("top.root").alias("top"),
            F.ceil(F.col("top.weight") / BLOCK_ITEMS).alias("n_top"),
            F.ceil((F.col("weight") - F.col("top.weight")) / BLOCK_ITEMS).alias("n_others"),
        )
    )
    drawn = F.xxhash64("text_id")
    in_top = F.col("root") == F.col("top")
    block = F.when(in_top, F.pmod(drawn, "n_top")).otherwise(F.col("n_top") + F.pmod(drawn, "n_others"))
    first_met = F.when(in_top, F.col("n_top")).otherwise(F.lit(0).cast("long"))
    dealt = (
        known.join(several, "band")
        .withColumn("block", block)
        .withColumn("met", F.explode(F.sequence(first_met, F.col("n_top") + F.col("n_others") - 1)))
        .where("block <> met")
        .select("band", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "text_id")
    )

    def compare(group: pa.Table) -> pa.Table:
        lists = group["items"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        groups = nearest_groups(lists.flatten().to_numpy(), sizes, similarity)
        linked = np.flatnonzero(groups != np.arange(len(groups)))
        ids = group["text_id"]
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(groups[linked]))})

    return dealt.join(items, "text_id").groupBy("band", "low", "high").applyInArrow(compare, "a binary, b binary").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Rows (text_id, root) for every text with a link; connected texts have one root, the lowest of them.

    Each round maps every text to its lowest neighbour and contracts the links, which
    at least halves the texts that are left.
    """
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "near-duplicates")
        steps.append(step)
        links = stored(
            links.join(step.withColumnRenamed("to", "from_a"), "a")
            .join(step.select(F.col("a").alias("b"), F.col("to").alias("from_b")), "b")
            .where("from_a <> from_b")
            .select(F.col("from_a").alias("a"), F.col("from_b").alias("b"))
            .distinct(),
            "near-duplicates",
        )
    if not steps:
        return links.select(F.col("a").alias("text_id"), F.col("b").alias("root"))
    roots = steps[0].select(F.col("a").alias("text_id"), F.col("to").alias("root"))
    for step in steps[1:]:
        roots = roots.join(step.select(F.col("a").alias("root"), "to"), "root", "left").select(
            "text_id", F.coalesce("to", "root").alias("root")
        )
    return stored(roots, "near-duplicates")


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, text_id, class_id) for every row of `docs`; near duplicates share the class_id.

    `text_id` identifies the exact text.
    """
    ship_package(docs.sparkSession)
    bands = over_words(text_bands, pa.int64(), "bigint")
    signed = stored(
        docs.select("doc_id", text_key(F.col("text")).alias("text_id"), bands(F.col("text")).alias("bands")),
        "near-duplicates",
    )
    members = signed.select("text_id", F.explode("bands").alias("band")).distinct()
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = members.join(sizes, "band")
    neighbours = shared.groupBy("text_id").agg(F.sum("n").alias("neighbours"))
    buckets = stored(shared.select("band", "text_id").join(neighbours, "text_id"), "near-duplicates")

    candidates = buckets.select("text_id").distinct()
    texts = docs.select(text_key(F.col("text")).alias("text_id"), "text").join(candidates, "text_id", "left_semi")
    items = over_words(text_items, pa.int32(), "int")
    items = stored(
        texts.dropDuplicates(["text_id"]).select("text_id", items(F.col("text")).alias("items")), "near-duplicates"
    )

    links = stored(verified_links(buckets, items, similarity), "near-duplicates")
    roots = connected(links)
    unled = buckets
    for _ in range(1, PASSES):
        known = unled.join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
        led = known.groupBy("band").agg(F.max(F.struct("neighbours", "text_id", "root")).alias("top"))
        unled = stored(
            known.join(led, "band").where("root <> top.root").select("band", "text_id", "neighbours"),
            "near-duplicates",
        )
        links = links.union(stored(verified_links(unled, items, similarity), "near-duplicates"))
        roots = connected(links)
    links = links.union(stored(remaining_links(buckets, roots, items, similarity), "near-duplicates"))
    roots = connected(links)

    classed = signed.select("doc_id", "text_id").join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    names = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classed.join(names, "root").select("doc_id", "text_id", "class_id")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with one row of every class of near duplicates: of its lowest doc_id, and text_id if that repeats."""
    classes = near_duplicate_classes(docs, similarity)
    chosen = classes.groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("text_id")).alias("nameless")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("first")
    )
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("row_text"))
    kept = rows.join(
        chosen.select("first.doc_id", "first.text_id"),
        (F.col("row_text") == F.col("text_id")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")),
        "left_semi",
    )
    return kept.dropDuplicates(["row_text"]).select("row.*")
