"""Near duplicates by SimHash: fingerprints that differ in few bits, compared on vertical bit planes.

A document's fingerprint has 64 bits. Bit i is set if it is set in more than half the
hashes of the document's runs of three words. Documents whose fingerprints differ in at
most `RADIUS` bits are linked, and linked documents form components.

Equal fingerprints become one first. Two fingerprints that differ in two bits agree in at
least six of their eight bytes, so each fingerprint is filed under the 28 choices of six
bytes. Fingerprints in one bucket can differ only in the other two bytes, so that no
bucket ever holds more than 65,536 of them. In a bucket, the bits that differ are stored
as planes: one long number for each bit position, with one lane for each fingerprint. A
few bitwise operations then add up the distances of all lanes at once. A block of lanes
is abandoned as soon as all its distances exceed the radius.

Defined results: a null or blank text has no words and fingerprint zero, and is linked
like any other. A text of one or two words is one run. A component is named by its lowest
doc_id (null if it has none). Repeated rows stay repeated; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylog.llm.cluster import ship_package, stored
from daylog.llm.near_duplicates import connected

RUN = 3
SEED = 42
RADIUS = 2
LANES = 4096
# Runs whose bits are counted at once.
CHUNK = 1 << 16
# A fingerprint more frequent than one row in so many is joined apart from the others.
HOT_SHARE = 1000


def simhash(text: bytes) -> int:
    """The fingerprint of a text in UTF-8."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(RUN, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def simhashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [simhash(text.as_py() or b"") for text in texts.cast(pa.binary())]
        yield pa.array(np.array(found, np.uint64).view(np.int64))


class BitPlanes:
    """Fingerprints of one block, stored by bit position: lane i of plane j is bit j of fingerprint i."""

    def __init__(self, prints: np.ndarray) -> None:
        self.all_lanes = (1 << len(prints)) - 1
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(bits, axis=0, bitorder="little").T
        self.planes = [int.from_bytes(plane.tobytes(), "little") for plane in packed]

    def within(self, wanted: int, radius: int, lanes: int) -> int:
        """Those of `lanes` whose fingerprint differs from `wanted` in at most `radius` bits.

        The counters of all lanes are stored as planes too. They start so high that
        they overflow when a distance exceeds the radius.
        """
        width = radius.bit_length()
        start = (1 << width) - 1 - radius
        counters = [self.all_lanes if start >> i & 1 else 0 for i in range(width)]
        left = lanes
        for position, plane in enumerate(self.planes):
            carry = plane ^ self.all_lanes if wanted >> position & 1 else plane
            for i, counter in enumerate(counters):
                if not carry:
                    break
                counters[i], carry = counter ^ carry, counter & carry
            left &= ~carry
            if not left:
                break
        return left


def lanes_of(mask: int) -> Iterator[int]:
    while mask:
        lowest = mask & -mask
        yield lowest.bit_length() - 1
        mask ^= lowest


def bucket_links(prints: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Pairs of places in a bucket that join each of its components to a star."""
    blocks = [BitPlanes(prints[at : at + LANES]) for at in range(0, len(prints), LANES)]
    unseen = [block.all_lanes for block in blocks]
    values = prints.view(np.uint64).tolist()
    links = []
    for first in range(len(prints)):
        if not unseen[first // LANES] >> first % LANES & 1:
            continue
        unseen[first // LANES] ^= 1 << first % LANES
        reached = [first]
        while reached:
            wanted = values[reached.pop()]
            for i, block in enumerate(blocks):
                near = block.within(wanted, radius, unseen[i]) if unseen[i] else 0
                unseen[i] ^= near
                for lane in lanes_of(near):
                    reached.append(i * LANES + lane)
                    links.append((first, i * LANES + lane))
    return links


def linked_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the fingerprints of each bucket."""
    for batch in batches:
        pairs = [np.zeros((0, 2), np.int64)]
        for bucket in batch["members"]:
            prints = bucket.values.to_numpy()
            links = np.array(bucket_links(prints), np.int64).reshape(-1, 2)
            pairs.append(prints[links])
        a, b = np.concatenate(pairs).T
        yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})


def bucket_keys(fingerprint: Column) -> Column:
    """The fingerprint with two of its bytes cleared, for every choice of the two."""

    def cleared(number: int, places: tuple[int, ...]) -> Column:
        mask = sum(0xFF << 8 * place for place in places)
        mask = mask - (1 << 64) if mask >> 63 else mask
        return F.struct(F.lit(number).alias("choice"), fingerprint.bitwiseAND(F.lit(~mask)).alias("rest"))

    return F.array(*[cleared(i, places) for i, places in enumerate(combinations(range(8), RADIUS))])


def with_component(signed: DataFrame, names: DataFrame) -> DataFrame:
    """`signed` with the component_id of each fingerprint in `names`.

    At most `HOT_SHARE` fingerprints can each hold more than one row in `HOT_SHARE`;
    they are broadcast, so that no task has to take all rows of a frequent one.
    """
    hot = F.col("n") * HOT_SHARE > F.lit(signed.count())
    frequent = F.broadcast(names.where(hot).drop("n"))
    return signed.join(frequent, "print").unionByName(
        signed.join(frequent, "print", "left_anti").join(names.where(~hot).drop("n"), "print")
    )


def simhash_components(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for every row of `docs`; the fingerprint is in hexadecimal digits."""
    ship_package(docs.sparkSession)
    fingerprints = F.arrow_udf(simhashes, "bigint")
    signed = stored(docs.select("doc_id", fingerprints(F.col("text")).alias("print")), "simhash")
    distinct = stored(signed.groupBy("print").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("n")), "simhash")

    buckets = (
        distinct.select("print", F.explode(bucket_keys(F.col("print"))).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("print").alias("members"))
        .where(F.size("members") > 1)
    )
    links = stored(buckets.select("members").mapInArrow(linked_prints, "a long, b long").distinct(), "simhash")
    roots = connected(links).withColumnRenamed("text_id", "print")

    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    names = stored(rooted.join(lowest, "root").select("print", "n", "component_id"), "simhash")
    fingerprint = F.lpad(F.lower(F.hex("print")), 16, "0")
    return with_component(signed, names).select("doc_id", fingerprint.alias("fingerprint"), "component_id")
