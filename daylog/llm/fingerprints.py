"""Order-independent fingerprints of documents that add up.

Each paragraph (a line of the text) is cut into its sentences, and sentences of more than
`LONGEST_PART` characters into parts. Each of these is hashed to a wide vector of `LANES`
bits, and a document's fingerprint is the sum of the vectors, every lane modulo 2^31,
plus the number of parts modulo 2^62. Documents with the same paragraphs in any order
have equal fingerprints; inserting or deleting a paragraph adds or subtracts its sum,
without reading the rest. Read as random signs, two sums also estimate how much of their
text two documents share, whether they have many lines or one.

All work happens inside the row with built-in functions and needs no shuffle.

Defined results: a null text is treated as an empty one, which has one empty
part. Equal rows have equal fingerprints. An input column named `fingerprint`
is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 256
LANE_MODULUS = 1 << 31
# A long holds two lanes of 31 bits, each below one free bit that takes the carry.
PAIR_MASK = ((LANE_MODULUS - 1) << 32) | (LANE_MODULUS - 1)
ONES = (1 << 32) | 1
WORDS = LANES // 64
LONGEST_PART = 160
# Line breaks, spaces after the end of a sentence, and every place so many characters after the last cut.
PART_BORDER = rf"\n|(?<=[.!?]) |(?<=\G.{{{LONGEST_PART}}})"


def hash_with(seed: int) -> Callable[[Column], Column]:
    """64 bits of a part's vector; the seeds 0 to `WORDS` - 1 give them all."""
    return lambda paragraph: F.xxhash64(F.lit(seed), paragraph)


def fingerprint_sums(text: Column) -> Column:
    """The fingerprint as an array: the number of parts, then two lanes in each long."""

    def lanes(paragraphs: Column) -> Column:
        def summed(hashes: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.lit(31)),
                lambda shift: F.aggregate(
                    hashes,
                    F.lit(0).cast("long"),
                    lambda total, bits: (
                        total + F.call_function("shiftrightunsigned", bits, shift).bitwiseAND(F.lit(ONES))
                    ).bitwiseAND(F.lit(PAIR_MASK)),
                ),
            )

        vectors = [F.transform(paragraphs, hash_with(i)) for i in range(WORDS)]
        return F.flatten(
            F.concat(
                F.array(F.array(F.size(paragraphs).cast("long"))),
                F.transform(F.array(*vectors), summed),
            )
        )

    return F.get(F.transform(F.array(F.split(F.coalesce(text, F.lit("")), PART_BORDER)), lanes), F.lit(0))


def add_sums(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both documents together."""
    return F.zip_with(
        a, b, lambda x, y: (x + y).bitwiseAND(F.lit(PAIR_MASK))
    )


def subtract_sums(a: Column, b: Column) -> Column:
    """Fingerprint of document `a` without the paragraphs of `b`, all of which it must contain."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(PAIR_MASK)))


def as_text(sums: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each long."""
    return F.array_join(F.transform(sums, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common parts of two fingerprints, 0 to 1; 1 if they are equal.

    With signs of +1 and -1 for the bits, the product of two sums has the number of
    common parts as its mean. It is divided by the geometric mean of the two
    documents' own products; the standard error is about 1 / sqrt(LANES).
    """

    def signed(sums: Column) -> Column:
        count = F.get(sums, F.lit(0))
        pairs = F.slice(sums, 2, LANES // 2)
        high = F.transform(pairs, lambda x: (F.shiftright(x, 32) * 2 - count).cast("double"))
        low = F.transform(pairs, lambda x: (x.bitwiseAND(F.lit(LANE_MODULUS - 1)) * 2 - count).cast("double"))
        return F.concat(high, low)

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def compare(both: Column) -> Column:
        x, y = both["x"], both["y"]
        norm = F.sqrt(product(x, x) * product(y, y))
        return F.when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(x, y) / norm))).otherwise(0.0)

    both = F.struct(signed(a).alias("x"), signed(b).alias("y"))
    return F.when(a == b, F.lit(1.0)).otherwise(F.get(F.transform(F.array(both), compare), F.lit(0)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """`docs` with the fingerprint of each whole text, as text."""
    return docs.withColumn("fingerprint", as_text(fingerprint_sums(F.col("text"))))
