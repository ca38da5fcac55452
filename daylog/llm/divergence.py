"""Audit of how far the sources of a corpus differ in the words they use.

For every language, terms found in at least `MIN_DOCUMENTS` of its documents are kept.
Each source of the language gives every kept term a share, smoothed so that none is zero
and stated in whole billionths. Two sources differ by the sum of (p - q)^2 / (p + q)
over all kept terms, and a source stands out by the terms it uses more than its language.

Sources are compared as run-length columns. The vocabulary is ordered by the terms' counts
in all sources, which puts terms with equal counts beside each other. A source's counts
over that order are then few runs. For two sources, the boundaries of their runs are
merged, and each stretch between them counts with its length. The vocabulary is cut into
slices that are compared in separate tasks. All arithmetic is on whole numbers.

Defined results: a null text, language or source is read as an empty one. Sources without
terms take part like any other, with counts of zero. A language without kept terms has
differences of 0. Repeated rows count repeatedly, extra columns are ignored, and an empty
table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylog.llm.cluster import ship_package, stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Entries of the ordered vocabulary in one slice: a power of two, as its logarithm.
SLICE_BITS = 12
# Counts that a task keeps before it passes them on.
HELD_COUNTS = 400_000

# Letters and all bytes beyond ASCII make terms; A-Z become a-z and all other bytes blanks.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each source, added up over many documents.

    An empty term stands for the source itself, so that sources without terms are known.
    """
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            n = len(documents)
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * n, pa.string()),
                    "source": pa.array([source] * n, pa.string()),
                    "term": pa.array(list(documents), pa.binary()),
                    "n": pa.array([occurrences[term] for term in documents], pa.int64()),
                    "documents": pa.array(list(documents.values()), pa.int64()),
                }
            )
        found.clear()

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            occurrences, documents = found[lang, source]
            terms = text.as_py().translate(TERM_BYTES).split()
            occurrences.update(terms)
            documents.update({b"", *terms})
        if sum(len(documents) for _, documents in found.values()) > HELD_COUNTS:
            yield from rows()
    yield from rows()


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share in billionths, exact for counts of any size."""
    above = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + 2 * n_terms).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def kept_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """The kept terms of each language, with their count in every source that has them."""
    uses = F.array_sort(F.collect_list(F.struct("source", "n")))
    return (
        counts.where(F.length("term") > 0)
        .groupBy("lang", "term")
        .agg(uses.alias("uses"), F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )


def source_sizes(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every source of each language: its size and the language's, in kept terms, and their number."""
    groups = counts.where(F.length("term") == 0).select("lang", "source")
    languages = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("lang_size"))
    sizes = (
        vocabulary.select("lang", F.explode("uses").alias("use"))
        .groupBy("lang", F.col("use.source").alias("source"))
        .agg(F.sum("use.n").alias("size"))
    )
    return groups.join(sizes, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)


def run_lengths(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal values begin, and their values."""
    starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
    return starts, column[starts]


def compare_columns(entries: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over one slice of the vocabulary.

    An entry is a number of terms with equal counts in all sources.
    """
    names = groups["source"].to_pylist()
    entries = entries.sort_by("place")
    ends = np.concatenate([[0], np.cumsum(entries["terms"].to_numpy())]).astype(np.int64)
    uses = entries["uses"].combine_chunks()
    row = np.repeat(np.arange(len(entries)), uses.value_lengths().to_numpy())
    used = uses.flatten()
    source, count = used.field("source").dictionary_encode(), used.field("n").to_numpy()
    number = {name: i for i, name in enumerate(source.dictionary.to_pylist())}
    code = source.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    limits = np.searchsorted(code[order], np.arange(len(number) + 1))

    columns = []
    for name, size, n_terms in zip(names, groups["size"].to_pylist(), groups["n_terms"].to_pylist()):
        column = np.zeros(len(entries), np.int64)
        if name in number:
            own = order[limits[number[name]] : limits[number[name] + 1]]
            column[row[own]] = count[own]
        starts, values = run_lengths(column) if len(column) else (column, column)
        shares = [1 + SCALE * (n + 2) // (size + 2 * n_terms) for n in values.tolist()]
        columns.append((starts, np.array(shares, np.int64)))

    found = []
    for i, (starts, p) in enumerate(columns):
        for j in range(i):
            other_starts, q = columns[j]
            cuts = np.union1d(starts, other_starts)
            a = p[np.searchsorted(starts, cuts, "right") - 1]
            b = q[np.searchsorted(other_starts, cuts, "right") - 1]
            lengths = np.diff(ends[np.append(cuts, len(entries))])
            found.append((names[i], names[j], int(((a - b) ** 2 // (a + b) * lengths).sum())))
    lang = [groups["lang"][0].as_py()] * len(found)
    a, b, value = zip(*found) if found else ((), (), ())
    return pa.table(
        {
            "lang": pa.array(lang, pa.string()),
            "source": pa.array(a, pa.string()),
            "item": pa.array(b, pa.string()),
            "value": pa.array(value, pa.int64()),
        }
    )


def source_differences(vocabulary: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows (lang, source, item, value) for every two sources of a language, in both directions."""
    entries = vocabulary.groupBy("lang", "uses").agg(F.count(F.lit(1)).alias("terms"))
    ordered = entries.repartitionByRange("lang", "uses").sortWithinPartitions("lang", "uses")
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "divergence")
    sliced = placed.withColumn("slice", F.shiftright("place", SLICE_BITS))
    # Slice -1 has no terms. It lists the pairs of languages that have no kept terms at all.
    slices = sliced.select("lang", "slice").union(sizes.select("lang", F.lit(-1).cast("long"))).distinct()
    groups = sizes.join(slices, "lang").select("lang", F.col("slice").alias("part"), "source", "size", "n_terms")
    parts = (
        sliced.groupBy("lang", "slice")
        .cogroup(groups.groupBy("lang", "part"))
        .applyInArrow(compare_columns, "lang string, source string, item string, value long")
    )
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return sums.select("lang", "value", both.alias("pair")).select("lang", "pair.source", "pair.item", "value")


def standout_terms(vocabulary: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows (lang, source, item, value) for the terms that a source uses more than its language does."""
    uses = vocabulary.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("use")).select(
        "lang", "term", "lang_n", "use.source", "use.n"
    )
    return (
        uses.join(sizes, ["lang", "source"])
        .withColumn("p", share(F.col("n"), F.col("size"), F.col("n_terms")))
        .withColumn("q", share(F.col("lang_n"), F.col("lang_size"), F.col("n_terms")))
        .where("p > q")
        .select("lang", "source", F.col("term").cast("string").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    )


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each source of each language, its difference from every other source, and its `top_terms` standout terms.

    `part` is `pair` or `term`, `item` the other source or the term, and `rank` 1 for the largest value.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(term_counts, "lang string, source string, term binary, n long, documents long")
    counts = stored(
        counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
        "divergence",
    )
    vocabulary = stored(kept_vocabulary(counts, min_documents), "divergence")
    sizes = stored(source_sizes(counts, vocabulary), "divergence")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    pairs = source_differences(vocabulary, sizes).withColumn("rank", rank)
    terms = standout_terms(vocabulary, sizes).withColumn("rank", rank).where(F.col("rank") <= top_terms)
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(terms.withColumn("part", F.lit("term")).select(*columns))
