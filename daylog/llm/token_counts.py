"""Token counts of whole texts under a byte-level BPE tokenizer file.

Tokens are counted, not produced: a text is split into words by the tokenizer's
pattern, each word starts as one symbol per byte, and the adjacent pair with the
lowest merge rank is merged until none is left. The count is the number of
initial symbols minus the number of merges. A heap holds the mergeable pairs and a
linked list the symbols, so a word of n bytes takes n log n steps, however long.

Spark spreads the texts as Arrow batches. Counts of words already seen are
remembered in the worker process, up to `MEMO_WORDS` words; beyond that the memory
starts anew, which costs time but never changes a count.

Defined results: a null text has no bytes and no tokens. Strings of special tokens
inside a text count as one token, as the tokenizer file has it by default. Repeated
rows are counted alike; result columns replace input columns of the same name.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from daylog.llm.cluster import ship_package

MEMO_WORDS = 1_000_000
SPACE = r"\t-\r\x20\x85\xa0  -     　"
# The split pattern of byte-level BPE files, with white space spelled out.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+"
    r"|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+"
)


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level tokenizer files write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def merge_count(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Number of merges that byte-pair encoding makes in a word given as symbol ids."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        found = merges.get((symbols[i], symbols[i + 1]))
        if found:
            heap.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
    heapq.heapify(heap)
    merged = 0
    while heap:
        _, i, joined, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue
        merged += 1
        symbols[i], symbols[j] = joined, -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            found = merges.get((joined, symbols[k]))
            if found:
                heapq.heappush(heap, (found[0], i, found[1], joined, symbols[k]))
        h = before[i]
        if h >= 0:
            found = merges.get((symbols[h], joined))
            if found:
                heapq.heappush(heap, (found[0], h, found[1], symbols[h], joined))
    return merged


class WordCounts(dict):
    """Token counts by word, filled as words turn up."""

    def __init__(self, symbol_of_byte: list[int], merges: dict[tuple[int, int], tuple[int, int]]):
        super().__init__()
        self.symbol_of_byte, self.merges = symbol_of_byte, merges

    def __missing__(self, word: str) -> int:
        symbols = [self.symbol_of_byte[b] for b in word.encode()]
        count = len(symbols)
        if count > 1:
            count -= merge_count(symbols, self.merges)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = count
        return count


def load_counter(path: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text under the tokenizer file at `path`."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"]
    if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    symbols = byte_symbols()
    counts = WordCounts([ids[symbols[b]] for b in range(256)], merges)
    special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
    cut = regex.compile("|".join(special)) if special else None
    words = regex.compile(WORD_PATTERN)
    count_of = counts.__getitem__

    def count(text: str) -> int:
        if cut is None or not cut.search(text):
            return sum(map(count_of, words.findall(text)))
        parts = cut.split(text)
        return len(parts) - 1 + sum(count_of(w) for part in parts for w in words.findall(part))

    return count


_counters: dict[str, Callable[[str], int]] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """`docs` with n_bytes, n_tokens and over_limit (more than `limit` tokens) for each text.

    The tokenizer file is read on the driver's side once and shipped to the executors.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    @F.arrow_udf(LongType())
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _counters:
            _counters[name] = load_counter(SparkFiles.get(name))
        count = _counters[name]
        for texts in batches:
            yield pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    text = F.coalesce(F.col("text"), F.lit(""))
    n_tokens = tokens(F.col("text"))
    rest = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    return docs.select(*rest, F.octet_length(text).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
