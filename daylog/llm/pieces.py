"""SentencePiece encoding and decoding of whole texts, by a lattice of pieces.

Every substring of a word that is a piece of the vocabulary is an edge of the word's
lattice. A BPE model segments the word by folding its edges in the order of their
scores, leftmost first: an edge joins the two symbols it spans, if it still spans
exactly two. The result equals the sentencepiece library's.

The most frequent words of the corpus are encoded as Spark relations: substrings are
exploded, joined to the piece table, grouped by word and folded with `aggregate`. That
table has at most `COMMON_WORDS` rows and is broadcast. Rarer and very long words are folded
the same way inside the task that meets them, so documents are never shuffled. Decoding
joins the pieces' bytes inside the row.

Defined results: null and empty texts have no tokens and decode to an empty text.
Characters outside the vocabulary become one token per byte. As in the library, the
character U+2581 decodes to a space. Repeated rows are encoded alike; an input column
named `token_ids` is replaced.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylog.llm.cluster import ship_package

COMMON_WORDS = 50_000
# Longer words are folded in the tasks, where the cost grows with their length and not with its square.
COMMON_LETTERS = 64
MEMO_WORDS = 1_000_000
BLANK = "▁"
# No piece has a blank after another character, or a line break, so words end there.
WORD = r" *[^ \n]+| +|\n"
# Pieces of blanks only have equal scores; longer runs than this are segmented by a rule of their own.
LONG_BLANKS = " " * 12
NO_PIECE = object()


@dataclass
class Pieces:
    """The normal pieces with (score, id), the id of byte 0, and every id's bytes."""

    scores: dict[str, tuple[float, int]]
    first_byte: int
    output: list[bytes]

    @property
    def longest(self) -> int:
        return max(map(len, self.scores))


def load_pieces(path: str) -> Pieces:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores, output, first_byte = {}, [], None
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            first_byte = i if first_byte is None else first_byte
            output.append(bytes([i - first_byte]))
        elif model.is_control(i) or model.is_unknown(i):
            output.append(b"")
        else:
            scores[piece.replace(BLANK, " ")] = (model.get_score(i), i)
            output.append(piece.replace(BLANK, " ").encode())
    if first_byte is None or any(re.search(r"[^ ] |\n", piece) for piece in scores):
        raise ValueError(f"{path} is not a model with byte fallback that splits at white space")
    return Pieces(scores, first_byte, output)


def beginnings(pieces: Pieces) -> dict[str, float | None]:
    """Everything of two letters or more that a piece begins with: its cost if it is a piece, else None."""
    found = dict.fromkeys(piece[:size] for piece in pieces.scores for size in range(2, len(piece)))
    return found | {piece: -score for piece, (score, _) in pieces.scores.items()}


def fold_word(word: str, pieces: Pieces, begun: dict[str, float | None]) -> list[int]:
    """Token ids of one word, by folding its lattice. `begun` holds the pieces' `beginnings`."""
    size, scores = len(word), pieces.scores
    edges = []
    for start in range(size - 1):
        for end in range(start + 2, size + 1):
            cost = begun.get(word[start:end], NO_PIECE)
            if cost is NO_PIECE:
                break
            if cost is not None:
                edges.append((cost, start, end))
    edges.sort()
    after = list(range(1, size + 1))
    begins = [True] * size + [True]
    for _, start, end in edges:
        if begins[start] and begins[end]:
            middle = after[start]
            if middle < end and after[middle] == end:
                begins[middle] = False
                after[start] = end
    ids, at = [], 0
    if word.startswith(LONG_BLANKS):
        while at < size and not word[at : after[at]].strip(" "):
            at = after[at]
        ids = blank_ids(at, pieces)
    while at < size:
        part = word[at : after[at]]
        found = scores.get(part)
        ids += [found[1]] if found else [pieces.first_byte + b for b in part.encode()]
        at = after[at]
    return ids


def blank_ids(count: int, pieces: Pieces) -> list[int]:
    """Token ids of a run of blanks: equal scores let the run grow from the left to the longest piece."""
    ids = []
    while count:
        size = max(n for n in range(1, min(count, pieces.longest) + 1) if " " * n in pieces.scores)
        ids.append(pieces.scores[" " * size][1])
        count -= size
    return ids


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class WordIds(dict):
    """Packed token ids by word: the common words', and those of others as they turn up."""

    def __init__(self, common: dict[str, bytes], pieces: Pieces):
        super().__init__(common)
        self.common, self.pieces, self.begun = common, pieces, beginnings(pieces)

    def __missing__(self, word: str) -> bytes:
        ids = packed(fold_word(word, self.pieces, self.begun))
        if len(self) >= MEMO_WORDS:
            self.clear()
            self.update(self.common)
        self[word] = ids
        return ids


def piece_table(spark: SparkSession, pieces: Pieces) -> DataFrame:
    rows = [(piece, float(-score), i) for piece, (score, i) in pieces.scores.items()]
    return spark.createDataFrame(rows, "piece string, cost double, id int")


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Rows (word, ids) for distinct rows (word), by the relational lattice."""
    longest = pieces.longest
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    spans = starts.select(
        "word",
        "start",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start") + 1))).alias("size"),
    )
    # Broadcast: the vocabulary's size is fixed.
    table = F.broadcast(piece_table(words.sparkSession, pieces))
    text = F.substring(F.col("word"), F.col("start"), F.col("size"))
    found = spans.withColumn("piece", text).join(table, "piece", "left").where("id is not null or size = 1")
    bytes_of = F.transform(
        F.sequence(F.lit(0), F.octet_length("piece") - 1),
        lambda i: F.conv(F.substring(F.hex("piece"), 2 * i + 1, F.lit(2)), 16, 10).cast("int") + pieces.first_byte,
    )
    edge = F.struct(
        "cost",
        (F.col("start") - 1).alias("start"),
        (F.col("start") - 1 + F.col("size")).alias("end"),
        F.when(F.col("id").isNull(), bytes_of).otherwise(F.array("id")).alias("ids"),
    )
    lattice = found.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    def join_two(borders: Column, edge: Column) -> Column:
        def inside(b: Column) -> Column:
            return (b > edge["start"]) & (b < edge["end"])

        whole = F.array_contains(borders, edge["start"]) & F.array_contains(borders, edge["end"])
        joins = whole & (F.size(F.filter(borders, inside)) == 1)
        return F.when(joins, F.filter(borders, lambda b: ~inside(b))).otherwise(borders)

    borders = F.aggregate("edges", F.sequence(F.lit(0), F.length("word")), join_two)
    chosen = lattice.withColumn("borders", borders)
    token = F.transform(
        F.slice("borders", F.lit(1), F.size("borders") - 1),
        lambda start, i: F.get(
            F.filter("edges", lambda e: (e["start"] == start) & (e["end"] == F.get(F.col("borders"), i + 1))), F.lit(0)
        )["ids"],
    )
    return chosen.select("word", F.flatten(token).alias("ids"))


def prefixed(text: Column) -> Column:
    """The text as the model reads it: with a leading space unless empty."""
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), F.replace(text, F.lit(BLANK), F.lit(" ")))).otherwise("")


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """The most frequent words of all texts, at most `most`."""
    words = docs.select(F.explode(F.regexp_extract_all(prefixed(F.col("text")), F.lit(WORD), F.lit(0))).alias("word"))
    short = F.length("word") <= COMMON_LETTERS
    return words.where(short & ~F.startswith("word", F.lit(LONG_BLANKS))).groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).select("word")


_memos: dict[str, WordIds] = {}


def encode(docs: DataFrame, model_path: str, most_common: int = COMMON_WORDS) -> DataFrame:
    """`docs` with `token_ids`, the ids of each whole text under the model file."""
    ship_package(docs.sparkSession)
    pieces = load_pieces(model_path)
    common = {row["word"]: packed(row["ids"]) for row in encode_words(common_words(docs, most_common), pieces).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((common, pieces))
    name = f"{docs.sparkSession.sparkContext.applicationId}-{id(shared)}-{os.urandom(8).hex()}"

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = word_memo(name, shared)
        words = re.compile(WORD)
        for texts in batches:
            rows = []
            for text in texts:
                found = map(memo.__getitem__, words.findall(text.as_py()))
                rows.append(np.frombuffer(b"".join(found), np.int32))
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))

    return docs.withColumn("token_ids", ids(prefixed(F.coalesce(F.col("text"), F.lit("")))))


def word_memo(name: str, shared) -> WordIds:
    """The worker process's word memory for one encoding job; an earlier job's is dropped."""
    if name not in _memos:
        _memos.clear()
        _memos[name] = WordIds(*shared.value)
    return _memos[name]


def decode(token_ids: Column, pieces: Pieces) -> Column:
    """The text of token ids: their bytes joined, without the leading space."""
    table = F.split(F.lit(",".join(b.hex() for b in pieces.output)), ",")
    joined = F.unhex(F.array_join(F.transform(token_ids, lambda i: F.get(table, i)), "")).cast("string")
    return F.substring(joined, 2, 2147483647)
