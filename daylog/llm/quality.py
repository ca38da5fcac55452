"""Quality classifier trained by two views that teach each other.

One classifier sees the words of a document, the other its metadata: language, source,
length, line lengths and the mix of characters. Both start from labelled documents.
In each round, each labels the unlabelled ones it is sure of, and the other trains on
them too. A last model, fitted on labelled documents that neither has seen, weighs and
calibrates the two opinions and scores every document.

At most `MAX_LABELLED` labelled documents, chosen by a hash of the id, teach. All other
documents take part where they are read, without a shuffle: each task trains both
classifiers on parts of about `PART_DOCS` of its documents together with the labelled
ones, and the weights of all parts are averaged. Every document is scored by its whole
text.

Defined results: a null text is treated as an empty one, missing metadata as a value of
its own. Several labels of one document count as its worst. Without any labelled
document there is no model, and every score is null. Repeated rows get equal scores. An
input column named `quality_score` is replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylog.llm.cluster import ship_package, stored
from daylog.llm.word_hashes import word_hashes

MAX_LABELLED = 20_000
PART_DOCS = 10_000
ROUNDS = 2
SURE = 0.98
WORD_FEATURES = 1 << 18
# Bytes at the start of packed features.
UPPER_COUNTS = 4 * (WORD_FEATURES >> 16)
RARE = 5
METADATA_FEATURES = 256
# Metadata features that are computed from the text.
TEXT_FEATURES = 9
BLOCK = 1000

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
LETTER = UPPER | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)
# Letters in lower case, everything else a blank.
PLAIN_LETTERS = np.where(UPPER, BYTES + 32, np.where(LETTER, BYTES, 32)).astype(np.uint8)


@dataclass
class Rows:
    """Sparse feature rows: those of row i lie between `ends[i]` and `ends[i + 1]`; each row has feature 0.

    Without `values`, all of them are 1. A part's rows take much memory, so they are read
    and copied by `BLOCK` rows.
    """

    features: np.ndarray
    values: np.ndarray | None
    ends: np.ndarray

    def odds(self, weights: np.ndarray) -> np.ndarray:
        if len(self.ends) < 2:
            return np.zeros(0)
        amounts = weights[self.features]
        return np.add.reduceat(amounts if self.values is None else amounts * self.values, self.ends[:-1])

    def odds_of(self, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.take(block).odds(weights) for block in blocks(chosen))])

    def counts_of(self, chosen: np.ndarray, n_features: int) -> np.ndarray:
        """How many of the chosen rows have each feature."""
        counts = np.zeros(n_features, np.int64)
        for block in blocks(chosen):
            counts += np.bincount(self.take(block).features, minlength=n_features)
        return counts

    def take(self, chosen: np.ndarray) -> Rows:
        sizes = np.diff(self.ends)[chosen]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(ends[-1]) + np.repeat(self.ends[:-1][chosen] - ends[:-1], sizes)
        return Rows(self.features[places], None if self.values is None else self.values[places], ends)

    def renumbered(self, number: np.ndarray) -> Rows:
        """These rows with each feature's new number; features without one (-1) are left out."""
        features = number[self.features]
        kept = features >= 0
        before = np.concatenate([[0], np.cumsum(kept)])
        return Rows(features[kept], None if self.values is None else self.values[kept], before[self.ends])


def blocks(chosen: np.ndarray) -> Iterator[np.ndarray]:
    return (chosen[i : i + BLOCK] for i in range(0, len(chosen), BLOCK))


def plain_words(text: str) -> np.ndarray:
    """Hashes of the words, whatever their case and punctuation."""
    return word_hashes(PLAIN_LETTERS[np.frombuffer(text.encode(), np.uint8)])


def content_features(words: np.ndarray) -> np.ndarray:
    """Feature 0 and one for each distinct word."""
    return np.concatenate([[0], np.unique(1 + words % np.uint64(WORD_FEATURES - 1)).astype(np.int64)])


def pack_features(features: np.ndarray) -> bytes:
    """Sorted features below 2^18 in two bytes each: how many have each upper part, then the lower parts."""
    upper = np.bincount(features >> 16, minlength=WORD_FEATURES >> 16)
    return upper.astype("<u4").tobytes() + (features & 0xFFFF).astype("<u2").tobytes()


def unpack_features(data: bytes) -> np.ndarray:
    uppers = WORD_FEATURES >> 16
    upper = np.repeat(np.arange(uppers, dtype=np.int32) << 16, np.frombuffer(data, "<u4", uppers))
    return upper + np.frombuffer(data, "<u2", offset=UPPER_COUNTS)


def metadata_values(text: str, words: np.ndarray, lang: str | None, source: str | None) -> np.ndarray:
    """A constant, sizes, the mix of characters and repetition; then the features of the language and the source."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size, lines = max(1, int(counts.sum())), int(counts[10]) + 1
    marks = sum(int(counts[ord(c)]) for c in "!#*$%&<>")
    slots = [
        TEXT_FEATURES + zlib.crc32(f"{name}={value}".encode()) % (METADATA_FEATURES - TEXT_FEATURES)
        for name, value in (("lang", lang), ("source", source))
    ]
    values = [
        1.0,
        np.log1p(size) / 10,
        np.log1p(lines) / 10,
        np.log1p(size / lines) / 10,
        counts[65:91].sum() / size,
        marks / size * 4,
        counts[ord("|")] / size * 4,
        counts[48:58].sum() / size,
        len(np.unique(words)) / max(1, len(words)),
    ]
    return np.array([*values, *slots])


def metadata_rows(values: np.ndarray) -> Rows:
    """Feature rows from rows of `metadata_values`. A language and a source that share a feature count once."""
    slots = values[:, TEXT_FEATURES:].astype(np.int64)
    features = np.column_stack([np.tile(np.arange(TEXT_FEATURES), (len(values), 1)), slots])
    present = np.column_stack([np.ones(len(values)), slots[:, 0] != slots[:, 1]])
    amounts = np.column_stack([values[:, :TEXT_FEATURES], present])
    return Rows(features.ravel(), amounts.ravel(), np.arange(len(values) + 1) * features.shape[1])


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_logistic(
    rows: Rows,
    chosen: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    rare: int = RARE,
    epochs: int = 12,
    batch: int = 256,
) -> np.ndarray:
    """Logistic regression by AdaGrad over small batches of the chosen rows, which have the given labels.

    Features of fewer than `rare` chosen rows keep weight 0. Only the other features, and
    feature 0 that each row has, take part in the updates.
    """
    counts = rows.counts_of(chosen, n_features)
    used = np.flatnonzero((counts >= max(1, rare)) | (np.arange(n_features) == 0))
    common = counts[used] >= rare
    number = np.full(n_features, -1, np.int32)
    number[used] = np.arange(len(used), dtype=np.int32)
    weights, squares = np.zeros(len(used)), np.full(len(used), 1e-6)
    order = np.random.default_rng(1).permutation(len(labels))
    parts = [order[i : i + batch] for i in range(0, len(order), batch)]
    batches = [(rows.take(chosen[part]).renumbered(number), labels[part]) for part in parts]
    for _ in range(epochs):
        for part, truth in batches:
            error = chance(part.odds(weights)) - truth
            errors = np.repeat(error, np.diff(part.ends))
            slope = np.bincount(
                part.features, errors if part.values is None else errors * part.values, minlength=len(used)
            ) / len(truth)
            slope = (slope + 1e-5 * weights) * common
            squares += slope**2
            weights -= 0.2 * slope / np.sqrt(squares)
    full = np.zeros(n_features)
    full[used] = weights
    return full


def fit_combination(opinions: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a constant and both views' log-odds, by Newton's method with a slight pull to zero."""
    inputs = np.column_stack([np.ones(len(labels)), opinions])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = chance(inputs @ weights)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, inputs.T @ (p - labels) + 0.01 * weights)
    return weights


@dataclass
class QualityModel:
    """Weights of the words, of the metadata, and of both opinions."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text: str, lang: str | None, source: str | None) -> float:
        words = plain_words(text)
        opinions = [
            1.0,
            np.clip(self.content[content_features(words)].sum(), -20, 20),
            np.clip(metadata_rows(metadata_values(text, words, lang, source)[None]).odds(self.metadata)[0], -20, 20),
        ]
        return float(chance(np.dot(self.combined, opinions)))


def split_labelled(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labelled rows to train on, and those kept for the combination; unlabelled rows have NaN."""
    labelled = np.flatnonzero(~np.isnan(labels))
    held, seen = labelled[::5], np.delete(labelled, np.s_[::5])
    return (seen if len(seen) else held), held


def co_train(words: Rows, metadata: Rows, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of both views; the labels are 1 for good, 0 for bad and NaN for unlabelled rows."""
    seen, _ = split_labelled(labels)
    others = np.flatnonzero(np.isnan(labels))
    views = {"content": (words, WORD_FEATURES, RARE), "metadata": (metadata, METADATA_FEATURES, 0)}
    lessons = {view: (seen, labels[seen]) for view in views}
    for round_ in range(ROUNDS + 1):
        weights = {
            view: fit_logistic(rows, *lessons[view], n, rare) for view, (rows, n, rare) in views.items()
        }
        if round_ < ROUNDS:
            for view, other in (("content", "metadata"), ("metadata", "content")):
                good = chance(views[view][0].odds_of(others, weights[view]))
                sure = (good >= SURE) | (good <= 1 - SURE)
                lessons[other] = (
                    np.concatenate([seen, others[sure]]),
                    np.concatenate([labels[seen], np.round(good[sure])]),
                )
    return weights


def labelled_ids(labels: DataFrame, most: int) -> DataFrame:
    """Rows (chosen_id, label) of at most so many labelled documents; the label is 1 for good, 0 for bad."""
    labelled = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("chosen_id"))
        .agg(F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")).alias("label"))
    )
    return labelled.orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(most)


def featured(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Both views' features of documents (chosen_id, label, text, lang, source), in place of their texts."""
    words, values = [], []
    for text, lang, source in zip(docs["text"], docs["lang"].to_pylist(), docs["source"].to_pylist(), strict=True):
        text = text.as_py() or ""
        hashes = plain_words(text)
        words.append(pack_features(content_features(hashes)))
        values.append(metadata_values(text, hashes, lang, source))
    return pa.record_batch(
        {
            "chosen_id": docs["chosen_id"],
            "label": docs["label"],
            "words": pa.array(words, pa.binary()),
            "values": pa.array(values, pa.list_(pa.float32())),
        }
    )


def parts_of(batches: Iterator[pa.RecordBatch], part_docs: int) -> Iterator[pa.Table]:
    """The features of a task's documents, in tables of `part_docs` documents; the last has the rest."""
    part, free = [], part_docs
    for batch in batches:
        while len(batch):
            part.append(featured(batch.slice(0, free)))
            batch, free = batch.slice(free), free - len(part[-1])
            if not free:
                yield pa.Table.from_batches(part)
                part, free = [], part_docs
    if part:
        yield pa.Table.from_batches(part)


def training_rows(table: pa.Table) -> tuple[Rows, Rows, np.ndarray]:
    """Both views' features and the labels of a table (chosen_id, label, words, values), one row for each id."""
    table = table.sort_by("chosen_id")
    table = table.append_column("place", pa.array(np.arange(len(table))))
    first = table.group_by("chosen_id", use_threads=False).aggregate([("place", "min")])["place_min"]
    table = table.take(first)

    sizes = (pc.binary_length(table["words"]).to_numpy() - UPPER_COUNTS) // 2
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    features = np.empty(ends[-1], np.int32)
    for data, start, end in zip(table["words"], ends[:-1], ends[1:], strict=True):
        features[start:end] = unpack_features(data.as_py())
    values = pa.concat_arrays([*table["values"].chunks, pa.array([], table["values"].type)]).flatten().to_numpy()
    return (
        Rows(features, None, ends),
        metadata_rows(values.reshape(-1, TEXT_FEATURES + 2)),
        table["label"].to_numpy().astype(float),
    )


def text_and_metadata(docs: DataFrame) -> list[Column]:
    return [
        F.col("text"),
        *(F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string") for c in ("lang", "source")),
    ]


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, part_docs: int = PART_DOCS
) -> QualityModel | None:
    """The model for labels (doc_id, quality, toxic): good documents have quality 1 and are not toxic."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", *[c for c in ("lang", "source") if c in docs.columns])

    # Broadcast: at most max_labelled ids.
    ids = F.broadcast(stored(labelled_ids(labels, max_labelled), "quality"))
    same = F.col("doc_id") == F.col("chosen_id")
    columns = [c.alias(name) for name, c in zip(("text", "lang", "source"), text_and_metadata(docs), strict=True)]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    labelled = (
        docs.join(ids, same)
        .select("chosen_id", "label", *columns)
        .mapInArrow(lambda batches: map(featured, batches), f"chosen_id {id_type}, label double, words binary, values array<float>")
        .toArrow()
    )
    if not len(labelled):
        return None
    shared = docs.sparkSession.sparkContext.broadcast(labelled)
    n_parts = -(-docs.count() // part_docs)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, part_docs):
            known = shared.value
            weights = co_train(*training_rows(pa.concat_tables([known, part.cast(known.schema)])))
            used = {view: np.flatnonzero(w) for view, w in weights.items()}
            columns = {
                "view": pa.array([view for view, places in used.items() for _ in places], pa.string()),
                "feature": pa.array(np.concatenate(list(used.values())), pa.int64()),
                "weight": pa.array(np.concatenate([weights[view][places] for view, places in used.items()]), pa.float64()),
                "parts": pa.array(np.ones(sum(map(len, used.values()))), pa.float64()),
            }
            yield pa.record_batch(columns)

    others = docs.where("doc_id is not null").join(ids, same, "left_anti")
    trained = (
        others.select(F.col("doc_id").alias("chosen_id"), F.lit(None).cast("double").alias("label"), *columns)
        .coalesce(max(1, n_parts))
        .mapInArrow(train, "view string, feature long, weight double, parts double")
    )
    # At most one row for each feature; the constant has a weight in every part.
    total = trained.groupBy("view", "feature").agg(F.sum("weight").alias("weight"), F.sum("parts").alias("parts")).toArrow()
    content, metadata, known = training_rows(labelled)
    weights = {"content": np.zeros(WORD_FEATURES), "metadata": np.zeros(METADATA_FEATURES)}
    if len(total):
        views = np.array(total["view"].to_pylist())
        for view, averaged in weights.items():
            places = total["feature"].to_numpy()[views == view]
            averaged[places] = total["weight"].to_numpy()[views == view] / total["parts"].to_numpy().max()
    else:
        weights = co_train(content, metadata, known)
    _, held = split_labelled(known)
    opinions = [
        np.clip(rows.odds_of(held, weights[view]), -20, 20) for view, rows in (("content", content), ("metadata", metadata))
    ]
    return QualityModel(weights["content"], weights["metadata"], fit_combination(np.column_stack(opinions), known[held]))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """`docs` with `quality_score`, the calibrated probability that a document is good."""
    if model is None:
        return docs.withColumn("quality_score", F.lit(None).cast("double"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs, sources in batches:
            rows = zip(texts, langs.to_pylist(), sources.to_pylist(), strict=True)
            yield pa.array([shared.value.score(t.as_py() or "", lang, source) for t, lang, source in rows], pa.float64())

    return docs.withColumn("quality_score", score(*text_and_metadata(docs)))


def is_kept(least: float = 0.5) -> Column:
    """Whether a scored document stays: at least the given score, or none."""
    return F.coalesce(F.col("quality_score") >= least, F.lit(True))
