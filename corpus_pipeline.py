"""The corpus pipeline: five stages from raw documents to token ids.

Each stage takes all documents that the one before it kept, as a table, and its
decisions take effect: bad documents and near duplicates go, secrets are masked, the
mix repeats or leaves out documents, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylog.llm import mixing, near_duplicates, pieces, quality, secrets
from daylog.llm.cluster import stored
from daylog.llm.queries import read_table, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).where(quality.is_kept()).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets replaced by the kind of secret."""
    return secrets.mask_secrets(docs, secrets.learn_formats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id and token ids of every document."""
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "source", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
