"""The corpus operators applied to the tables of a folder with production settings.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylog.llm import (
    divergence,
    line_rules,
    mixing,
    near_duplicates,
    pieces,
    quality,
    secrets,
    simhash,
    token_counts,
    url_rules,
    warc,
)
from daylog.session import new_work_dir

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the keep-or-reject verdict of the line rules for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_rules.clean_lines(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs)).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
        F.explode(F.array_repeat(F.lit(True), F.col("n_rows").cast("int"))).alias("row"),
    ).drop("row")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its lowest id."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("is_first"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records found in them.

    `intact` tells whether a stored payload still has the digest in its record's header.
    """
    path = new_work_dir(spark, "archive")
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)

    def page_id(uri: str):
        return F.regexp_extract(uri, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")

    digest = F.substring_index("payload_digest", ":", -1)
    stored_payload = F.col("record_type") == "response"
    return warc.read_warc(spark, path).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
        F.when(stored_payload, warc.base32_sha1(F.col("payload")) == digest).alias("intact"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).select("doc_id", "quality_score", quality.is_kept().alias("kept"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    path = tokenizer_file("piece_bpe_32k.model")
    docs = pieces.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    decoded = pieces.decode(F.col("token_ids"), pieces.load_pieces(path))
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (decoded == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the component of similar ones it belongs to."""
    return simhash.simhash_components(read_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))
