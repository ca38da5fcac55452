"""The corpus pipeline on small tables. All texts, the password included, are made up for the test."""

import os
import random
import tempfile

import sentencepiece

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def run(spark, texts, labels):
    folder = tempfile.mkdtemp(prefix="run-pipeline-", dir="/tmp")
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_every_stage_takes_effect(spark):
    draw = random.Random(5)
    plain = [" ".join(draw.choices(["river", "stone", "walks", "green", "quiet", "house", "under", "morning"], k=60)) for _ in range(120)]
    junk = [" ".join(draw.choices(["WIN", "$$$", "click", "FREE!!!", "now", "casino"], k=60)) for _ in range(120)]
    secret = plain[1] + " password=abc123def"
    texts = plain + junk + [plain[0], plain[0] + " again", secret]
    labels = [(i, int(i < 120), 0) for i in range(0, 240, 2)]
    rows = run(spark, texts, labels)
    decoder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    out = {r["doc_id"]: decoder.decode(list(r["token_ids"])) for r in rows}
    # One source takes one and a half times its words, so each document that was kept is there.
    assert set(out) == set(range(120))
    assert all(out[i] == plain[i] for i in range(120))
    assert len(rows) > 150
    masked = run(spark, [secret, None, "", junk[0]], [])
    assert decoder.decode(list(next(r["token_ids"] for r in masked if r["doc_id"] == 0))) == plain[1] + " [assign]"


def test_empty_tables_give_no_rows(spark):
    assert run(spark, [], []) == []
