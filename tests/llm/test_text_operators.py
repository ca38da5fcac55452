"""Line rules, token counts, secrets, pieces and fingerprints against plain Python versions.

All texts, credentials included, are made up for the tests.
"""

import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daylog.llm import fingerprints, line_rules, pieces, secrets, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "the quick brown fox jumps over the lazy dog near a quiet river bank today."
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c a b c a b c",
    "\n".join([SENTENCE] * 3),
    " ".join(f"word{i}" for i in range(80)) + ".",
    "\n".join([" ".join(f"w{i}" for i in range(60)) + ".", "home | about | contact", "buy!!! now!!! $$$"]),
    "é ü 漢字 😀  double  spaces\r\nand\x0blines",
    "x" * 30_000,
    "a " * 20_000,
    "<|endoftext|> then <s> text",
]


def docs(spark, texts=TEXTS):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_of_line_rules_match_plain_python(spark):
    rows = {r["doc_id"]: r for r in line_rules.clean_lines(docs(spark)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = rows[i]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeated
        assert row["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))


def test_lines_of_menus_and_symbols_are_removed(spark):
    row = line_rules.clean_lines(docs(spark)).where("doc_id = 7").first()
    assert row["clean_text"] == TEXTS[7].split("\n")[0]
    assert row["kept"] and 0 < row["lost"] < 0.3


def test_document_that_loses_most_of_its_text_is_rejected(spark):
    text = "\n".join(["all words here are fine and this line stays."] + [f"buy{i}!!! now{i}!!! $$$" for i in range(40)])
    row = line_rules.clean_lines(docs(spark, [text])).first()
    assert not row["base_failed"] and not row["kept"]


def test_token_counts_equal_the_library(spark):
    path = tokenizer("byte_bpe_50k.json")
    expected = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    rows = token_counts.count_tokens(docs(spark), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == expected
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in TEXTS]


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(docs(spark), path, most_common=40)
    text = pieces.decode(F.col("token_ids"), pieces.load_pieces(path))
    for row in encoded.withColumn("decoded", text).collect():
        assert row["token_ids"] == model.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")


def test_relational_lattice_equals_the_fold_in_tasks(spark):
    model = pieces.load_pieces(tokenizer("piece_bpe_32k.model"))
    words = [" the", " unbelievable", "漢", " naïve", "  two", "\n", " 12345", " aaaaaaa"]
    rows = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()
    assert {r["word"]: r["ids"] for r in rows} == {w: pieces.fold_word(w, model, pieces.beginnings(model)) for w in words}


def test_very_long_words_are_encoded(spark):
    text = "abcdefghij" * 3000
    path = tokenizer("piece_bpe_32k.model")
    row = pieces.encode(docs(spark, [text, text]), path).first()
    assert row["token_ids"] == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)


def test_secrets_by_pattern_and_by_format(spark):
    hexes = [f"{i * 7919 ** 9 % 16 ** 40:040x}" for i in range(1, 60)]
    texts = [f'note {i} token = "{h}" end' for i, h in enumerate(hexes)]
    texts += ["AKIA" + "A1B2C3D4E5F6G7H8", "password: abc", f"loose {hexes[5].upper()} here", None, "", "x" * 40 + "1"]
    found = docs(spark, texts)
    rows = secrets.find_secrets(found, secrets.learn_formats(found)).orderBy("doc_id").collect()
    spans = [[tuple(s) for s in r["secrets"]] for r in rows]
    assert spans[0][0] == ("assign", 7, 7 + 9 + 40)
    assert [s[0] for s in spans[0]] == ["assign", "hex"]
    assert spans[59] == [("access", 0, 20)]
    assert spans[60] == []
    assert spans[61] == [("format", 6, 46)]
    assert spans[62:] == [[], [], []]


def test_masking_removes_the_secret(spark):
    formats = secrets.Formats({}, secrets.infer_automaton(["word"]))
    row = secrets.mask_secrets(docs(spark, ["my secret=abcdef123 stays hidden"]), formats).first()
    assert row["text"] == "my [assign] stays hidden"


def test_fingerprints_ignore_order_and_add_up(spark):
    texts = ["a\nb\nc", "c\na\nb", "a\nb", "c", "a\nb\nb", None, ""]
    sums = docs(spark, texts).select("doc_id", fingerprints.fingerprint_sums(F.col("text")).alias("s"))
    s = {r["doc_id"]: r["s"] for r in sums.collect()}
    assert s[0] == s[1] and s[5] == s[6]
    assert len({tuple(x) for x in s.values()}) == 5
    pair = spark.createDataFrame([(s[2], s[3], s[0])], "a array<long>, b array<long>, c array<long>")
    assert pair.select(fingerprints.add_sums(F.col("a"), F.col("b")) == F.col("c")).first()[0]


def test_likeness_estimates_the_shared_paragraphs(spark):
    lines = [f"paragraph {i}" for i in range(40)]
    both = spark.createDataFrame([("\n".join(lines), "\n".join(lines[:20] + [x + "!" for x in lines[20:]]))], "a string, b string")
    a, b = (fingerprints.fingerprint_sums(F.col(c)) for c in "ab")
    near, same = both.select(fingerprints.likeness(a, b), fingerprints.likeness(a, a)).first()
    assert near == pytest.approx(0.5, abs=0.2) and same == 1.0


def test_paragraphs_can_be_deleted(spark):
    row = spark.createDataFrame([("One. Two.\nthree\nfour", "three", "four\nOne. Two.")], "a string, b string, c string")
    a, b, c = (fingerprints.fingerprint_sums(F.col(x)) for x in "abc")
    assert row.select(fingerprints.subtract_sums(a, b) == c).first()[0]


def test_sums_equal_a_plain_count_of_bits(spark):
    import xxhash

    text = "One two. Three!\n" + "x" * 200 + " y\n\nend"
    parts = ["One two.", "Three!", "x" * 160, "x" * 40 + " y", "", "end"]
    lanes = [0] * 256
    for part in parts:
        for seed in range(4):
            # Spark hashes the number first and takes the result as the seed for the text.
            start = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
            bits = xxhash.xxh64_intdigest(part.encode(), start)
            for i in range(64):
                lanes[64 * seed + i] += bits >> i & 1
    sums = docs(spark, [text]).select(fingerprints.fingerprint_sums(F.col("text"))).first()[0]
    # A long holds the lanes of bit i and bit i + 32.
    assert sums == [6] + [lanes[64 * s + i] | lanes[64 * s + 32 + i] << 32 for s in range(4) for i in range(32)]


def test_half_of_one_long_line_is_half_alike(spark):
    words = [f"word{i * i % 997}" for i in range(1200)]
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:600] + words[:600][::-1]))], "a string, b string")
    near = row.select(fingerprints.likeness(*(fingerprints.fingerprint_sums(F.col(c)) for c in "ab"))).first()[0]
    assert near == pytest.approx(0.5, abs=0.2)


def test_the_rest_of_a_string_is_scored_beside_a_fixed_match():
    keys = [f"{i * 7919 ** 9 % 16 ** 40:040X}" for i in range(1, 60)]
    formats = secrets.Formats({"hex": secrets.infer_automaton(keys)}, secrets.infer_automaton([f"plain{x}words" for x in "abcdefgh"] * 9))
    text = "AKIA" + "A1B2C3D4E5F6G7H8" + "/" + keys[5]
    assert secrets.all_spans(text, formats) == [(0, 1, 20), (20, 3, 61)]
    assert secrets.mask(f"see {text}.", formats) == "see [access][format]"


def test_long_credentials_and_words_anywhere_teach():
    value = "".join(f"{i * 7919 ** 9 % 16 ** 40:040X}" for i in range(1, 6))
    taught = secrets.examples(f"a token={value} in a note")
    assert "".join(x["value"] for x in taught if x["kind"] == "assign") == value
    text = " ".join(f"word{i:04}" for i in range(1000))
    drawn = [int(x["value"][4:8]) for i in range(99) for x in secrets.examples(f"{text} {i}") if len(x["value"]) == 8]
    assert min(drawn) < 100 and max(drawn) > 900
