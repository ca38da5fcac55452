"""Line-first cleaning of documents.

Every line is judged by three rules; failing lines are removed, and a document
that loses too much of its text is rejected. Counts over the whole text (words,
symbols, repeated lines, repeated three-word windows) decide whether a document
is considered at all.

All work happens inside the row with built-in functions: no shuffle, no Python,
and a text is never cut. Words are runs of characters other than space and the
control characters tab to carriage return.

Defined results: a null text counts as one without words; such texts, and empty
ones, are rejected as too short. Repeated rows are judged alike. Result columns
replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BOILERPLATE = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "accept cookies",
    "enable javascript",
    "lorem ipsum",
    "click here",
    "subscribe to our newsletter",
    "skip to content",
)
POSITION_BITS = 26


def bound(value: Column, body) -> Column:
    """`body(value)` with `value` computed once for the row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text; splitting at one plain character is several times faster than at a pattern."""
    text = F.coalesce(text, F.lit(""))
    for control in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(control), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text.

    Windows are sorted as (hash, position) packed into one number, so equal windows
    become neighbours; the work is n log n for any text.
    """
    position = (1 << POSITION_BITS) - 1

    windows = F.when(
        F.size(words) >= 4,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    )

    def covered(keys: Column) -> Column:
        packed = F.sort_array(
            F.transform(keys, lambda h, i: h.bitwiseAND(F.lit(~position)).bitwiseOR(i.cast("long")))
        )

        def places(order: Column) -> Column:
            def twin(x: Column, j: Column) -> Column:
                other = F.get(order, j)
                same = F.get(keys, x.bitwiseAND(F.lit(position)).cast("int")) == F.get(
                    keys, other.bitwiseAND(F.lit(position)).cast("int")
                )
                return F.coalesce(x.bitwiseXOR(other).between(0, position) & same, F.lit(False))

            return F.sort_array(
                F.transform(
                    F.filter(order, lambda x, i: twin(x, i - 1) | twin(x, i + 1)),
                    lambda x: x.bitwiseAND(F.lit(position)),
                )
            )

        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            bound(packed, places),
            start,
            lambda s, p: F.struct(
                (p + 3).alias("end"), (s["total"] + p + 3 - F.greatest(p, s["end"])).alias("total")
            ),
            lambda s: s["total"],
        )

    counted = bound(
        windows, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys))
    )
    return F.coalesce(counted, F.lit(0).cast("long"))


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    return bound(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule.

    Punctuation: over a tenth of the characters are symbols or exclamation marks.
    Navigation: menu separators (`|`, `»`, `›`, `·`) between runs of at most two words.
    Boilerplate: a stock phrase of site furniture in a line of at most 200 characters.
    """
    marks = F.length(F.regexp_replace(line, f"[^!{SYMBOLS}]+", ""))
    navigation = line.rlike(r"^\s*(?:[^\s|»›·]+\s+){1,2}[|»›·](?:\s+[^\s|»›·]+){1,2}\s+[|»›·]")
    stock = (F.length(line) <= 200) & line.rlike("(?i)" + "|".join(BOILERPLATE))
    return (marks * 10 > F.length(line)) | navigation | stock


def clean_lines(docs: DataFrame, max_lost: float = 0.3, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """`docs` with the counts of each whole text, the cleaned text and the verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (fewer than `min_words` words, or more than `max_repeated` of the words in
    repeated windows), clean_text (the lines that pass), lost (share of the
    characters in removed lines) and kept (base rules pass and lost <= `max_lost`).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept_lines = F.filter(F.split(text, "\n"), lambda line: ~line_fails(line))
    counts = text_counts(F.col("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*names, "base_failed", "clean_text", "lost", "kept"]
    row = F.struct(*[c for c in docs.columns if c not in added])
    judged = docs.select(row.alias("row"), counts.alias("c"), F.array_join(kept_lines, "\n").alias("clean_text"))
    n_words, n_repeat = F.col("c.n_words"), F.col("c.n_repeat_words")
    failed = (n_words < min_words) | (n_repeat > max_repeated * n_words)
    lost = 1 - F.length("clean_text") / F.greatest(F.length("row.text"), F.lit(1))
    lost = F.coalesce(lost, F.lit(0.0))
    return judged.select(
        "row.*",
        n_words.alias("n_words"),
        F.col("c.word_chars").alias("word_chars"),
        F.col("c.n_symbols").alias("n_symbols"),
        F.col("c.n_dup_lines").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"),
        failed.alias("base_failed"),
        "clean_text",
        lost.alias("lost"),
        (~failed & (lost <= max_lost)).alias("kept"),
    )
