"""Suggesting new keywords and units for the extraction rules, and judging those added.

A note's clean text is masked wherever any rule (built-in or extra)
matches; what is left still holds numbers the rules could not read. The
word right before such a number is a keyword candidate and the word right
after it a unit candidate. Candidates already known to a rule are dropped,
and the rest are counted over notes and people with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylog.functions.rules import (
    BUILTIN_RULES,
    TERM_METRICS,
    ExtraTerm,
    RuleSet,
    all_regexes,
    cue_column,
    extend_rules,
    metric_column,
    metric_columns,
)
from daylog.functions.text import normalize_text
from daylog.sources.notes_log import latest_revisions

NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# A word: letters with any combining marks (Thai vowels and tones).
WORD = r"[\p{L}\p{M}]+"
KEYWORD_BEFORE_NUMBER = rf"({WORD})[^\p{{L}}\p{{M}}0-9]*(?={NUMBER})"
UNIT_AFTER_NUMBER = rf"{NUMBER} ?({WORD}\.?)"


def _known(rules: RuleSet, role: str) -> list[str]:
    out = []
    for m in rules.metrics:
        for p in m.patterns:
            groups = [p.keywords, *p.extra_keywords] if role == "keyword" else [p.units or "", *[u for u, _ in p.extra_units]]
            out.extend(g for g in groups if g)
    if role == "keyword":
        out.append(rules.junk.regex())
    return out


def candidate_terms(current: DataFrame, rules: RuleSet = BUILTIN_RULES, min_notes: int = 1) -> DataFrame:
    """(role, term, n_notes, n_users, example_note_id) for words next to
    numbers no rule captured, most frequent first."""
    masked = normalize_text("note", True)
    for rx in all_regexes(rules):
        # A match that ends inside a word ("h" of "hours") takes the rest of
        # the word with it, so no fragment is reported as a new term.
        masked = F.regexp_replace(masked, F.lit(f"(?:{rx})[\\p{{L}}\\p{{M}}]*"), F.lit(" "))
    texts = current.select("note_id", "user_id", masked.alias("rest"))
    words = texts.select(
        "note_id",
        "user_id",
        F.explode(
            F.concat(
                F.transform(F.regexp_extract_all("rest", F.lit(KEYWORD_BEFORE_NUMBER), F.lit(1)),
                            lambda w: F.struct(F.lit("keyword").alias("role"), w.alias("term"))),
                F.transform(F.regexp_extract_all("rest", F.lit(UNIT_AFTER_NUMBER), F.lit(1)),
                            lambda w: F.struct(F.lit("unit").alias("role"), w.alias("term"))),
            )
        ).alias("c"),
    ).select("note_id", "user_id", "c.role", "c.term")
    known_kw = "|".join(f"(?:{g})" for g in _known(rules, "keyword"))
    known_unit = "|".join(f"(?:{g})" for g in _known(rules, "unit"))
    is_known = F.when(F.col("role") == "keyword", F.regexp_like("term", F.lit(f"^(?:{known_kw})$"))).otherwise(
        F.regexp_like("term", F.lit(f"^(?:{known_unit})$"))
    )
    per_note = words.where(~is_known).groupBy("role", "term", "note_id").agg(F.first("user_id").alias("user_id"))
    return (
        per_note.groupBy("role", "term")
        .agg(
            F.count(F.lit(1)).alias("n_notes"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("note_id").alias("example_note_id"),
        )
        .where(F.col("n_notes") >= min_notes)
        .orderBy(F.col("n_notes").desc(), "role", "term")
    )


def distinct_terms(extra_terms: DataFrame) -> list[tuple[tuple, ExtraTerm]]:
    """The different entries among the active terms, with the term each stands for once trimmed and lower-cased."""
    active = extra_terms.where(F.col("retired_at").isNull()).select("metric", "role", "term", "factor").distinct()
    return [
        (tuple(r), ExtraTerm(r["metric"].strip().lower(), r["role"].strip().lower(), r["term"].strip().lower(), r["factor"]))
        for r in active.orderBy("metric", "role", "term", "factor").collect()
    ]


def extra_term_effects(log: DataFrame, extra_terms: DataFrame, rules: RuleSet = BUILTIN_RULES) -> DataFrame:
    """What each active extra term does on its own to the metric it belongs to, over all current notes.

    ``n_filled`` counts notes whose value is missing or 0 without the term and above 0
    with it, ``n_changed`` all others whose value differs. All terms are judged in one
    scan: a note meets the rules extended by a term only where it contains that term.
    The terms are a small configuration and become part of the plan.
    """
    entries = distinct_terms(extra_terms)
    judged = sorted({t for _, t in entries if t.metric in TERM_METRICS and t.term}, key=repr)
    text = F.col("clean")

    def outcome(number: int, term: ExtraTerm):
        name = TERM_METRICS[term.metric]
        extended = extend_rules(rules, [term])
        value = cue_column(text, extended.junk) if name == extended.junk.name else metric_column(text, extended.metric(name))
        both = F.struct(F.lit(number).alias("number"), F.col(name).cast("double").alias("before"), value.cast("double").alias("after"))
        return F.when(text.contains(term.term), both)

    def effect(o):
        filled = (F.coalesce(o["before"], F.lit(0.0)) == 0) & F.coalesce(o["after"] > 0, F.lit(False))
        return F.struct(o["number"].alias("number"), filled.alias("filled"))

    keyed = ["note_id", "revision", "is_deleted"]
    cleaned = log.select(*keyed, normalize_text("note", True).alias("clean"))
    measured = cleaned.select(*keyed, "clean", *metric_columns(text, rules))
    none = F.array().cast("array<struct<number:int,before:double,after:double>>")
    outcomes = F.array(*[outcome(i, t) for i, t in enumerate(judged)]) if judged else none
    changed = F.filter(outcomes, lambda o: o.isNotNull() & ~o["before"].eqNullSafe(o["after"]))
    effects = measured.select(*keyed, F.transform(changed, effect).alias("effects"))
    current = latest_revisions(effects, [*keyed, "effects"]).where(~F.col("is_deleted"))
    counts = (
        current.select(F.explode("effects").alias("effect"))
        .groupBy("effect.number")
        .agg(F.count_if("effect.filled").alias("n_filled"), F.count_if(~F.col("effect.filled")).alias("n_changed"))
    )

    numbers = {t: i for i, t in enumerate(judged)}
    known = log.sparkSession.createDataFrame(
        [(*entry, numbers.get(t)) for entry, t in entries],
        "e_metric string, e_role string, e_term string, e_factor double, number int",
    )
    same = [F.col(c).eqNullSafe(F.col(f"e_{c}")) for c in ("metric", "role", "term", "factor")]
    active = extra_terms.where(F.col("retired_at").isNull())
    return (
        active.join(known, same[0] & same[1] & same[2] & same[3])
        .join(counts, "number", "left")
        .select("term_id", "metric", "role", "term", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_filled", "n_changed")])
    )
