"""Extraction rules for the eight daily metrics, compiled to Spark Columns.

A rule matches *keyword, gap, number, optional spaces, unit* on the cleaned
note text (see :mod:`daylog.functions.text`). Every rule scans the whole
text on its own, left to right, without overlapping matches. A metric keeps
either the last matched number or the sum over all matches, and a metric with
two patterns (water in litres or ml, screen time in hours or minutes) prefers
the first pattern whenever it matched anywhere in the note.

Rules can be extended with extra keywords, units and junk-food cue words
(:class:`ExtraTerm`); each term becomes one more literal alternative of the
matching group, and an added unit carries its own multiplier to the metric's
base unit.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: digits with an optional decimal part (two capture groups).
DECIMAL = r"(\d+(\.\d+)?)"
# A whole number (one capture group).
INTEGER = r"(\d+)"
# Gaps between keyword and number: spaces only, or any run of non-digits.
TIGHT = r"\s*"
LOOSE = r"\D*"


@dataclass(frozen=True)
class Pattern:
    """One regex of a metric: ``(keywords)gap(number)\\s*(units)``."""

    keywords: str  # regex alternatives of the keyword group
    gap: str
    number: str  # DECIMAL, INTEGER or another single-number group
    units: str | None  # regex alternatives of the unit group, None if no unit
    multiplier: float = 1.0  # turns the number into the metric's base unit
    extra_keywords: tuple[str, ...] = ()
    extra_units: tuple[tuple[str, float], ...] = ()  # (literal, multiplier)

    def regex(self, linear: bool = True) -> str:
        """The pattern. With ``linear`` a loose gap stops at the next keyword:
        the same numbers match, since the search starts anew there, but a long
        text of keywords without numbers takes linear time."""
        kw = _alternatives(self.keywords, self.extra_keywords)
        gap = f"(?:(?!{kw})\\D)*+" if linear and self.gap == LOOSE else self.gap
        units = _alternatives(self.units, tuple(u for u, _ in self.extra_units))
        head = f"({kw}){gap}{self.number}"
        if self.units is not None:
            return f"{head}\\s*({units})"
        if self.extra_units:
            return f"{head}(?:\\s*({units}))?"
        return head

    @property
    def number_group(self) -> int:
        return 2

    @property
    def unit_group(self) -> int:
        return 2 + _count_groups(self.number)


@dataclass(frozen=True)
class Metric:
    """A daily metric: its patterns (in precedence order) and its reducer."""

    name: str
    patterns: tuple[Pattern, ...]
    reducer: str  # 'last' (NULL when nothing matches) or 'sum' (0 when nothing matches)


@dataclass(frozen=True)
class CueMetric:
    """A 0/1 metric that fires when any cue word occurs in the text."""

    name: str
    cues: str  # regex alternatives
    extra_cues: tuple[str, ...] = ()

    def regex(self) -> str:
        return f"({_alternatives(self.cues, self.extra_cues)})"


@dataclass(frozen=True)
class RuleSet:
    metrics: tuple[Metric, ...]
    junk: CueMetric

    def metric(self, name: str) -> Metric:
        for m in self.metrics:
            if m.name == name:
                return m
        raise KeyError(name)


# The built-in Thai and English rules. Keyword, number and unit groups are
# the exact alternatives the project's rules use; the comment on each line
# names the metric it fills.
SLEEP_KEYWORDS = "นอน|หลับ|sleep"
SLEEP_UNITS = r"ชม\.|ชั่วโมง|h|hr|hrs?"
STEPS_KEYWORDS = "เดิน|ก้าว|steps?"
STEPS_NUMBER = r"(\d{3,6})"
EXERCISE_KEYWORDS = "วิ่ง|ออกกำลังกาย|exercise|workout|ปั่น|โยคะ|วิดพื้น"
MINUTE_UNITS = "นาที|mins?|m"
COFFEE_KEYWORDS = "กาแฟ|coffee|เอสเปรสโซ่|ลาเต้"
COFFEE_UNITS = "แก้ว|cups?"
WATER_KEYWORDS = "น้ำ|water"
SCREEN_KEYWORDS = "จอ|มือถือ|หน้าจอ|screen"
SCREEN_HOUR_UNITS = r"ชม\.|ชั่วโมง|h|hr"
ALCOHOL_KEYWORDS = "เบียร์|ไวน์|เหล้า|alcohol|beer|wine"
ALCOHOL_UNITS = "แก้ว|ดริ๊งค์|drinks?"
JUNK_CUES = "ฟาสต์ฟู้ด|ของทอด|ของหวาน|ขนม|junk|soda|โซดาหวาน"

BUILTIN_RULES = RuleSet(
    metrics=(
        Metric("sleep_hours", (Pattern(SLEEP_KEYWORDS, TIGHT, DECIMAL, SLEEP_UNITS),), "last"),
        Metric("steps", (Pattern(STEPS_KEYWORDS, TIGHT, STEPS_NUMBER, None),), "last"),
        Metric("exercise_min", (Pattern(EXERCISE_KEYWORDS, LOOSE, INTEGER, MINUTE_UNITS),), "last"),
        Metric("coffee_cups", (Pattern(COFFEE_KEYWORDS, LOOSE, INTEGER, COFFEE_UNITS),), "sum"),
        Metric(
            "water_ml",
            (
                Pattern(WATER_KEYWORDS, LOOSE, DECIMAL, "l", multiplier=1000.0),  # litres
                Pattern(WATER_KEYWORDS, LOOSE, INTEGER, "ml"),  # millilitres
            ),
            "last",
        ),
        Metric(
            "screen_time_min",
            (
                Pattern(SCREEN_KEYWORDS, LOOSE, DECIMAL, SCREEN_HOUR_UNITS, multiplier=60.0),  # hours
                Pattern(SCREEN_KEYWORDS, LOOSE, INTEGER, MINUTE_UNITS),  # minutes
            ),
            "last",
        ),
        Metric("alcohol_units", (Pattern(ALCOHOL_KEYWORDS, LOOSE, INTEGER, ALCOHOL_UNITS),), "sum"),
    ),
    junk=CueMetric("junk_food", JUNK_CUES),
)

METRIC_NAMES = (
    "sleep_hours",
    "steps",
    "exercise_min",
    "coffee_cups",
    "water_ml",
    "screen_time_min",
    "alcohol_units",
    "junk_food",
)

# Metric names used in the extra-terms table, mapped to the daily columns.
TERM_METRICS = {
    "sleep": "sleep_hours",
    "steps": "steps",
    "exercise": "exercise_min",
    "coffee": "coffee_cups",
    "water": "water_ml",
    "screen": "screen_time_min",
    "alcohol": "alcohol_units",
    "junk": "junk_food",
}


@dataclass(frozen=True)
class ExtraTerm:
    metric: str  # one of TERM_METRICS' keys
    role: str  # 'keyword', 'unit' or 'cue'
    term: str
    factor: float | None = None


def escape_literal(term: str) -> str:
    """Escape regex metacharacters so a term matches literally (Java and RE2)."""
    special = set(".^$*+?()[]{}|\\-/")
    return "".join("\\" + ch if ch in special else ch for ch in term)


def extend_rules(rules: RuleSet, terms: list[ExtraTerm]) -> RuleSet:
    """Rules with the given extra keywords, units and cue words appended.

    Terms are trimmed and lower-cased, and exact repeats count once. A
    keyword joins every pattern of its metric; a unit joins one pattern: for
    water the litre pattern when its factor is 1000, else the ml pattern; for
    screen time the hour pattern when its factor is 60, else the minute
    pattern; for other metrics their only pattern.
    """
    seen: set[tuple[str, str, str]] = set()
    metrics = {m.name: m for m in rules.metrics}
    junk = rules.junk
    for t in terms:
        term = t.term.strip().lower()
        key = (t.metric, t.role, term)
        if not term or key in seen or t.metric not in TERM_METRICS:
            continue
        seen.add(key)
        lit = escape_literal(term)
        col = TERM_METRICS[t.metric]
        if t.role == "cue" or col == "junk_food":
            if col == "junk_food":
                junk = replace(junk, extra_cues=junk.extra_cues + (lit,))
            continue
        m = metrics[col]
        if t.role == "keyword":
            pats = tuple(replace(p, extra_keywords=p.extra_keywords + (lit,)) for p in m.patterns)
        elif t.role == "unit":
            factor = 1.0 if t.factor is None else float(t.factor)
            idx = 0
            if len(m.patterns) == 2:
                first_multiplier = m.patterns[0].multiplier
                idx = 0 if factor == first_multiplier else 1
            pats = tuple(
                replace(p, extra_units=p.extra_units + ((lit, factor),)) if i == idx else p
                for i, p in enumerate(m.patterns)
            )
        else:
            continue
        metrics[col] = replace(m, patterns=pats)
    return RuleSet(tuple(metrics[m.name] for m in rules.metrics), junk)


def _alternatives(builtin: str | None, extra: tuple[str, ...]) -> str:
    parts = [builtin] if builtin else []
    parts.extend(extra)
    return "|".join(parts)


def _count_groups(regex: str) -> int:
    n, i = 0, 0
    while i < len(regex):
        ch = regex[i]
        if ch == "\\":
            i += 2
            continue
        if ch == "(" and not regex.startswith("(?", i):
            n += 1
        i += 1
    return n


# ---------------------------------------------------------------------------
# Compilation to Spark Columns
# ---------------------------------------------------------------------------


def _matches(text: Column, p: Pattern, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(p.regex()), F.lit(group))


def _unit_multiplier(p: Pattern, unit: Column) -> Column:
    """Multiplier for a matched unit: built-in units keep the pattern's own."""
    if not p.extra_units:
        return F.lit(p.multiplier)
    expr = None
    if p.units is not None:
        expr = F.when(F.regexp_like(unit, F.lit(f"^(?:{p.units})$")), F.lit(p.multiplier))
    for lit_regex, factor in p.extra_units:
        cond = F.regexp_like(unit, F.lit(f"^(?:{lit_regex})$"))
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.otherwise(F.lit(p.multiplier))


def _last(text: Column, p: Pattern) -> Column:
    nums = _matches(text, p, p.number_group)
    value = F.try_element_at(nums, F.lit(-1)).cast("double")
    if not p.extra_units:
        return value * F.lit(p.multiplier) if p.multiplier != 1.0 else value
    units = _matches(text, p, p.unit_group)
    return value * _unit_multiplier(p, F.try_element_at(units, F.lit(-1)))


def _total(text: Column, p: Pattern) -> Column:
    nums = _matches(text, p, p.number_group)
    if not p.extra_units:
        total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
        return total * F.lit(p.multiplier) if p.multiplier != 1.0 else total
    units = _matches(text, p, p.unit_group)
    pairs = F.arrays_zip(nums.alias("n"), units.alias("u"))
    return F.aggregate(
        pairs,
        F.lit(0.0),
        lambda acc, x: acc + x["n"].cast("double") * _unit_multiplier(p, x["u"]),
    )


def metric_column(text: Column, metric: Metric) -> Column:
    """The metric's value for one cleaned text."""
    if metric.reducer == "last":
        return F.coalesce(*[_last(text, p) for p in metric.patterns]) if len(metric.patterns) > 1 else _last(
            text, metric.patterns[0]
        )
    parts = [_total(text, p) for p in metric.patterns]
    out = parts[0]
    for part in parts[1:]:
        out = out + part
    return out


def cue_column(text: Column, cue: CueMetric) -> Column:
    return F.regexp_like(text, F.lit(cue.regex())).cast("int")


def found_column(text: Column, metric: Metric | CueMetric) -> Column:
    """True when any pattern of the metric matches somewhere in the text."""
    if isinstance(metric, CueMetric):
        return F.regexp_like(text, F.lit(metric.regex()))
    cond = None
    for p in metric.patterns:
        c = F.regexp_like(text, F.lit(p.regex()))
        cond = c if cond is None else (cond | c)
    return cond


def metric_columns(text: Column, rules: RuleSet = BUILTIN_RULES) -> list[Column]:
    """The eight metric Columns, aliased, in the standard column order."""
    cols = [metric_column(text, m).alias(m.name) for m in rules.metrics]
    cols.append(cue_column(text, rules.junk).alias(rules.junk.name))
    return cols


def all_regexes(rules: RuleSet = BUILTIN_RULES) -> list[str]:
    out = [p.regex() for m in rules.metrics for p in m.patterns]
    out.append(rules.junk.regex())
    return out


# ---------------------------------------------------------------------------
# The same rules as DuckDB SQL text (reference queries for tests)
# ---------------------------------------------------------------------------


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _last_sql(text: str, p: Pattern) -> str:
    v = f"TRY_CAST(regexp_extract_all({text}, {_sql_str(p.regex(linear=False))}, {p.number_group})[-1] AS DOUBLE)"
    return f"({v} * {p.multiplier})" if p.multiplier != 1.0 else v


def _total_sql(text: str, p: Pattern) -> str:
    m = f"regexp_extract_all({text}, {_sql_str(p.regex(linear=False))}, {p.number_group})"
    v = f"coalesce(list_sum(list_transform({m}, lambda x: CAST(x AS DOUBLE))), 0.0)"
    return f"({v} * {p.multiplier})" if p.multiplier != 1.0 else v


def metric_sql(text: str, metric: Metric) -> str:
    if any(p.extra_units for p in metric.patterns):
        raise ValueError("SQL text is only generated for rules without extra units")
    if metric.reducer == "last":
        parts = [_last_sql(text, p) for p in metric.patterns]
        return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"
    return " + ".join(_total_sql(text, p) for p in metric.patterns)


def cue_sql(text: str, cue: CueMetric) -> str:
    return f"CAST(regexp_matches({text}, {_sql_str(cue.regex())}) AS INTEGER)"


def found_sql(text: str, metric: Metric | CueMetric) -> str:
    if isinstance(metric, CueMetric):
        return f"regexp_matches({text}, {_sql_str(metric.regex())})"
    return "(" + " OR ".join(f"regexp_matches({text}, {_sql_str(p.regex(linear=False))})" for p in metric.patterns) + ")"


def metrics_sql(text: str, rules: RuleSet = BUILTIN_RULES) -> str:
    """Comma-separated SQL select items for the eight metrics."""
    items = [f"{metric_sql(text, m)} AS {m.name}" for m in rules.metrics]
    items.append(f"{cue_sql(text, rules.junk)} AS {rules.junk.name}")
    return ",\n  ".join(items)
