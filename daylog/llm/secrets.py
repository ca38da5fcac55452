"""Secrets in documents: fixed patterns, and formats learnt from what they find.

Three patterns find assigned credentials, access keys and long hexadecimal
strings. What they find in the corpus, labelled by pattern, is a sample of
credential formats: the strings form a prefix tree, whose statistically compatible
states are merged into a probabilistic automaton for each kind. Every other long
string with a digit is then scored by these automata against one learnt from
ordinary words, and those that look like a credential are reported as `format`. What
a pattern leaves of a longer string is scored on its own.

Spark spreads the texts as Arrow batches; whole texts are searched. The automata are
learnt on the driver from at most `SAMPLE` strings of each kind, chosen by hash; a long
credential teaches in pieces of `PIECE` characters.

Defined results: a null text is treated as empty and has no secrets. Offsets count
code points, the end is exclusive. Repeated rows are searched alike. An input
column named `secrets` is replaced; masking replaces `text` and, if there is one,
`n_chars`.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylog.llm.cluster import ship_package, stored

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Access keys, hexadecimal strings and further candidates all lie within such runs.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
SAMPLE = 300
PIECE = 64
# Characters among which an ordinary word is chosen.
NEAR = 200
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
SYMBOLS = {c: "9" for c in "0123456789"} | {c: "f" for c in "abcdef"} | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
SYMBOLS |= {c.upper(): s.upper() for c, s in SYMBOLS.items() if c.isalpha()}
SYMBOL_SIZE = {"9": 10, "f": 6, "z": 20, "F": 6, "Z": 20}
END = ""


@dataclass
class State:
    """A state of a prefix tree or automaton: how often each symbol left it, and to where."""

    counts: dict[str, int] = field(default_factory=dict)
    targets: dict[str, int] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.counts.values())


def prefix_tree(strings: list[str]) -> list[State]:
    states = [State()]
    for string in strings:
        at = 0
        for symbol in (SYMBOLS.get(c, c) for c in string):
            state = states[at]
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            if symbol not in state.targets:
                state.targets[symbol] = len(states)
                states.append(State())
            at = state.targets[symbol]
        states[at].counts[END] = states[at].counts.get(END, 0) + 1
    return states


def compatible(states: list[State], a: int, b: int, bound: float) -> bool:
    """Whether the strings that follow two states may come from one distribution (Hoeffding's bound)."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        x, y = states[a], states[b]
        n, m = x.total, y.total
        if not n or not m:
            continue
        margin = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        for symbol in x.counts.keys() | y.counts.keys():
            if abs(x.counts.get(symbol, 0) / n - y.counts.get(symbol, 0) / m) > margin:
                return False
            if symbol in x.targets and symbol in y.targets:
                pairs.append((x.targets[symbol], y.targets[symbol]))
    return True


def merge_into(states: list[State], keep: int, gone: int) -> None:
    """Adds the tree below `gone` to the automaton at `keep`."""
    pairs = [(keep, gone)]
    while pairs:
        keep, gone = pairs.pop()
        for symbol, count in states[gone].counts.items():
            states[keep].counts[symbol] = states[keep].counts.get(symbol, 0) + count
        for symbol, target in states[gone].targets.items():
            if symbol in states[keep].targets:
                pairs.append((states[keep].targets[symbol], target))
            else:
                states[keep].targets[symbol] = target


def infer_automaton(strings: list[str], confidence: float = 0.05) -> list[State]:
    """A probabilistic automaton for the strings' format, by merging states of their prefix tree.

    States are settled from the start outwards: each next one merges into the first
    settled state it is compatible with, or becomes settled itself.
    """
    states = prefix_tree(sorted(strings))
    bound = math.sqrt(0.5 * math.log(2 / confidence))
    settled = [0]
    frontier = [(0, symbol) for symbol in sorted(states[0].targets)]
    while frontier:
        source, symbol = frontier.pop(0)
        state = states[source].targets[symbol]
        if state in settled:
            continue
        match = next((s for s in settled if compatible(states, s, state, bound)), None)
        if match is None:
            settled.append(state)
            frontier += [(state, x) for x in sorted(states[state].targets)]
        else:
            states[source].targets[symbol] = match
            merge_into(states, match, state)
            frontier += [(s, x) for s in settled for x in sorted(states[s].targets) if states[s].targets[x] not in settled]
    return states


def log_likelihood(automaton: list[State], string: str) -> float:
    """Mean natural logarithm of each character's probability; unseen steps get a small one."""
    at, total = 0, 0.0
    for c in string:
        symbol = SYMBOLS.get(c, c)
        state = automaton[at]
        seen = state.counts.get(symbol, 0)
        total += math.log((seen + 0.05) / (state.total + 1) / SYMBOL_SIZE.get(symbol, 1))
        at = state.targets.get(symbol, at)
    return total / max(1, len(string))


@dataclass
class Formats:
    """Automata by kind, the one of ordinary words, and the lowest lead that counts as a credential."""

    kinds: dict[str, list[State]]
    plain: list[State]
    lead: float = 0.5

    def matches(self, string: str) -> bool:
        if not self.kinds or not any("0" <= c <= "9" for c in string):
            return False
        plain = log_likelihood(self.plain, string)
        return any(log_likelihood(a, string) - plain > self.lead for a in self.kinds.values())


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the three patterns as (start, kind, end), kinds numbered as in `KINDS`."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in RUN.finditer(text):
        start, string = run.start(), run[0]
        found += [(start + m.start(), 1, start + m.end()) for m in ACCESS.finditer(string) if len(m[0]) >= 20]
        found += [(start + m.start(), 2, start + m.end()) for m in HEX.finditer(string) if len(m[0]) >= 24]
    return sorted(found)


def all_spans(text: str, formats: Formats) -> list[tuple[int, int, int]]:
    """The patterns' matches, and candidates outside them whose format is a credential's."""
    found = fixed_spans(text)
    others = without(text, found) if found else text
    return sorted(found + [(run.start(), 3, run.end()) for run in RUN.finditer(others) if formats.matches(run[0])])


def without(text: str, found: list[tuple[int, int, int]]) -> str:
    """The text with blanks in place of the sorted matches, so that all else keeps its position."""
    parts, at = [], 0
    for start, _, end in found:
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def examples(text: str) -> list[dict]:
    """Labelled strings of a text: its credentials by kind, and as `plain` the longest word near a place drawn by hash."""
    labelled = [
        (KINDS[kind], ASSIGN.match(text, start)[2] if kind == 0 else text[start:end])
        for start, kind, end in fixed_spans(text)
    ]
    place = zlib.crc32(text.encode()) % max(1, len(text) - NEAR + 1)
    labelled.append(("plain", max(text[place : place + NEAR].split(), key=len, default="")))
    return [
        {"kind": kind, "value": value[i : i + PIECE]}
        for kind, value in labelled
        for i in range(0, len(value), PIECE)
        if len(value) - i >= 4
    ]


def learn_formats(docs: DataFrame, sample: int = SAMPLE) -> Formats:
    """Automata for the credential formats that occur in `docs`."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for texts in batches:
            yield pa.array([examples(t.as_py() or "") for t in texts], kind)

    strings = stored(
        docs.select(F.explode(labelled(F.col("text"))).alias("x")).select("x.*").distinct(), "secrets"
    )
    chosen = {
        kind: [
            row["value"]
            for row in strings.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample).collect()
        ]
        for kind in (*KINDS[:3], "plain")
    }
    plain = infer_automaton(chosen.pop("plain") or ["word"])
    return Formats({kind: infer_automaton(values) for kind, values in chosen.items() if values}, plain)


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """`docs` with `secrets`: the spans (kind, start, end) in each text, by start, then kind."""

    ship_package(docs.sparkSession)

    @F.arrow_udf(SPAN_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array(
                [
                    [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t.as_py() or "", formats)]
                    for t in texts
                ],
                kind,
            )

    return docs.withColumn("secrets", spans(F.col("text")))


def mask(text: str, formats: Formats) -> str:
    """The text with every secret replaced by its kind in brackets; overlapping ones by the first."""
    parts, at = [], 0
    for start, kind, end in all_spans(text, formats):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """`docs` with the secrets in `text` masked and `n_chars`, if present, counted anew."""

    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if t.as_py() is None else mask(t.as_py(), formats) for t in texts], pa.string())

    clean = docs.withColumn("text", masked(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
