"""Credentials in text: fixed rules, plus formats learned from the credentials they find.

Examples of each kind of credential form a prefix tree over character classes.  States
whose continuations are statistically compatible are merged, which leaves a small
probabilistic automaton per kind.  Every other token long enough to be a credential is
then scored by how likely an automaton makes it, and reported when it fits a format as
well as nearly all examples do and is far less likely as ordinary text.  What is ordinary is
counted over all tokens of the corpus, so a format that looks like plain words finds nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrow import ragged_positions, slices_by_bytes

# Kinds found by rule, in the order in which spans with one start are listed.
RULE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "format"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_LEAST_CHARS = 8
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{8,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Character classes of the automata's alphabet, with the number of characters in each.
_CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
_CLASS_OF = {c: name for name, chars in _CLASSES.items() for c in chars} | {c: c for c in "+/_.=-"}
_CLASS_COST = {name: math.log2(len(chars)) for name, chars in _CLASSES.items()} | {c: 0.0 for c in "+/_.=-"}
_UNSEEN_COST = 20.0
_END = " "  # stands for the end of a token among the classes
# The class of each byte, by its place in _NAMES; bytes outside tokens have that of _END.
_NAMES = [_END, *_CLASS_COST]
_NUMBERS = np.zeros(256, dtype=np.int64)
for _char, _name in _CLASS_OF.items():
    _NUMBERS[ord(_char)] = _NAMES.index(_name)
_TO_CLASSES = str.maketrans(_CLASS_OF)


def rule_matches(text: str) -> tuple[list[tuple[str, int, int, str]], list[tuple[int, int]]]:
    """Credentials found by rule as ``kind, start, end, value``, and the spans of all tokens of 8 or more characters."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    # Access keys and hex runs are parts of long tokens, so one scan of the text finds all three.
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    for start, end in tokens:
        if end - start < 16:
            continue
        found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text, start, end)]
        found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text, start, end)]
    return found, tokens


def class_pairs(texts: pa.Array) -> np.ndarray:
    """How often each class follows each other one in the tokens of 8 or more characters, ends included."""
    pairs = np.zeros(len(_NAMES) ** 2, dtype=np.int64)
    for a, b in slices_by_bytes(texts, 1 << 20):
        data = "\n".join(["", *(t or "" for t in texts.slice(a, b - a).to_pylist()), ""]).encode()
        classes = _NUMBERS[np.frombuffer(data, dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(classes > 0))  # last position before each token, then last one of it
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= _LEAST_CHARS
        steps = ragged_positions(starts[long], (ends - starts)[long] + 1)
        pairs += np.bincount(classes[steps] * len(_NAMES) + classes[steps + 1], minlength=len(pairs))
    return pairs


def ordinary_costs(pairs: np.ndarray) -> dict[str, float]:
    """Cost in bits of each class after each other one, from their counts."""
    counts = np.reshape(pairs, (len(_NAMES), -1)) + 1.0
    costs = -np.log2(counts / counts.sum(axis=1, keepdims=True))
    return {x + y: float(costs[i, j]) for i, x in enumerate(_NAMES) for j, y in enumerate(_NAMES)}


@dataclass
class Automaton:
    """A probabilistic automaton: for each state, the cost in bits of each class, or the end, and the next state.

    ``worst`` is the cost per character that all but one in fifty examples stay within, and
    ``ordinary`` what classes cost in ordinary text.
    """

    arcs: list[dict[str, tuple[float, int]]]
    ordinary: dict[str, float]
    worst: float = 0.0

    def bits(self, classes: str) -> float:
        """Cost of a token's classes and its end."""
        state, bits = 0, 0.0
        for name in classes + _END:
            cost, state = self.arcs[state].get(name, (_UNSEEN_COST, state))
            bits += cost
        return bits

    def bits_per_character(self, token: str) -> float:
        return self.class_bits_per_character(token.translate(_TO_CLASSES))

    def class_bits_per_character(self, classes: str) -> float:
        return (self.bits(classes) + sum(map(_CLASS_COST.__getitem__, classes))) / len(classes)

    def accepts(self, classes: str) -> bool:
        """True for a token that fits, and is at least 1,000 times as likely as in ordinary text."""
        ordinary = sum(self.ordinary[x + y] for x, y in zip(_END + classes, classes + _END))
        return self.bits(classes) + 10 <= ordinary and self.class_bits_per_character(classes) <= self.worst + 1e-9


def infer(examples: Iterable[str], ordinary: dict[str, float] | None = None, confidence: float = 0.05) -> Automaton:
    """Merge compatible states of the examples' prefix tree.

    Two states are compatible when the shares of examples that end there, and of those
    that go on with each class, differ by less than a Hoeffding bound at ``confidence``,
    and the same holds for the states reached from them.  Without ``ordinary`` costs, all
    classes count as equally likely in ordinary text.
    """
    examples = sorted(set(examples))
    count, ends, arcs = [0], [0], [{}]  # arcs: class -> [next state, number of examples]
    for example in examples:
        state = 0
        count[0] += 1
        for char in example:
            arc = arcs[state].get(_CLASS_OF[char])
            if arc is None:
                arc = arcs[state][_CLASS_OF[char]] = [len(arcs), 0]
                count.append(0)
                ends.append(0)
                arcs.append({})
            arc[1] += 1
            state = arc[0]
            count[state] += 1
        ends[state] += 1
    width = math.sqrt(0.5 * math.log(2 / confidence))

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > width * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def compatible(red: int, blue: int) -> bool:
        todo = [(red, blue)]
        while todo:
            r, b = todo.pop()
            n, m = count[r], count[b]
            if differ(ends[r], n, ends[b], m):
                return False
            for name in arcs[r].keys() | arcs[b].keys():
                x, y = arcs[r].get(name), arcs[b].get(name)
                if differ(x[1] if x else 0, n, y[1] if y else 0, m):
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def fold(red: int, blue: int) -> None:
        todo = [(red, blue)]
        while todo:
            r, b = todo.pop()
            count[r] += count[b]
            ends[r] += ends[b]
            for name, (target, n) in arcs[b].items():
                own = arcs[r].get(name)
                if own is None:
                    arcs[r][name] = [target, n]
                else:
                    own[1] += n
                    todo.append((own[0], target))

    kept = [0]
    while True:
        # States next to the kept ones, the best supported first.
        known = set(kept)
        edge = [(-arc[1], r, name) for r in kept for name, arc in arcs[r].items() if arc[0] not in known]
        if not edge:
            break
        _, parent, name = min(edge)
        blue = arcs[parent][name][0]
        match = next((r for r in kept if compatible(r, blue)), None)
        if match is None:
            kept.append(blue)
        else:
            arcs[parent][name][0] = match
            fold(match, blue)
    number = {state: i for i, state in enumerate(kept)}
    automaton = Automaton([
        {name: (-math.log2(n / count[s]), number[target]) for name, (target, n) in arcs[s].items()}
        | ({_END: (-math.log2(ends[s] / count[s]), number[s])} if ends[s] else {}) for s in kept
    ], ordinary or ordinary_costs(np.zeros(len(_NAMES) ** 2)))
    costs = sorted(map(automaton.bits_per_character, examples))
    automaton.worst = costs[len(costs) - 1 - len(costs) // 50]
    return automaton


def learn_formats(docs: DataFrame, text_col: str = "text", examples_per_kind: int = 400) -> dict[str, Automaton]:
    """One automaton per kind, from the credentials that the rules find in all documents.

    Of each kind at most ``examples_per_kind`` distinct values of up to 200 characters teach
    the automaton, spread by a hash of the value.  Without examples there is no automaton.
    """

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(k, v) for t in batch.column(0) for k, _, _, v in rule_matches(t.as_py() or "")[0]}
            pairs = sorted((k, v) for k, v in found if len(v) <= 200)
            counts = class_pairs(batch.column(0))
            steps = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in pairs] + [None] * len(steps), pa.string()),
                pa.array([v for _, v in pairs] + steps.astype(str).tolist(), pa.string()),
                pa.array(np.concatenate([np.zeros(len(pairs), np.int64), counts[steps]])),
            ], names=["kind", "value", "n"])

    # The lowest hash, not the lowest value: the sample must not lean to one format as values grow in number.
    order = F.xxhash64("value")
    bucket = F.pmod(order, F.lit(examples_per_kind))
    rows = (
        docs.select(F.col(text_col).alias("text")).mapInArrow(values, "kind string, value string, n long")
        # Rows without a kind count pairs of classes, at most 144 different ones.
        .groupBy("kind", F.when(F.col("kind").isNull(), F.col("value").cast("long")).otherwise(bucket).alias("bucket"))
        .agg(F.min_by("value", order).alias("value"), F.sum("n").alias("n")).collect()
    )
    kinds: dict[str, list[str]] = {}
    pairs = np.zeros(len(_NAMES) ** 2)
    for row in rows:
        if row.kind is None:
            pairs[row.bucket] = row.n
        else:
            kinds.setdefault(row.kind, []).append(row.value)
    ordinary = ordinary_costs(pairs)
    return {kind: infer(examples, ordinary) for kind, examples in sorted(kinds.items())}


class _Verdicts(dict):
    """Whether any format accepts a token, by the token's classes."""

    def __init__(self, formats: dict[str, Automaton]):
        super().__init__()
        self.formats = list(formats.values())

    def __missing__(self, classes: str) -> bool:
        if len(self) > 200_000:
            self.clear()
        value = self[classes] = any(f.accepts(classes) for f in self.formats)
        return value


def spans_of(text: str | None, verdicts: _Verdicts) -> list[tuple[str, int, int]]:
    """All credential spans of a text as ``kind, start, end``, by start and then kind.

    A token of 8 or more characters counts as ``format`` when a learned format accepts it and it
    touches no span found by rule.
    """
    if not text:
        return []
    found, tokens = rule_matches(text)
    spans = [(kind, start, end) for kind, start, end, _ in found]
    if verdicts.formats:
        rule_spans = list(spans)
        spans += [
            (LEARNED_KIND, start, end) for start, end in tokens
            if verdicts[text[start:end].translate(_TO_CLASSES)] and not any(a < end and start < b for _, a, b in rule_spans)
        ]
    order = (*RULE_KINDS, LEARNED_KIND)
    return sorted(spans, key=lambda s: (s[1], order.index(s[0]), s[2]))


def find_secrets(spark: SparkSession, text: Column, formats: dict[str, Automaton]) -> Column:
    """Credential spans of each text as an array of ``kind, start, end``.

    Positions count characters (code points), the end exclusive.  Null and empty texts have
    no spans.
    """
    shared = spark.sparkContext.broadcast(formats)
    kind = "array<struct<kind:string,start:int,end:int>>"
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(texts: pa.Array) -> pa.Array:
        verdicts = _Verdicts(shared.value)
        return pa.array(
            [[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t.as_py(), verdicts)] for t in texts],
            pa.list_(item),
        )

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)(text)


def redact(spark: SparkSession, text: Column, formats: dict[str, Automaton], mark: str = "[SECRET]") -> Column:
    """The text with each credential replaced by ``mark``; overlapping spans count as one, null stays null."""
    shared = spark.sparkContext.broadcast(formats)

    def cleaned(text: str | None, verdicts: _Verdicts) -> str | None:
        parts, at = [], 0
        for _, start, end in spans_of(text, verdicts):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text

    def run(texts: pa.Array) -> pa.Array:
        verdicts = _Verdicts(shared.value)
        parts = [pa.array([cleaned(t.as_py(), verdicts) for t in texts.slice(a, b - a)], pa.string()) for a, b in slices_by_bytes(texts, 1 << 20)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text)
