"""Find and mask credentials through a trigram index.

Every rule is a regular expression. From each, a Boolean query over trigrams is
derived: the three-letter sequences that any match must contain. The texts of a
slice are indexed by those trigrams (a posting bitmap each), the postings are
combined as the query says, and only the candidates are searched with the
expression. A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from re import _constants as sre
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.llm.text import column_bytes, slices

# A clause of a query is a list of trigram sets, one of which must be present as a whole.
Query = list[list[frozenset[bytes]]]
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """Clauses, all of which hold for any text that ``pattern`` matches, without regard to case."""
    clauses: Query = []

    def close(strings: set[str]) -> set[str]:
        if strings and min(map(len, strings)) >= 3:
            clauses.append(sorted({frozenset(s[i:i + 3].encode() for i in range(len(s) - 2)) for s in strings}, key=sorted))
        return {""}

    def choices(item) -> set[str] | None:
        """All strings that a part of the expression matches, if they are few."""
        kind, value = item
        if kind is sre.LITERAL:
            return {chr(value).lower()} if value < 128 else None
        if kind is sre.IN and all(k is sre.LITERAL and v < 128 for k, v in value):
            return {chr(v).lower() for _, v in value}
        if kind is sre.SUBPATTERN:
            return sequence(value[3])
        if kind is sre.BRANCH:
            found = [sequence(x) for x in value[1]]
            return None if None in found else set().union(*found)
        if kind is sre.MAX_REPEAT and value[:2] == (0, 1):
            inner = sequence(value[2])
            return None if inner is None else inner | {""}
        return None

    def sequence(items) -> set[str] | None:
        strings = {""}
        for item in items:
            more = choices(item)
            if more is None or len(strings) * len(more) > _MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    strings = {""}
    for item in parser.parse(pattern):
        more = choices(item)
        if more is None or len(strings) * len(more) > _MOST_STRINGS:
            strings = close(strings)
        if more is not None and len(more) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
    close(strings)
    return clauses


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets."""
    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False
    query: Query = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "query", trigram_query(self.pattern))

    def spans(self, text: str):
        flags = re.ASCII | (re.IGNORECASE if self.any_case else 0)
        for found in re.finditer(self.pattern, text, flags):
            if found.end(self.group) - found.start(self.group) >= self.least:
                yield found.start(), found.end(), self.kind


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{16,}"),
)


class TrigramIndex:
    """Postings of the trigrams that some rule asks for, over a column of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.names = sorted({t for r in rules for clause in r.query for option in clause for t in option})
        self.place = {t: i for i, t in enumerate(self.names)}
        self.lookup = np.zeros(1 << 24, np.min_scalar_type(len(self.names)))
        for name, i in self.place.items():
            self.lookup[int.from_bytes(name)] = i + 1

    def postings(self, texts: pa.Array) -> np.ndarray:
        """For each trigram, which texts contain it."""
        data, offsets = column_bytes(texts)
        out = np.zeros((len(self.names) + 1, len(texts)), bool)
        if len(data) > 2:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
            hits = self.lookup[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
            at = np.flatnonzero(hits)
            out[hits[at], np.searchsorted(offsets, at, "right") - 1] = True
        return out[1:]

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """Which texts satisfy a query; all of them if it has no clause."""
        found = np.ones(postings.shape[1], bool)
        for clause in query:
            found &= np.any([postings[[self.place[t] for t in option]].all(0) for option in clause], axis=0)
        return np.flatnonzero(found)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of each whole text as an array of ``kind``, ``start``, ``end`` (exclusive).

    Places count code points. Spans are sorted by start and then in the order of
    ``rules``; those of different kinds may overlap. Null reads as an empty text.
    """
    order = {r.kind: i for i, r in enumerate(rules)}
    built: list[TrigramIndex] = []

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        if not built:
            built.append(TrigramIndex(rules))
        out = []
        for part in slices(pa.record_batch([column], ["text"]), "text"):
            texts = part.column("text").to_pylist()
            postings = built[0].postings(part.column("text"))
            found = [[] for _ in texts]
            for rule in rules:
                for i in built[0].candidates(rule.query, postings):
                    found[i].extend(rule.spans(texts[i] or ""))
            out += [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(x, key=lambda s: (s[0], order[s[2]]))]
                    for x in found]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def masked(text: Column | str, spans: Column | str, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    @F.arrow_udf(T.StringType())
    def cover(column: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, places in zip(column.to_pylist(), found.to_pylist()):
            if places:
                parts, at = [], 0
                for span in places:
                    if span["start"] >= at:
                        parts += [value[at:span["start"]], mask]
                    at = max(at, span["end"])
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pa.array(out, pa.string())

    return cover(text, spans)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Mask the secrets in ``text``; ``n_chars``, if present, follows the new text.

    Texts without secrets and null texts stay as they are, and so do all other columns.
    """
    out = docs.withColumn("text", masked("text", secret_spans("text", rules)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return out.select(*docs.columns)
