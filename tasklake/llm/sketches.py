"""Fingerprint documents with invertible Bloom lookup tables of paragraph digests.

A paragraph is a line; long lines are cut further after words chosen by their
hash, so that an edit changes only the pieces it touches. Each paragraph's digest
is added to three cells of a small table, which is the document's fingerprint.
Subtracting the tables of two versions cancels what they share. A cell that one
digest is left in reveals it; taking it out of its other cells reveals more, until
the paragraphs that differ are known. If this gets stuck, the versions differ in
more paragraphs than the table can hold, and it is tried again with a larger one.

All documents of a batch are sketched and peeled together in numpy.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasklake.llm.text import U64, RollingHash, column_bytes, mix, slices, span_hashes, word_bounds

# Cells of a stored fingerprint; it recovers about seven paragraphs.
CELLS = 12
# Each retry has so many times the cells.
GROWTH = 8
# Words of a piece of a long line, on average.
PIECE_WORDS = 6
_SALTS = tuple(U64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs of all texts, and the index of the text of each.

    The second of two equal paragraphs of a text has another digest than the first.
    """
    data, offsets = column_bytes(texts)
    starts, ends, firsts = word_bounds(data, offsets)
    if not starts.size:
        return np.empty(0, U64), np.empty(0, np.int64)
    words = span_hashes(data, starts, ends)
    lines = np.cumsum(data == 10)
    last = words % U64(PIECE_WORDS) == 0
    last[:-1] |= lines[starts[1:]] != lines[starts[:-1]]
    last[firsts[1:][firsts[1:] > 0] - 1] = True
    end = np.flatnonzero(last) + 1
    first = np.append(0, end[:-1])
    text = np.searchsorted(firsts, first, "right") - 1
    digests = RollingHash(words, 0x9E3779B97F4A7C15).of(first, end)
    order = np.lexsort((digests, text))
    digests, text = digests[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (text[1:] != text[:-1])
    at = np.arange(len(order))
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(digests + repeat.astype(U64) * _SALTS[0]), text


def _cells(digests: np.ndarray, text: np.ndarray, cells: int) -> list[np.ndarray]:
    third = cells // 3
    return [text * cells + i * third + (mix(digests ^ _SALTS[i]) % U64(third)).astype(np.int64) for i in range(3)]


def tables(digests: np.ndarray, text: np.ndarray, n: int, cells: int) -> np.ndarray:
    """The tables of ``n`` texts: for each cell, the count and sums of digests and of their checks."""
    out = np.zeros((3, n * cells), U64)
    for at in _cells(digests, text, cells):
        out[0] += np.bincount(at, minlength=n * cells).astype(U64)
        np.add.at(out[1], at, digests)
        np.add.at(out[2], at, mix(digests ^ _SALTS[3]))
    return out


def peel(difference: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """How many digests differ in each of ``n`` subtracted tables, and whether all were recovered."""
    count, keys, checks = difference.copy()
    found = np.zeros(n, np.int64)
    while True:
        live = np.flatnonzero((count == U64(1)) | (count == ~U64(0)))
        sign = count[live]
        digest = keys[live] * sign  # a count of -1 negates the sums
        check = mix(digest ^ _SALTS[3])
        pure = check * sign == checks[live]
        live, sign, digest, check = live[pure], sign[pure], digest[pure], check[pure]
        if not live.size:
            break
        # A digest may be alone in more than one of its cells, but is taken out once.
        alone = np.zeros(len(count), bool)
        alone[live] = True
        text = live // cells
        places = _cells(digest, text, cells)
        own = live % cells // (cells // 3)
        once = (own == 0) | ~alone[places[0]] & ((own == 1) | ~alone[places[1]])
        text, sign, digest, check = text[once], sign[once], digest[once], check[once]
        found += np.bincount(text, minlength=n)
        for at in places:
            np.subtract.at(count, at[once], sign)
            np.subtract.at(keys, at[once], digest * sign)
            np.subtract.at(checks, at[once], check * sign)
    return found, ~(count.reshape(n, cells).any(1) | keys.reshape(n, cells).any(1))


def likeness(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared paragraphs of each pair of texts as a part of all their paragraphs; 1 for two empty texts.

    ``one`` and ``two`` come from ``paragraphs`` of ``n`` texts each.
    """
    total = np.bincount(one[1], minlength=n) + np.bincount(two[1], minlength=n)
    differ, left, cells = np.zeros(n, np.int64), np.arange(n), CELLS
    while left.size:
        place = np.full(n, -1)
        place[left] = np.arange(len(left))
        sides = [(d[place[t] >= 0], place[t][place[t] >= 0]) for d, t in (one, two)]
        a, b = (tables(d, t, len(left), cells) for d, t in sides)
        found, done = peel(a - b, len(left), cells)
        differ[left[done]] = found[done]
        left, cells = left[~done], cells * GROWTH
    return np.where(total + differ > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)


def written(paragraphs_of: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    """The tables with ``CELLS`` cells of ``n`` texts, in base64."""
    counts, keys, checks = (x.reshape(n, CELLS) for x in tables(*paragraphs_of, n, CELLS))
    raw = np.concatenate([counts.astype("<u4").view(np.uint8), keys.astype("<u8").view(np.uint8),
                          checks.astype("<u4").view(np.uint8)], axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in raw]


def compare_versions(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint texts and tell how alike other versions of them are.

    Every column named in ``others`` is compared with the column ``text``. These
    columns are replaced by ``<name>_fingerprint`` (a string) each and, for others,
    ``<name>_likeness`` (0 to 1). Null reads as an empty text. Equal texts have
    equal fingerprints.
    """
    kept = [c for c in rows.columns if c not in (text, *others)]

    def compare(batches):
        for batch in batches:
            for part in slices(batch, text):
                n = part.num_rows
                base = paragraphs(part.column(text))
                out = {c: part.column(c) for c in kept} | {f"{text}_fingerprint": pa.array(written(base, n), pa.string())}
                for name in others:
                    other = paragraphs(part.column(name))
                    out |= {f"{name}_fingerprint": pa.array(written(other, n), pa.string()),
                            f"{name}_likeness": pa.array(likeness(base, other, n), pa.float64())}
                yield pa.record_batch(out)

    schema = rows.select(*kept).schema.add(f"{text}_fingerprint", "string")
    for name in others:
        schema = schema.add(f"{name}_fingerprint", "string").add(f"{name}_likeness", "double")
    return rows.mapInArrow(compare, schema)
