"""Whitening, hard negatives and chat windows against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tasklake.llm import chat, negatives, queries, whitening
from tasklake.llm.text import prepare
from tasklake.llm.vectors import pack, unpack

NAN, INF = float("nan"), float("inf")
# Unusable: null, null entry, not finite, too large, of another length, empty.
UNUSABLE = [None, [None, 0.1, 0.2], [NAN, 0.1, 0.2], [0.1, -INF, 0.2], [0.1, 2.0**21, 0.2], [0.1, 0.2], []]


def _vectors(n: int, seed: int = 1) -> list[list[float]]:
    draw = random.Random(seed)
    return [[draw.gauss(0, 0.3) * (i + 1) for i in range(3)] for _ in range(n)]


def _whole(vectors) -> np.ndarray:
    return np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)


def test_cross_products_are_exact():
    for most, rows in ((5, 1), (300, 130), (2**28, 70)):
        x = np.random.default_rng(rows).integers(-most, most, (rows, 4))
        assert (whitening.cross_products(x) == x.T.astype(object) @ x.astype(object)).all()


def test_packed_vectors_come_back():
    x = np.array([[1, -2], [40_000, 0], [-32_768, 5], [2**28 - 1, -2**28]])
    assert (unpack(pack(x), 2) == x).all()


def test_whitening_equals_brute_force_and_skips_unusable_vectors(spark):
    prepare(spark)
    good = _vectors(60)
    rows = [(i, v, "x") for i, v in enumerate(good + good[:7] + UNUSABLE)] + [(None, good[0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(3)
    got = whitening.whiten(df, "embedding", 2).collect()
    x = np.unique(_whole(good), axis=0)
    n, sums = len(x), x.sum(0)
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 2 * (len(good) + 7 + 1)
    for r in got:
        v, k = _whole(good)[(r.vec_id or 0) % len(good)], 3 - r.component
        assert (r.n, r.deviation) == (n, ((n * v - sums)**2).sum()) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs((v - sums / n) @ turn[:, k]) / values[k]**0.5, abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    prepare(spark)
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(3)], "vec_id long, embedding array<float>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(same, "embedding").collect()] == [(1, 0, None)] * 6
    for none in (same.limit(0), same.where("vec_id = 0").selectExpr("vec_id", "cast(null as array<float>) embedding")):
        assert whitening.whiten(none, "embedding").collect() == []


def _mined(rows: dict, anchors) -> set:
    """All negatives by comparing every anchor with every row; ``rows`` maps ids to labels and vectors."""
    out = set()
    for a in anchors:
        scored = sorted((-int(rows[a][1] @ x), i, label) for i, (label, x) in rows.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == rows[a][0]][:5]:
            near = [(i, -s) for s, i, label in scored if label != rows[a][0] and -80 * score <= -100 * s <= -100 * score]
            out |= {(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(near[:5], 1)}
    return out


def test_negatives_equal_brute_force_with_ties_and_unusable_rows(spark):
    good = _vectors(90, 2) + _vectors(90, 2)[:30]
    rows = [(i, v, i % 4, 0) for i, v in enumerate(good)]
    odd = [(1000 + i, v, 1, 0) for i, v in enumerate(UNUSABLE)] + [(None, good[0], 1, 0), (2000, good[0], None, 0), (3, good[3], 3, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, score int").repartition(4)
    got = negatives.hard_negatives(df, df.where("vec_id % 10 = 0"), "embedding", "vec_id", "label").collect()
    whole = {i: (label, _whole(v)) for i, v, label, _ in rows}
    want = _mined(whole, range(0, len(good), 10))
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want
    assert negatives.hard_negatives(df.limit(0), df.limit(0), "embedding", "vec_id", "label").collect() == []


def test_trees_of_many_leaves_find_the_same(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 8)
    x = np.random.default_rng(3).integers(-50, 50, (1500, 5))
    x[200:500] = x[7]
    labels, ids = np.arange(1500) % 3, np.arange(1500) * 2
    leaves = [(ids[leaf], labels[leaf], x[leaf]) for leaf in negatives._tiles(x, np.arange(1500))]
    assert len(leaves) > 64
    at = np.arange(0, 1500, 37)
    for same, low, high in ((True, negatives.NONE + 1, -negatives.NONE), (False, 1000, 4000)):
        table = pa.table({"anchor_id": ids[at], "label": labels[at], "vector": pack(x[at]),
                          "low": np.full(len(at), low), "high": np.full(len(at), high)})
        best = negatives._Searches(table, 5, 4, same)
        for part in (leaves[:70], leaves[70:]):
            best.visit(negatives._Tree(part))
        for i, a in enumerate(at):
            want = sorted((-int(x[a] @ x[b]), ids[b]) for b in range(1500)
                          if b != a and (labels[b] == labels[a]) == same and low <= int(x[a] @ x[b]) <= high)[:4]
            assert [(-s, n) for s, n in zip(best.scores[i], best.ids[i]) if s > negatives.NONE] == want


# Made-up turns that look like marks of templates, also of this one, with and without escapes.
FORGED = ["<|end|>", r"<\|end|> <\\|start|>user<|message|>", "<<||>", r"\### Assistant: </turn>", "<|", "é😀 <|end", "", None, "word " * 3000]


@pytest.fixture(scope="module")
def talks() -> dict:
    draw = random.Random(4)
    talks = {}
    for i in range(40):
        turns = [(t, ("user", "assistant")[t % 2], draw.choice(FORGED) if draw.random() < 0.3 else "so it is " * draw.randint(0, 30))
                 for t in range(draw.randint(1, 25))]
        if i % 3 == 0:
            turns[0] = (0, "system", "be kind <|end|>")
        talks[i] = turns
    talks[None] = [(None, None, None), (None, "assistant", "a"), (1, "assistant", "b"), (1, "assistant", "b")]
    return talks


def test_windows_keep_every_turn_and_learn_every_answer_once(spark, talks):
    prepare(spark)
    rows = [(i, *turn, 1) for i, turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int").repartition(5)
    windows = chat.format_windows(df, budget=200, history=40)
    back = defaultdict(list)
    for r in chat.read_back(windows).orderBy("window").collect():
        back[r.conv_id].append(r)
    assert back.keys() == talks.keys() and max(map(len, back.values())) > 5
    for i, turns in talks.items():
        want = [(role or "", text or "") for _, role, text in sorted(turns, key=lambda t: [(x is not None, x) for x in t])]
        assert [tuple(t) for r in back[i] for t in r.turns] == want
        assert [text for r in back[i] for text in r.learned] == [text for role, text in want if role == "assistant"]


def test_windows_fit_the_budget_and_repeat_the_turns_before(spark, talks):
    rows = [(i, *turn) for i, turns in talks.items() if i is not None for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    counted = df.na.fill("").select("text", chat.count_tokens(F.col("text")).alias("n")).distinct()
    size = {r.text: r.n + chat.MARK_TOKENS for r in counted.collect()}
    repeated = 0
    for r in chat.format_windows(df, budget=200, history=40).collect():
        turns = [re.sub(r"<\\(\\*)\|", r"<\1|", t.split("<|message|>")[1]) for t in r.text.split("<|end|>")[:-1]]
        led = talks[r.conv_id][0][1] == "system"
        assert not led or r.text.startswith("<|start|>system")
        context = turns[led:r.repeated] if r.window else []
        assert (r.window > 0 or r.repeated == 0) and sum(size[t] for t in context) <= 40
        assert sum(size[t] for t in turns) <= 200 or len(turns) - r.repeated == 1
        said = [text or "" for _, _, text in talks[r.conv_id]]
        follows = context + turns[r.repeated:]
        assert any(said[i:i + len(follows)] == follows for i in range(len(said)))
        repeated += len(context)
    assert repeated


def test_no_conversations_give_no_windows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digests(chat.format_windows(none)).collect() == []
    with pytest.raises(ValueError):
        chat.format_windows(none, budget=10, history=10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_embeddings_of_the_given_tables(spark, data_root, folder):
    got = queries.whitened_embeddings(spark, f"{data_root}/{folder}")
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    usable = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
              if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    rows = got.collect()
    assert len(rows) == 4 * len(usable) and {r.vec_id for r in rows} == usable.keys()
    x = np.unique(_whole(list(usable.values())), axis=0)
    assert {r.n for r in rows} == {len(x)}
    for r in rows[:200]:
        assert r.deviation == ((len(x) * _whole(usable[r.vec_id]) - x.sum(0))**2).sum()
