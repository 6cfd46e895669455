"""The corpus queries on the given tables, against brute force, and every stage of the pipeline."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from tasklake.llm import queries

FOLDERS = ["sf0.01", "odd"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder) -> dict:
    return {d["doc_id"]: d for d in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(df, columns: str) -> dict:
    assert df.columns == columns.split()
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def _held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


def test_mixed_sources(spark, folder, docs):
    got = _rows(queries.mixed_sources(spark, folder), "doc_id size source_size target taken")
    size = {i: len(WORD.findall(d["text"] or "")) for i, d in docs.items()}
    sources = defaultdict(int)
    for i, d in docs.items():
        sources[d["source"]] += size[i]
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, rest = dict.fromkeys(names, 0.0), 1.5 * sum(size.values())
    while rest > 1e-6 and (free := [s for s in names if target[s] < 2 * sources[s]]):
        share, rest = rest / sum(weight[s] for s in free), 0.0
        for s in free:
            rest += max(target[s] + share * weight[s] - 2 * sources[s], 0)
            target[s] = min(target[s] + share * weight[s], 2 * sources[s])
    taken = Counter()
    for i, d in docs.items():
        assert (got[i].size, got[i].source_size) == (size[i], sources[d["source"]]) and 0 <= got[i].taken <= 2 * size[i]
        assert got[i].target == pytest.approx(target[d["source"]])
        taken[d["source"]] += got[i].taken
    assert got.keys() == docs.keys() and all(abs(taken[s] - target[s]) <= 1 for s in names)


def test_near_duplicates(spark, folder, docs):
    got = _rows(queries.near_duplicates(spark, folder), "doc_id fingerprint component_id")
    prints = {}
    for i, d in docs.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d["text"] or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = np.array([xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = [2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes) for b in range(64)]
        prints[i] = sum(1 << b for b, one in enumerate(ones) if one)
    ids, values = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before, group = group, np.where(near, group, ids.max()).min(1)
    want = {int(i): (f"{prints[int(i)]:016x}", int(g)) for i, g in zip(ids, group)}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == want


def test_languages_of_held_out_documents(spark, folder, docs):
    got = _rows(queries.languages(spark, folder), "doc_id held_out lang_pred score")
    assert got.keys() == docs.keys() and all(0 <= r.score <= 1 for r in got.values())
    judged = []
    for i, d in docs.items():
        assert got[i].held_out == _held_out(i)
        if not any(c.isalpha() for c in d["text"] or ""):
            assert got[i].lang_pred == "und"
        elif got[i].held_out and d["lang"]:
            judged.append(got[i].lang_pred == d["lang"])
    assert sum(judged) >= 0.95 * len(judged) > 0


def test_without_repeats(spark, folder, docs):
    got = _rows(queries.without_repeats(spark, folder), "doc_id n_words n_removed kept_sha256")
    seen: set[int] = set()
    for i in sorted(docs):
        words = WORD.findall(docs[i]["text"] or "")
        windows = [hash(tuple(words[k:k + 50])) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(got[i])[1:] == (len(words), len(gone), _sha(kept)), i


def test_secrets(spark, folder, docs):
    got = _rows(queries.secrets(spark, folder), "doc_id n_assign n_access n_hex base_sha256 spans")
    kinds = {"assign": (r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    for i, d in docs.items():
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, d["text"] or "", re.ASCII) if len(m[1]) >= least]
        counts = tuple(sum(n == k for _, k, _ in found) for n in range(3))
        assert tuple(got[i])[1:5] == (*counts, _sha(",".join(s for *_, s in sorted(found)))), i
        assert {s for *_, s in found} <= set(got[i].spans.split(","))


def test_quality_of_held_out_documents(spark, folder, docs):
    got = _rows(queries.quality_scores(spark, folder), "doc_id held_out score predicted")
    assert got.keys() == docs.keys()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) and r.held_out == _held_out(i) for i, r in got.items())
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist() if r["quality"] is not None}
    judged = [got[i].predicted == quality for i, quality in labels.items() if i in got and got[i].held_out]
    assert sum(judged) >= 0.9 * len(judged) > 0


def _plain(text: str | None) -> str:
    return " ".join(re.findall(r"\w+", (text or "").lower()))


def _leaked(folder: str, docs: dict) -> set:
    """Documents that hold a whole item word for word."""
    items = [_plain(r["text"]) for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist()]
    return {i for i, d in docs.items() if any(item and f" {item} " in f" {_plain(d['text'])} " for item in items)}


def test_benchmark_leaks(spark, folder, docs):
    found = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()}
    assert found >= _leaked(folder, docs) != set() and len(found) < len(docs) / 4


def test_page_texts(spark, folder):
    got = _rows(queries.page_texts(spark, folder), "page_id url text n_chars")
    pages = {p["page_id"]: p for p in pq.read_table(f"{folder}/pages.parquet").to_pylist()}
    assert got.keys() == pages.keys()
    for i, r in got.items():
        assert r.n_chars == len(r.text) and r.url == pages[i]["url"] and r.text == " ".join(r.text.split())
        assert r.text or not re.search("<article>.*?<p>", pages[i]["html"] or "", re.S)


def test_pipeline_stages(spark, folder, docs):
    """Each stage judges what the one before it kept, and leaves the rest alone."""
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, folder).checkpoint()
        assert name == "mixing" or kept.columns == columns
        left[name] = {r.doc_id: r for r in kept.collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near_duplicates", "decontamination", "secrets", "mixing"]
    letters = {i for i, d in docs.items() if any(c.isalpha() for c in d["text"] or "")}
    assert left["language"].keys() <= letters and len(left["language"]) > 0.9 * len(letters)
    texts = [r.text for r in left["near_duplicates"].values()]
    assert len(set(texts)) == len(texts) < len(left["language"])
    leaks = _leaked(folder, {i: r.asDict() for i, r in left["near_duplicates"].items()})
    assert leaks and not leaks & left["decontamination"].keys()
    assert left["secrets"].keys() == left["decontamination"].keys()
    masked = {i for i, r in left["secrets"].items() if r.text != left["decontamination"][i].text}
    assert masked and all("[SECRET]" in left["secrets"][i].text for i in masked)
    assert left["mixing"].keys() <= left["secrets"].keys() and {"copy", "finish", "words"} <= set(kept.columns)
    total = sum(len(WORD.findall(r.text)) for r in left["secrets"].values())
    assert abs(sum(r.words for r in kept.select("words").collect()) - 1.5 * total) <= 20
