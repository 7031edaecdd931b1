"""Whitening, shards and ranked search over small made-up tables, against plain versions of their rules."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import lexical_search
from tillroll.llm.queries import document_shards, documents_by_item, whitened_vectors
from tillroll.llm.sharding import write_shards
from tillroll.llm.whitening import orthogonal_columns, pivoted_cholesky

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").translate(LOWER)))


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    """Made-up texts: copies, one very long text, null, empty and wordless ones, and columns named like results."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(80)] + ["É", "é", "K"]
    texts = [" ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randrange(1, 60))) for _ in range(300)]
    texts += [texts[7]] * 100 + [None, "", "?! _", "W1,w2 w3", "w5 " * 4000]
    return [(i, t, ("en", "de", None)[i % 3], ("b", None, "a")[i // 9 % 3], "x", "y") for i, t in enumerate(texts)]


ITEMS = [(1, "w1 W2 w70 w70 é"), (2, "w3"), (2, "w3 w4"), (3, None), (4, "nowhere"), (None, "K w9"), (5, "w5 w6")]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    columns = "doc_id long, text string, lang string, source string, shard string, rank string"
    spark.createDataFrame(documents, columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def best_documents(documents, text, k=10):
    held = {d[0]: words(d[1]) for d in documents if words(d[1])}
    lengths = {d: sum(w.values()) for d, w in held.items()}
    n, total = len(held), sum(lengths.values())
    holders = Counter(w for d in held.values() for w in d)
    scores = []
    for doc, has in held.items():
        m = 25 + 75 * lengths[doc] * n // total
        score = sum(
            times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (1_000_000_000 * has[w] // (1000 * has[w] + 8 * m))
            for w, times in words(text).items()
            if w in has
        )
        scores.append((-score, doc))
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score]


@pytest.mark.parametrize("block_words", [4_000_000, 500])
def test_ranked_search(spark, folder, documents, monkeypatch, block_words):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(lexical_search, "TASK_QUERIES", 4)
    monkeypatch.setattr(lexical_search, "_FIRST_READ", 2)
    expected = Counter((item, *row) for item, text in ITEMS for row in best_documents(documents, text))
    assert Counter(tuple(r) for r in documents_by_item(spark, folder).collect()) == expected


def test_search_stops_before_the_end_of_its_lists(monkeypatch):
    """With a clear match, most documents are never looked at."""
    texts = ["rare " * 9 + "common"] + ["common " * (1 + i % 5) + "filler " * 50 for i in range(5000)]
    hashed = [lexical_search.hashes(lexical_search.plain_words(t)) for t in texts]
    block = lexical_search._block(list(range(len(texts))), hashed).to_pylist()[0]
    asked = lexical_search.hashes([b"rare", b"common"])
    looked_at = []
    merged = lexical_search._merged
    monkeypatch.setattr(lexical_search, "_merged", lambda s, f, scores, ids, k: looked_at.append(len(ids)) or merged(s, f, scores, ids, k))
    search = lexical_search.SearchBlock(block, asked, len(texts), sum(map(len, hashed)))
    scores, ids = search.best(asked, np.array([9000, 1]), 1, np.empty(0, np.int64), np.empty(0, np.int64))
    assert ids.tolist() == [0] and sum(looked_at) < 100


def test_shards(spark, folder, documents):
    found = document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == [d[0] for d in documents]
    text = {d[0]: (d[1] or "").encode() for d in documents}
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        assert (r["size"], r.text_crc32) == (len(text[r.doc_id]) + 16, zlib.crc32(text[r.doc_id]))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(40))
    share, longest = sum(sizes.values()) / 40, max(len(t) for t in text.values()) + 16
    assert max(sizes.values()) <= share + longest


def test_written_shards_hold_every_document_once(spark, folder, documents, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shards = write_shards(docs, f"{scratch}/shards", target_bytes=5000)
    assert shards == -(-sum(len((d[1] or "").encode()) + 16 for d in documents) // 5000)
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter((r.doc_id, r.text, r.lang, r.source) for r in back.collect()) == Counter(d[:4] for d in documents)


def test_empty_tables(spark, empty):
    assert document_shards(spark, empty).count() == 0
    assert documents_by_item(spark, empty).count() == 0


def vectors_in(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").write.parquet(f"{path}/embeddings.parquet")


def test_whitening(spark, scratch):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(200, 20)) @ rng.normal(size=(20, 24)) / 8).astype(np.float32)
    given = [(i, r.tolist(), "x") for i, r in enumerate(rows)]
    odd = [(900, None, "x"), (901, [None] * 24, "x"), (902, [math.inf] * 24, "x"), (903, [1.0], "x")]
    vectors_in(spark, scratch, [*given, (500, given[0][1], "x"), given[1], *odd])
    found = whitened_vectors(spark, scratch).collect()
    steps = np.floor(64 * rows.astype(float)).astype(int) + 1_000_000
    n, sums = len(steps), steps.sum(0)
    centred = steps - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    whitened = centred @ directions[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert Counter(r.vec_id for r in found) == Counter({**dict.fromkeys([*range(n), 500], 16), 1: 32})
    by_place = {(r.vec_id, r.component): r for r in found}
    for component in range(16):
        mine = np.array([by_place[i, component + 1].whitened for i in range(n)])
        assert min(abs(mine - whitened[:, component]).max(), abs(mine + whitened[:, component]).max()) < 1e-8
        assert by_place[500, component + 1].explained == pytest.approx(values[-1 - component] / values.sum(), rel=1e-9)
    assert all(by_place[i, 1].deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[i], sums)) for i in range(n))
    assert found[0].n == n and found[0].identity_error < 1e-9


def test_whitening_without_two_vectors(spark, scratch):
    vectors_in(spark, scratch, [(1, [0.5, 1.0], "x"), (2, [0.5, 1.0], "x"), (3, None, "x")])
    assert whitened_vectors(spark, scratch).count() == 0


def test_factor_of_a_matrix_of_low_rank():
    rows = np.random.default_rng(1).normal(size=(3, 7))
    factor = pivoted_cholesky(rows.T @ rows)
    assert factor.shape == (7, 3) and np.allclose(factor @ factor.T, rows.T @ rows)
    columns = orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, rows.T @ rows)
    assert np.allclose(columns.T @ columns, np.diag((columns**2).sum(0)))
    assert orthogonal_columns(np.zeros((4, 0))).shape == (4, 0)
