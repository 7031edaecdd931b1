"""The results of the document and vector queries over small made-up tables, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import queries, vector_search

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

ITEMS = [(10, "One two three four five six seven eight nine ten eleven"), (9, "zebra, crossing"), (9, "zebra crossing ahead"), (11, None), (12, "?!"), (13, "nowhere to be found")]


def found_in(pattern: re.Pattern, text: str | None) -> list[str]:
    return pattern.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies near and exact, shared passages, null, empty and wordless ones, and one very long text."""
    rng = random.Random(8)
    words = {lang: [lang + "".join(rng.choices("aeinorstuü", k=rng.randrange(2, 7))) for _ in range(150)] for lang in ("ka", "wo")}
    own = [" ".join(rng.choices(words[("ka", "wo")[i % 2]], k=rng.choice((3, 40, 120)))) for i in range(120)]
    passage = " ".join(rng.choices(words["ka"], k=90))
    near = own[2].split()
    near[len(near) // 2] = "changed"
    extra = [
        *[own[1]] * 30,
        " ".join(near),
        *(f"{own[i]} {passage} {own[i + 1]}" for i in range(20, 26)),
        f"{passage}é{passage}",
        "so ONE two-three four five six seven eight nine ten. eleven twelve, zebra crossing zebra crossing",
        "MIT License, mit license; the GNU General Public License and\x85Apache License",
        "Mit\x85license x y\x0bz",
        "İstanbul K É é",
        "wora " * 9000,
        None,
        "",
        " \t\n",
        "42 + 1 = 43",
        "one",
    ]
    return dict(enumerate([*own, *extra]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, (t or "")[:2] if i < 120 else None, ("b", None, "a", "ü")[i % 7 % 4], "x", "y") for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, size string, component_id string"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_doc(texts, df) -> dict:
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def test_licence_report(spark, folder, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for doc, r in by_doc(texts, queries.licence_report(spark, folder)).items():
        words = found_in(PLAIN, texts[doc])
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        assert tuple(r)[:6] == (doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for doc, text in texts.items():
        words = found_in(SPACED, text)
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = by_doc(texts, queries.near_duplicate_groups(spark, folder))
    assert len(set(group.values())) < len(texts) - 30
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()} == {d: (len(sets[d]), g, g == d) for d, g in group.items()}


def test_stored_tokens(spark, folder, texts):
    tokenizer, start, expected = Tokenizer.from_str(queries.default_tokenizer()), 0, {}
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {d: (r.start, r.n_tokens, r.ids_crc32) for d, r in by_doc(texts, queries.stored_tokens(spark, folder)).items()} == expected


def test_document_languages(spark, folder, texts):
    found = by_doc(texts, queries.document_languages(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 3 == 1) and 0 <= r.score <= 1 for d, r in found.items())
    assert {d for d, r in found.items() if r.lang_pred == "und"} == {d for d, t in texts.items() if not any(c.isalpha() for c in t or "")}
    held_out = [d for d, r in found.items() if r.held_out and d < 120]
    assert len(held_out) > 20 and all(found[d].lang_pred == texts[d][:2] for d in held_out)


def test_benchmark_overlap(spark, folder, texts):
    windows = defaultdict(set)
    for item, text in ITEMS:
        words = found_in(PLAIN, text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    hits = 0
    for doc, r in by_doc(texts, queries.benchmark_overlap(spark, folder)).items():
        words, hit, items = found_in(PLAIN, texts[doc]), set(), set()
        for window, owners in windows.items():
            for i in range(len(words)):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= owners
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r) == (doc, len(words), len(hit), len(items), digest, bool(hit))
        hits += len(items)
    assert hits == 2


def test_text_without_repeats(spark, folder, texts):
    raw = {d: (t or "").encode() for d, t in texts.items()}
    seen = Counter(hash(b[i : i + 400]) for b in raw.values() for i in range(len(b) - 399))
    removed = 0
    for doc, r in by_doc(texts, queries.text_without_repeats(spark, folder)).items():
        text, gone = raw[doc], np.zeros(len(raw[doc]) + 1, int)
        for i in range(len(text) - 399):
            if seen[hash(text[i : i + 400])] > 1:
                gone[i : i + 400] = 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert tuple(r) == (doc, len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
        removed += gone.sum() > 0
    assert removed > 30


def mix_targets(sizes: dict) -> dict:
    """Each source's share of all sizes by weight, at most three times its own size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        weight = sum(weights[s] for s in names if s not in full)
        shares = {s: 3 * sizes[s] if s in full else rest * weights[s] / weight for s in names}
        above = {s for s in names if s not in full and shares[s] > 3 * sizes[s]}
        if not above:
            return shares
        full |= above


def test_source_mix(spark, folder, texts):
    source = {d: ("b", None, "a", "ü")[d % 7 % 4] for d in texts}
    size = {d: len(found_in(SPACED, t)) for d, t in texts.items()}
    totals, taken = Counter(), Counter()
    for d in texts:
        totals[source[d]] += size[d]
    targets = mix_targets(totals)
    found = by_doc(texts, queries.source_mix(spark, folder))
    for d, r in found.items():
        assert (r["size"], r.source_size) == (size[d], totals[source[d]])
        assert r.target == pytest.approx(targets[source[d]])
        assert 0 <= r.taken <= 3 * size[d] and (not size[d] or r.taken % size[d] == 0)
        taken[source[d]] += r.taken
    largest = {s: max(size[d] for d in texts if source[d] == s) for s in totals}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in totals)
    assert found == by_doc(texts, queries.source_mix(spark, folder))


def test_text_scores(spark, folder, texts):
    tokens = {d: [*found_in(SPACED, t), None] for d, t in texts.items()}
    held_out = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in texts}
    learned = Counter(t for d in texts if not held_out[d] for t in tokens[d])
    total = sum(learned.values())
    for d, r in by_doc(texts, queries.text_scores(spark, folder)).items():
        base = sum(math.log10((learned[t] + 0.1) / (total + 0.1 * (len(learned) + 1))) for t in tokens[d])
        known = sum(t in learned for t in tokens[d])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[d], len(tokens[d]), known, total)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0


@pytest.mark.parametrize("task_blocks, task_queries", [(32, 2048), (1, 2)])
def test_nearest_vectors(spark, scratch, monkeypatch, task_blocks, task_queries):
    monkeypatch.setattr(vector_search, "TASK_BLOCKS", task_blocks)
    monkeypatch.setattr(vector_search, "TASK_QUERIES", task_queries)
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(700, 12)).astype(np.float32)
    rows[300:340] = rows[200]
    odd = [(800, None), (900, [math.nan] * 12), (1000, [None] * 12), (1001, [math.inf] * 12), (1100, []), (1200, [])]
    spark.createDataFrame([*((i, r.tolist()) for i, r in enumerate(rows)), *odd], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    steps = np.floor(1024 * rows.astype(float)).astype(int)
    expected = set()
    for query in range(0, 700, 100):
        best = sorted((-int(steps[query] @ steps[i]), i) for i in range(700) if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    expected |= {(1100, 1, 1200, 0), (1200, 1, 1100, 0)}
    found = [tuple(r) for r in queries.nearest_vectors(spark, scratch).collect()]
    assert len(found) == 72 and set(found) == expected


def test_a_search_skips_blocks_below_its_limit():
    """Blocks that can't reach what a query found beside itself are not scored."""
    blocks = [(np.arange(4) + 4 * i, np.full((4, 3), i)) for i in range(50)]
    query, ids = np.array([[1, 1, 1]]), np.array([1000])
    limits = vector_search.shared_limits(query, ids, blocks[48][1], blocks[48][0], 2)
    assert limits.tolist() == [144]
    assert not next(vector_search.search_blocks(query, ids, limits, blocks[:48], 2))[1].size
    assert next(vector_search.search_blocks(query, ids, limits, blocks, 2))[1].tolist() == [196, 197]
