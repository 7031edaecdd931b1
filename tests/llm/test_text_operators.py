"""Text operators against plain versions of the same rules, on small made-up texts."""

from __future__ import annotations

import json
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import components, contamination, near_duplicates, pitman_yor, repeated_text, stages, storage
from tillroll.llm.contamination import build_index, covered_words, find_passages
from tillroll.llm.encoding import WordEncoder
from tillroll.llm.languages import identify_languages, learn_languages
from tillroll.llm.licence_texts import NOTICES, PHRASES
from tillroll.llm.licences import NoticeAutomaton, scan_licences
from tillroll.llm.mixing import mix_sources, take_mix
from tillroll.llm.near_duplicates import group_near_duplicates, shingles
from tillroll.llm.queries import default_tokenizer
from tillroll.llm.suffix_array import permuted_common_prefixes, repeated_starts, suffix_array
from tillroll.llm.text_blocks import text_blocks, unpack
from tillroll.llm.token_counts import count_documents, list_token_files
from tillroll.llm.token_store import Codes, pack, read_documents, read_token, write_token_store
from tillroll.llm.vector_search import top_k
from tillroll.llm.words import number_spaced_words, plain_words, sort_order, spaced_words

#: Columns that operators use inside or return; inputs may have them too.
CLASHING = ("start", "n_tokens", "row", "size", "target", "copies", "matches", "component_id", "piece", "block", "_row", "score")


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random words; some texts copy, change or quote others, and some are odd."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(5, 120))) for _ in range(n)]
    for i in range(0, n, 3):
        copy = texts[rng.randrange(n)].split()
        copy[rng.randrange(len(copy))] = "other"
        texts[i] = " ".join(copy) if i % 2 else texts[i] + " " + " ".join(copy)
    return [*texts, None, "", " \n", "42 %", "a", texts[1], texts[1].upper(), "Σ x " * 3000, "z" * 5000]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts(1)


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with clashing extra columns, null languages and sources, and one row that repeats."""
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "b", "B")[i % 3]) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, lang string, source string")
    return df.select("*", *(F.lit("x").alias(c) for c in CLASHING)).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def rows_by_id(df) -> dict:
    found = {}
    for row in df.collect():
        assert found.setdefault(row.doc_id, row) == row  # repeated rows have equal results
    return found


def test_words():
    assert spaced_words("A,b\x0bÉ\x1cx") == [b"a,b", "É\x1cx".encode()]
    assert plain_words("A,b\x0bÉ`x_1") == [b"a", b"b", "É".encode(), b"x", b"1"]
    assert spaced_words(None) == plain_words("") == []


def test_encoder_equals_the_tokenizer(texts):
    encoder, tokenizer = WordEncoder(default_tokenizer()), Tokenizer.from_str(default_tokenizer())
    odd = ["a\x1cb", "ΣΑΣ", "éa", "İs", "a<|endoftext|>b", "it's I'LL", "½²٣", "漢字", "😀👍🏽", "a\x00b", "ŉ ß ẞ × ÷"]
    for text in [*odd, *filter(None, texts)]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_licences(spark, docs, empty):
    notice = NOTICES["mit-notice"].upper().replace(" ", "\n")
    given = ["the MIT-License. mit license", notice, " ".join(notice.split()[:60]) + " etc", "mit", "Apache", None, "", "all rights reserved " * 3]
    found = scan_licences(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string"), NOTICES, PHRASES).orderBy("doc_id").collect()
    assert [[(m.label, m.start) for m in r.mentions] for r in found] == [[("mit", 1), ("mit", 3)]] + [[]] * 7
    assert [(n.label, n.start, round(n.coverage, 1)) for n in found[1].notices] == [("mit-notice", 0, 1.0)]
    assert found[2].notices[0].label == "mit-notice" and 0.6 < found[2].notices[0].coverage < 0.8
    assert [n.start for n in found[7].notices] == [0, 3, 6]
    assert not any(r.notices for r in found[3:7])
    assert len(rows_by_id(scan_licences(docs, NOTICES, PHRASES))) == docs.count() - 1
    assert scan_licences(empty, NOTICES, PHRASES).count() == 0


def test_automaton_gives_the_longest_known_run():
    rng = random.Random(4)
    notices = {str(i): " ".join(rng.choices("abcd", k=12)) for i in range(4)}
    automaton = NoticeAutomaton(notices, {"a b": "x"})
    runs = {tuple(w[i:j]) for w in map(plain_words, notices.values()) for i in range(12) for j in range(i + 1, 13)} | {(b"a", b"b")}
    words = [w.encode() for w in rng.choices("abcdz", k=2000)]
    found = {place: length for place, length, _ in automaton.runs(words)}
    for place in range(1, len(words) + 1):
        longest = max((n for n in range(1, 13) if n <= place and tuple(words[place - n : place]) in runs), default=0)
        assert longest < 2 or found[place] == longest


@pytest.mark.parametrize("piece", [2, 1000])
def test_near_duplicates(docs, empty, texts, monkeypatch, piece):
    monkeypatch.setattr(near_duplicates, "PIECE", piece)
    sets = {i: set(shingles(t).tolist()) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in range(i):
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = rows_by_id(group_near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 5
    assert group_near_duplicates(empty).count() == 0


def test_a_large_family_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 40)
    rng = random.Random(3)
    # Two groups and single texts that share much of one passage, made up for the test.
    passage = [str(rng.random()) for _ in range(200)]
    other = passage[:130] + [str(rng.random()) for _ in range(70)]
    texts = [" ".join([*(passage if i % 3 else other), str(i)]) for i in range(300)]
    texts += [" ".join(passage[:150] + [str(rng.random()) for _ in range(30)]) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in group_near_duplicates(docs).collect()}
    assert found == {None: None, **{i: int(i % 3 > 0) for i in range(300)}, **{i: i for i in range(300, 320)}}


def test_meetings_grow_with_a_family_and_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 100)

    def dealt(n: int) -> tuple[int, int]:
        rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(50).alias("n_shingles"), F.lit(0).alias("family"))
        few_apart = rows.withColumn("group", F.when(F.col("doc_id") < 10, F.col("doc_id")).otherwise(10))
        return near_duplicates.deal_parts(rows).count(), near_duplicates.deal_groups(few_apart, 80).count()

    (parts, groups), (more_parts, more_groups) = dealt(2000), dealt(20000)
    assert parts < 2000 * 1.2 and more_parts < 11 * parts
    assert groups < 2000 * 1.3 and more_groups < 11 * groups


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_a_table(percent):
    keys, alike = near_duplicates.collection_size(percent), (percent / 100) ** near_duplicates.HASHES_IN_KEY
    assert (1 - (1 - alike) ** keys) ** 2 >= 0.9999


def test_components_by_joins_and_in_one_task_agree(spark, monkeypatch):
    rng = random.Random(5)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(70)] + [(i, i + 1) for i in range(100, 120)] + [(3, 3), (None, 4)]
    df = spark.createDataFrame(links, "a long, b long")
    one = {tuple(r) for r in components.connected_components(df).collect()}
    monkeypatch.setattr(components, "TASK_LINKS", 0)
    assert {tuple(r) for r in components.connected_components(df).collect()} == one
    assert {c for n, c in one if n >= 100} == {100}


def test_codes_round_trip():
    ids = np.random.default_rng(1).integers(0, [300] * 3000 + [2**32] * 3000).astype(np.uint32)
    codes = Codes(pack(ids))
    assert (codes.all() == ids).all() and [codes[i] for i in range(len(ids))] == ids.tolist()
    assert len(Codes(pack(np.empty(0)))) == 0


def test_token_store(spark, docs, empty, texts, scratch):
    write_token_store(docs, f"{scratch}/a", default_tokenizer(), 2)
    rows = read_documents(spark, f"{scratch}/a", with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*range(len(texts)), 2])
    tokenizer, start = Tokenizer.from_str(default_tokenizer()), 0
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert read_token(spark, f"{scratch}/a", rows[9].start + 2) == rows[9].ids[2]
    write_token_store(empty, f"{scratch}/b", default_tokenizer(), 2)
    assert read_documents(spark, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("block, id_bytes", [(1, 4), (7, 4), (7, 2), (1000, 2)])
def test_token_counts(spark, scratch, block, id_bytes):
    files = {"a": [5, 5, 0, 0, 7, 0], "b": [1] * 30, "c": [], "d": [0], "e": [4] * 20 + [0, 9]}
    for name, ids in files.items():
        with storage.new_file(f"{scratch}/{name}") as out:
            out.write(np.array(ids, f"<u{id_bytes}").tobytes())
    found = count_documents(spark, list_token_files(spark, scratch), 0, block, id_bytes).orderBy("file", "document").collect()
    shown = [(r.file[-1], r.document, r.start, r.n_tokens, r.complete) for r in found]
    assert shown == [("a", 0, 0, 3, True), ("a", 1, 3, 1, True), ("a", 2, 4, 2, True), ("b", 0, 0, 30, False), ("d", 0, 0, 1, True), ("e", 0, 0, 21, True), ("e", 1, 21, 1, False)]


def test_languages(spark, docs, empty):
    rng = random.Random(6)
    text = {lang: [" ".join("".join(rng.choices(letters, k=5)) for _ in range(40)) for _ in range(30)] for lang, letters in (("x", "abcde"), ("y", "defgh"))}
    model = learn_languages(spark.createDataFrame([(lang, t) for lang in text for t in text[lang][:20]], "lang string, text string"))
    assert all(next(iter(model.mixture(t))) == lang for lang in text for t in text[lang][20:])
    both = model.mixture(text["x"][25] + " " + text["y"][25])
    assert set(both) == {"x", "y"} and abs(both["x"] - 0.5) < 0.1
    found = rows_by_id(identify_languages(docs, learn_languages(docs)))
    assert [i for i, r in found.items() if not r.languages] == [i for i in found if i in range(60, 64)]
    assert learn_languages(empty).mixture("abc") == {"und": 1.0}
    assert identify_languages(empty, model).count() == 0


@pytest.mark.parametrize("block_words", [30, 250_000])
def test_contamination(spark, docs, empty, texts, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    items = [(str(i), " ".join((texts[i] or "").split()[3:20])) for i in range(0, 50, 5)] + [("short", "a"), ("none", "!"), ("null", None)]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - 5) if words else 0):
            windows.setdefault(tuple(words[k : k + 6]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    result = find_passages(build_index(docs), benchmark, window=6)
    found = rows_by_id(result.select("doc_id", "n_words", covered_words(F.col("matches")).alias("hit"), "matches"))
    for i, text in enumerate(texts):
        words, hit, matched = plain_words(text), set(), set()
        for window, origins in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    matched |= origins
        assert (found[i].n_words, found[i].hit, {m.item_id for m in found[i].matches}) == (len(words), len(hit), matched)
    assert find_passages(build_index(empty), benchmark).count() == 0
    assert find_passages(build_index(docs), benchmark.limit(0)).filter(F.size("matches") > 0).count() == 0


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "b a q c d"), (2, "a b c d"), (3, "a b q q q c d")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c d")], "item_id string, text string")
    found = find_passages(build_index(docs), items, window=4, slop=1).orderBy("doc_id").collect()
    assert [[(m.start, m.n_words, m.exact) for m in r.matches] for r in found] == [[(0, 5, False)], [(0, 4, True)], []]


def test_word_positions_take_little_memory():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 5000, n).astype(np.uint64) for n in (0, 300_000, 1, 0, 700_000)]
    tracemalloc.start()
    lengths, words, starts, places = contamination._positions(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * sum(d.nbytes for d in docs)
    assert lengths.tolist() == [len(d) for d in docs]
    every = np.concatenate([d for d in docs])
    at = np.concatenate([np.arange(len(d)) + i * contamination._GAP + sum(lengths[:i]) for i, d in enumerate(docs)])
    for i in range(0, len(words), 997):
        assert places[starts[i] : starts[i + 1]].tolist() == at[every == words[i]].tolist()


def test_top_k(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(700)] + [(900 + i, [1, 2, 3, 0, -1]) for i in range(300)]
    odd = [(5000, None), (5001, [1, None, 1, 1, 1]), (5002, [4, 4]), (None, [1] * 5), rows[0]]
    found = top_k(spark.createDataFrame([*rows, *odd], "id long, vector array<long>"), F.col("id") % 50 == 0, 7)
    best = []
    for query, vector in rows[::50] + [r for r in rows[700:] if r[0] % 50 == 0]:
        if query % 50 == 0:
            order = sorted((-int(np.dot(vector, other)), i) for i, other in rows if i != query)[:7]
            best += [(query, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(set(best))
    assert top_k(spark.createDataFrame([], "id long, vector array<long>"), F.col("id") > 0).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = random.Random(7)
    for _ in range(150):
        half = [rng.randrange(1, rng.choice([2, 3, 20]) + 1) for _ in range(rng.choice([1, 3, 40]))]
        symbols = [*half, *half[: rng.randrange(len(half) + 1)], 0]
        order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        found = suffix_array(np.array(symbols))
        assert found.tolist() == order
        _, common = permuted_common_prefixes(np.array(symbols), found)
        for a, b in zip(order, order[1:]):
            assert common[b] == len(os.path.commonprefix([symbols[a:], symbols[b:]]))
    strings = [bytes(rng.choices(b"ab\0\xff", k=rng.randrange(30))) for _ in range(9)]
    counts = Counter(s[i : i + 3] for s in strings for i in range(len(s) - 2))
    assert [f.tolist() for f in repeated_starts(strings, 3)] == [[counts[s[i : i + 3]] > 1 for i in range(len(s) - 2)] for s in strings]


@pytest.mark.parametrize("pieces", [1, 4000])
def test_repeated_text(docs, empty, texts, monkeypatch, pieces):
    monkeypatch.setattr(repeated_text, "SHARD_PIECES", pieces)
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    counts = Counter(d[i : i + 40] for d in [*data.values(), data[2]] for i in range(len(d) - 39))
    found = rows_by_id(repeated_text.remove_repeated_text(docs, length=40))
    for i, d in data.items():
        gone = {k for a in range(len(d) - 39) if counts[d[a : a + 40]] > 1 for k in range(a, a + 40)}
        assert bytes(found[i].kept) == bytes(c for k, c in enumerate(d) if k not in gone)
        assert sum(s.end - s.start for s in found[i].removed) == len(gone)
    assert repeated_text.remove_repeated_text(empty).count() == 0


@pytest.mark.parametrize("size", [1, 1000, 1 << 20])
def test_text_blocks_hold_every_row_once(docs, empty, size):
    chosen = docs.select("doc_id", "text")
    blocks = text_blocks(chosen, size).collect()
    assert len({b.block for b in blocks}) == len(blocks)
    tables = [unpack(b.rows) for b in blocks]
    assert all(t.num_rows == 1 or sum(len((x or "").encode()) for x in t["text"].to_pylist()) <= size for t in tables)
    found = [(row["doc_id"], row["text"]) for t in tables for row in t.to_pylist()]
    assert Counter(found) == Counter(map(tuple, chosen.collect()))
    assert text_blocks(empty.select("doc_id", "text"), size).count() == 0


def test_mixing(spark, docs, empty):
    rng = random.Random(8)
    rows = [(i, " w" * rng.randrange(0, 30), rng.choice(["a", "b", "b", "b", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(df)
    for s in mixed.groupBy("source").agg(F.first("source_size").alias("n"), F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(s.taken - s.t) <= 15 and s.t <= 3 * s.n
    targets = {r.source: r.target for r in mixed.collect()}
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in targets}
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    assert math.isclose(targets["b"] / 2, (sum(sizes.values()) - 3 * sizes[None]) / 3) if targets[None] == 3 * sizes[None] else math.isclose(targets["b"], 2 * targets["a"])
    assert sorted(mix_sources(df.repartition(5)).select("doc_id", "copies").collect()) == sorted(mixed.select("doc_id", "copies").collect())
    liked = mix_sources(df, priority=F.when(F.col("doc_id") < 1500, 1.5).otherwise(0.5)).filter("source = 'b' and size > 0")
    low, high = (r.c for r in liked.groupBy((F.col("doc_id") < 1500).alias("first")).agg(F.avg("copies").alias("c")).orderBy("first").collect())
    assert high > 2 * low
    assert mix_sources(docs).count() == docs.count() and mix_sources(empty).count() == 0


def test_text_scores(spark, docs, empty, texts):
    found = rows_by_id(pitman_yor.score_texts(docs, "doc_id % 4 <> 0"))
    counts = Counter(w for i, t in [*enumerate(texts), (2, texts[2])] if i % 4 for w in [*spaced_words(t), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*spaced_words(text), b"\n"]
        smooth = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        row = found[i]
        assert (row.learned, row.n_tokens, row.n_known, row.train_tokens) == (i % 4 != 0, len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(row.word_score, smooth) and -math.inf < row.score < 0
    assert pitman_yor.score_texts(empty, "true").count() == 0
    assert pitman_yor.score_texts(docs, "false").filter("n_known > 0 or score >= 0").count() == 0


def test_mixing_takes_nothing_from_a_source_without_words(spark):
    rows = [(1, "a b", "a"), (2, "c d", "a"), (3, None, "b"), (4, "", "b"), (5, " \n", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.copies for r in mix_sources(df).collect()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    assert {r.copies for r in mix_sources(df.filter("source = 'b'")).collect()} == {0}


def test_word_pairs_are_seated_alike_in_every_task():
    counts, opening = np.repeat([2, 30, 400, 5000], 5000), np.tile([0.01, 0.5, 6.0, 300.0, 4000.0], 4000)
    codes = np.arange(len(counts), dtype=np.uint64) << np.uint64(7)
    tables = pitman_yor.seat(counts, opening, 0.6, pitman_yor.HashedDraws(codes, 5))
    some = np.random.default_rng(2).permutation(len(counts))[:999]
    assert (pitman_yor.seat(counts[some], opening[some], 0.6, pitman_yor.HashedDraws(codes[some], 5)) == tables[some]).all()
    usual = pitman_yor.seat(counts, opening, 0.6, np.random.default_rng(1))
    for n in np.unique(counts):
        for weight in np.unique(opening):
            drawn, expected = (t[(counts == n) & (opening == weight)] for t in (tables, usual))
            assert abs(drawn.mean() - expected.mean()) < 0.25 * expected.std() + 0.05
            assert abs(drawn.std() - expected.std()) < 0.2 * expected.std() + 0.05


@pytest.mark.parametrize("share", [20, 1 << 22])
def test_text_scores_depend_on_the_order_of_words(spark, monkeypatch, share):
    monkeypatch.setattr(pitman_yor, "SHARE_TOKENS", share)
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 200)
    phrase = "every good text keeps its words in their usual order".split()
    shuffled = random.Random(3).sample(phrase, len(phrase))
    rows = [(i, " ".join(phrase[i % 4 :])) for i in range(2, 40)] + [(0, " ".join(phrase)), (1, " ".join(shuffled))]
    found = rows_by_id(pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), "doc_id > 1"))
    assert found[0].score > found[1].score + 3 and math.isclose(found[0].word_score, found[1].word_score)


def test_words_of_many_texts_are_numbered_at_once(texts):
    for some in (texts, ["", None], [" a", "b ", "A\x0bb"], []):
        words, numbers, lengths = number_spaced_words([(t or "").encode() for t in some])
        assert words.take(numbers).to_pylist() == [w for t in some for w in spaced_words(t)]
        assert lengths.tolist() == [len(spaced_words(t)) for t in some] and len(set(words.to_pylist())) == len(words)


def test_sort_order_keeps_equal_codes_in_place():
    codes = np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64) * np.uint64(2)
    # The last differ in the bits that places take, or not at all.
    for some in (codes, codes[:0], np.repeat(codes[:50], 9), np.append(codes, codes[:99]), np.append(codes, codes[:99] + np.uint64(1))[::-1]):
        assert (sort_order(some) == np.argsort(some, kind="stable")).all()


def test_texts_of_a_block_are_scored_apart():
    rng = np.random.default_rng(4)
    lengths = np.array([1, 40, 7, 300, 1])
    words, chances = rng.integers(0, 9, lengths.sum(), np.int32), rng.random(lengths.sum())
    expected, token = [], 0
    for length in lengths:
        had, total = Counter(), 0.0
        for place in range(length):
            word = int(words[token])
            opening = (pitman_yor.TEXT_STRENGTH + pitman_yor.TEXT_DISCOUNT * len(had)) * chances[token]
            total += math.log10((max(0, had[word] - pitman_yor.TEXT_DISCOUNT) + opening) / (pitman_yor.TEXT_STRENGTH + place))
            had[word] += 1
            token += 1
        expected.append(total)
    assert np.allclose(pitman_yor._in_texts(words, lengths, chances), expected)


def test_chances_of_next_words_add_up_to_one():
    counts = np.array([5, 2, 1, 1])
    words = [b"a", b"b", b"ab", b"\n"]
    triples, starts = pitman_yor._letters(words)
    codes, n = np.unique(triples, return_counts=True)
    spelling = pitman_yor.Spelling(codes, n, np.random.default_rng(1))
    for row in (spelling.after_pair, spelling.after_last):
        assert np.allclose(row.sum(-1), 1, atol=1e-5)
    sampler = pitman_yor.WordSampler(9, [(4, None), (6, spelling)], 1)
    known = 10 ** sampler.log10(words, counts)
    assert 0.5 < known.sum() < 1 and 10 ** sampler.log10([b"zz"], np.array([0]))[0] < known.min()


def test_pipeline(spark, docs, scratch):
    benchmark = spark.createDataFrame([("1", made_up_texts(1)[4])], "item_id string, text string")
    docs.withColumn("n_chars", F.length("text")).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    stored = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in stored.collect()}
    assert ids and not ids & {4, 60, 61, 62, 63}
    assert json.loads(stored.schema.json())["fields"][0]["name"] == "doc_id"


def test_pipeline_keeps_documents_that_share_only_a_word_with_the_benchmark(spark, scratch):
    items = [("1", "Yes"), ("2", "who painted the night watch"), ("3", "one two three four five six seven eight nine ten eleven")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["yes, it rained all day", "tell me who painted the night watch", "so one two three four five six seven eight nine ten", "one two three four five six", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()} == {0, 3, 4}


def test_pipeline_with_odd_rows_and_clashing_columns(spark, scratch):
    """Null and repeated ids stay apart, and columns named like the stages' own come out unchanged."""
    benchmark = [("1", "leaked words one two three four five six seven eight nine")]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["first text of its own", "second text that differs", "third text, again other words", None, benchmark[0][1], "42"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5]), (9, texts[0])]
    clashing = ["_row", "_file", "_id", "_source", "_copies", "_first"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("a").alias("source"), F.lit("en").alias("lang"), *(F.lit(c).alias(c) for c in clashing))
    docs.repartition(2).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for stage in (corpus_pipeline.keep_languages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        docs = stages.stored(stage(spark, docs, scratch), "stage")
    assert sorted(r.text for r in docs.collect()) == sorted(texts[:3])
    mixed = corpus_pipeline.mix_by_source(spark, docs, scratch)
    assert mixed.columns == docs.columns
    assert all(r[c] == c for r in mixed.collect() for c in clashing)


def test_pipeline_of_an_empty_table(spark, empty, scratch):
    empty.select("doc_id", "text", "lang", "source").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_mixed_documents_are_those_that_the_mix_takes(spark, docs):
    unique = docs.dropDuplicates(["doc_id"]).drop("row")
    copies = {r.doc_id: r.copies for r in mix_sources(unique).collect() if r.copies}
    assert Counter(r.doc_id for r in take_mix(unique).collect()) == copies
    assert take_mix(unique).columns == unique.columns


def test_related_licences_keep_apart(spark):
    gnu = NOTICES["gpl-notice"]
    given = {
        gnu: ["gpl-notice"],
        gnu.replace("version 3", "version 2"): ["gpl-notice"],
        gnu.replace("General", "Affero General"): ["agpl-notice"],
        f"{gnu.replace('General', 'Lesser General')} Text. {gnu}": ["lgpl-notice", "gpl-notice"],
        "Licensed under CC BY 4.0": ["cc-by"],
        "text: CC BY-SA 3.0, image: CC-BY-ND 4.0": ["cc-by-sa", "cc-by-nd"],
        "Licensed under CC BY-NC-SA": ["cc-by-nc-sa"],
        "under CC BY-NC-ND 4.0 terms": ["cc-by-nc-nd"],
        "a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
        "Creative Commons Attribution Share Alike 4.0": ["cc-by-sa"],
        "cc by monday 4 0, all rights were reserved": [],
    }
    found = scan_licences(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string"), NOTICES, PHRASES).orderBy("doc_id").collect()
    assert [[n.label for n in r.notices] for r in found] == list(given.values())
