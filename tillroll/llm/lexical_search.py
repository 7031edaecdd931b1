"""Exact ranked search by words, with the Best Position Algorithm.

Texts are indexed in blocks: for each word, the documents that hold it and how
often. In a block, each word of a query has a list of its documents by falling
impact. The search reads the lists from the front, and looks up every document
that it meets in the other lists too, which marks its places there as seen.
The unbroken run of seen places at the front of each list (up to its best
position) bounds what an unseen document can score. Once that bound falls below
the k-th best score, no unseen document can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stages import stored
from tillroll.llm.words import hashes, plain_words

#: How much a document's length counts, in hundredths.
LENGTH_WEIGHT = 75

#: Words with repeats in an index block (a longer document is a block alone),
#: most blocks that one task searches, and queries that it searches them for.
BLOCK_WORDS = 4_000_000
TASK_BLOCKS = 8
TASK_QUERIES = 5_000

#: Places that a search reads first in each list; each further round reads twice as many.
_FIRST_READ = 32

#: Stands for a missing document id.
_NO_ID = -(1 << 63)

_BLOCK = "n_docs long, n_words long, words array<long>, holders array<int>, ids binary, lengths binary, docs binary, counts binary"


def _block(ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
    lengths = np.array([len(t) for t in texts])
    words, word = np.unique(np.concatenate(texts), return_inverse=True)
    pairs, counts = np.unique(word * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    holders = np.bincount(pairs // len(texts), minlength=len(words))
    codec = pa.Codec("zstd", 3)
    packed = [np.array(ids, np.int64), lengths, (pairs % len(texts)).astype(np.int32), counts.astype(np.int32)]
    row = [len(texts), int(lengths.sum()), words.view(np.int64), holders.astype(np.int32), *(codec.compress(p.tobytes(), asbytes=True) for p in packed)]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.binary()] * 4]
    names = ["n_docs", "n_words", "words", "holders", "ids", "lengths", "docs", "counts"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)


def index_words(docs: DataFrame) -> DataFrame:
    """Index all words of ``docs`` (``doc_id``, ``text``) in blocks.

    A document without words is in no block. One without id can't be named in a
    result; it gets no row there but counts as a document.
    """

    def index(batches):
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = hashes(plain_words(text.as_py()))
                if len(words) == 0:
                    continue
                if held and held + len(words) > BLOCK_WORDS:
                    yield _block(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(_NO_ID if doc_id is None else doc_id)
                texts.append(words)
                held += len(words)
        if texts:
            yield _block(ids, texts)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _BLOCK), "word-index")


class SearchBlock:
    """A block's lists of the words asked for, in document order and by falling impact."""

    def __init__(self, row: dict, wanted: np.ndarray, n_docs: int, n_words: int):
        ids, lengths, docs, counts = (
            np.frombuffer(pa.decompress(row[name], size, codec="zstd", asbytes=True), kind)
            for name, size, kind in (
                ("ids", 8 * row["n_docs"], np.int64),
                ("lengths", 8 * row["n_docs"], np.int64),
                ("docs", 4 * sum(row["holders"]), np.int32),
                ("counts", 4 * sum(row["holders"]), np.int32),
            )
        )
        words, holders = np.array(row["words"], np.int64).view(np.uint64), np.array(row["holders"], np.int64)
        held = np.isin(words, wanted)
        kept = np.repeat(held, holders)
        self.ids, self.words, self.sizes = ids, words[held], holders[held]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.docs, counts = docs[kept], counts[kept].astype(np.int64)
        long = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths * n_docs // n_words
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 8 * long[self.docs])
        term = np.repeat(np.arange(len(self.words)), self.sizes)
        self.pairs = term * len(ids) + self.docs
        self.by_impact = np.lexsort((self.docs, -self.impacts, term))
        self.ranks = np.empty_like(self.by_impact)
        self.ranks[self.by_impact] = np.arange(len(term))

    def best(self, words: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add this block's documents to the ``k`` best so far: their falling ``scores`` and ids ``found``."""
        term = np.searchsorted(self.words, words)
        held = term < len(self.words)
        held[held] = self.words[term[held]] == words[held]
        term, weights = term[held], weights[held]
        begin, size = self.starts[term], self.sizes[term]
        seen = np.zeros(int(size.sum()) + len(term), bool)  # each list is followed by a place never seen
        offset = np.cumsum(size + 1) - size - 1
        known, best, read = np.zeros(len(self.ids), bool), np.zeros(len(term), np.int64), _FIRST_READ
        while (best < size).any():
            take = np.minimum(size - best, read)
            places = np.repeat(begin + best - np.cumsum(take) + take, take) + np.arange(take.sum())
            new = self.docs[self.by_impact[places]]
            new = np.unique(new[~known[new]])
            known[new] = True
            # Direct access: where each new document stands in every list.
            pairs = term[:, None] * len(self.ids) + new
            at = np.searchsorted(self.pairs, pairs).clip(max=len(self.pairs) - 1)
            there = self.pairs[at] == pairs
            seen[((offset - begin)[:, None] + self.ranks[at])[there]] = True
            total = (np.where(there, self.impacts[at], 0) * weights[:, None]).sum(0)
            scores, found = _merged(scores, found, total, self.ids[new], k)
            best = np.array([b + int(np.argmin(seen[o + b : o + s + 1])) for b, o, s in zip(best.tolist(), offset.tolist(), size.tolist())])
            last = self.impacts[self.by_impact[begin + np.maximum(best - 1, 0)]]
            bound = int((np.where(best < size, last, 0) * weights).sum())
            if len(scores) == k and bound < scores[-1]:
                break
            read *= 2
        return scores, found


def _merged(scores: np.ndarray, found: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    wanted = (new_scores > 0) & (new_ids != _NO_ID)
    if len(scores) == k:
        wanted &= new_scores >= scores[-1]
    if not wanted.any():
        return scores, found
    scores, found = np.append(scores, new_scores[wanted]), np.append(found, new_ids[wanted])
    order = np.lexsort((found, -scores))[:k]
    return scores[order], found[order]


def _item_words(items: DataFrame) -> DataFrame:
    """One row for each item and distinct word, with the number of its ``repeats``."""

    def split(batches):
        for batch in batches:
            for item, text in zip(batch.column("_item"), batch.column("text")):
                repeats = Counter(hashes(plain_words(text.as_py())).tolist())
                words = np.fromiter(repeats, np.uint64, len(repeats)).view(np.int64)
                yield pa.RecordBatch.from_pydict({"_item": [item.as_py()] * len(repeats), "word": words, "repeats": pa.array(list(repeats.values()), pa.int64())})

    return items.select("_item", "text").mapInArrow(split, "_item long, word long, repeats long")


def rank_documents(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of an index that score highest for each item's text.

    ``items`` holds ``item_id`` and ``text``; each row is a query of its own,
    and one without indexed words has no result. A word that n of N documents
    hold weighs floor(1000 * ln((2N + 2) / (2n + 1))). Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score`` (above 0), ties by ``doc_id``.
    """
    spark = index.sparkSession
    sums = index.agg(F.count(F.lit(1)).alias("blocks"), F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_blocks, n_docs, n_words = sums.blocks, sums.docs or 0, sums.words or 0
    numbered = stored(items.select("item_id", "text").withColumn("_item", F.monotonically_increasing_id()), "search-items")
    words = stored(_item_words(numbered), "search-words")
    in_blocks = index.select(F.explode(F.arrays_zip("words", "holders")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.holders").alias("n"))
    holders = in_blocks.join(words.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum("n").alias("holders"))
    queries = words.join(holders, "word").groupBy("_item").agg(F.collect_list(F.struct("word", "holders", "repeats")).alias("asked"))

    n_tasks = max(-(-n_blocks // TASK_BLOCKS), min(n_blocks, 2 * spark.sparkContext.defaultParallelism), 1)
    n_groups = max(1, -(-numbered.count() // TASK_QUERIES))
    group, task = (F.pmod(F.xxhash64(c), F.lit(n)) for c, n in (("_item", n_groups), ("ids", n_tasks)))
    asking = queries.join(numbered.select("_item", "item_id"), "_item").withColumn("_group", group)
    asking = asking.withColumn("_task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_tasks - 1))))
    offering = index.withColumn("_task", task).withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1))))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        items = []
        for words in asked.column("asked").to_pylist():
            weights = [w["repeats"] * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * w["holders"] + 1))) for w in words]
            items.append((np.array([w["word"] for w in words], np.int64).view(np.uint64), np.array(weights, np.int64)))
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        wanted = np.unique(np.concatenate([words for words, _ in items])) if items else np.empty(0, np.uint64)
        for batch in offered.to_batches(max_chunksize=1) if items else ():
            block = SearchBlock(batch.to_pylist()[0], wanted, n_docs, n_words)
            best = [block.best(*item, k, *so_far) for item, so_far in zip(items, best)]
        rows = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        found = asked.select(["_item", "item_id"]).take(pa.array(rows, pa.int64()))
        scores, ids = (np.concatenate([np.empty(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
        return found.append_column("doc_id", pa.array(ids)).append_column("score", pa.array(scores))

    schema = asking.select("_item", "item_id").schema.add("doc_id", "long").add("score", "long")
    found = asking.groupBy("_group", "_task").cogroup(offering.groupBy("_group", "_task")).applyInArrow(search, schema)
    order = Window.partitionBy("_item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
