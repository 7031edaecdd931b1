"""Finding test passages in training texts with a positional inverted index.

:func:`build_index` stores where each word of the training texts occurs.
The index is split by documents into segments, so a search runs in every
segment on its own. For a phrase it takes the positions of its rarest word,
shifted by the word's place in the phrase, and keeps those that the lists of
the other words confirm, rarest first. The index is built once and serves any
number of test sets. Tasks write the test set's windows to files in blocks, and
every search task reads these one by one, so a test set may be of any size.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import new_folder, stored
from tillroll.llm.storage import new_file, read_range
from tillroll.llm.words import hashes, plain_words

#: Words per segment; only a single longer document makes a larger one.
SEGMENT_WORDS = 1 << 22

#: Test words that are looked for at once; a task takes one block of them after the other.
BLOCK_WORDS = 250_000

#: Unused places between two documents of a segment, so that no phrase spans both.
_GAP = 1 << 10

_INDEX = "segment long, doc_ids array<long>, n_words array<long>, words binary, starts binary, places binary"
_MATCHES = "array<struct<item_id:string, item_start:int, start:long, n_words:int, exact:boolean>>"


def _positions(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of the documents, their distinct words in order, where the places of each begin, and the places.

    Takes the words' hashes. A segment has millions of words, so as few arrays
    of that length as possible are held at once.
    """
    lengths = np.array([len(w) for w in docs], np.int64)
    kind = np.dtype("<u4" if lengths.sum() + len(docs) * _GAP < 1 << 32 else "<u8")
    found = np.concatenate(docs)
    # A stable sort keeps the places of a word ascending.
    order = np.argsort(found, kind="stable")
    found = found[order]
    begins = np.flatnonzero(np.append(len(found) > 0, found[1:] != found[:-1]))
    distinct, starts = found[begins], np.append(begins, len(found)).astype("<i8")
    del found
    places = np.repeat(np.arange(len(docs), dtype=kind) * kind.type(_GAP), lengths)[order]
    places += order.astype(kind)
    return lengths, distinct, starts, places


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of ``docs`` (``doc_id``, ``text``), kept in the shared folder.

    Words are compared by 64-bit hashes. Null and empty texts have no words;
    rows that repeat are indexed as often as they occur.
    """

    def index(batches):
        count, doc_ids, words = 0, [], []

        def segment():
            nonlocal count, doc_ids, words
            lengths, found, starts, places = _positions(words)
            row = [TaskContext.get().partitionId() << 32 | count, doc_ids, lengths.tolist(), found.tobytes(), starts.tobytes(), places.tobytes()]
            count, doc_ids, words = count + 1, [], []
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["segment", "doc_ids", "n_words", "words", "starts", "places"])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held >= SEGMENT_WORDS or len(words) >= 1 << 18:
                    yield segment()
                    held = 0
                doc_ids.append(doc_id)
                words.append(hashes(plain_words(text)))
                held += len(words[-1])
        if words:
            yield segment()

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, _INDEX), "word-index")


class _Segment:
    """Sorted positions of each word in one segment of the index."""

    def __init__(self, row: dict, wanted: np.ndarray):
        words = np.frombuffer(row["words"], np.uint64)
        starts = np.frombuffer(row["starts"], "<i8")
        n_places = int(starts[-1])
        self.places = np.frombuffer(row["places"], "<u4" if len(row["places"]) == 4 * n_places else "<u8")
        at = np.searchsorted(words, wanted)
        there = np.zeros(len(wanted), bool)
        inside = at < len(words)
        there[inside] = words[at[inside]] == wanted[inside]
        safe = np.where(there, at, 0)
        self.begin = np.where(there, starts[safe], 0)
        self.size = np.where(there, starts[np.minimum(safe + 1, len(starts) - 1)] - starts[safe], 0)

    def of(self, term: int) -> np.ndarray:
        return self.places[self.begin[term] : self.begin[term] + self.size[term]].astype(np.int64)

    def phrase(self, terms: tuple[int, ...]) -> np.ndarray:
        """Places where the terms stand one after the other."""
        rarest, *others = sorted(range(len(terms)), key=lambda i: self.size[terms[i]])
        found = self.of(terms[rarest]) - rarest
        for i in others:
            if not len(found):
                break
            places = self.places[self.begin[terms[i]] : self.begin[terms[i]] + self.size[terms[i]]]
            at = np.searchsorted(places, (found + i).clip(0).astype(places.dtype))
            found = found[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] == found + i)]
        return found

    def near(self, terms: tuple[int, ...], span: int) -> list[tuple[int, int]]:
        """First and last place of the shortest stretches of up to ``span`` words that hold all terms in any order.

        One stretch is given for each place of the rarest term that has one.
        """
        distinct = sorted(set(terms), key=lambda t: self.size[t])
        anchors = self.of(distinct[0])
        for term in distinct[1:]:
            places = self.of(term)
            if not len(anchors) or not len(places):
                return []
            at = np.searchsorted(places, anchors - span + 1)
            anchors = anchors[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] < anchors + span)]
        found = []
        for anchor in anchors.tolist():
            close = sorted((p, t) for t in distinct for p in self._between(t, anchor - span + 1, anchor + span))
            seen, low, best = defaultdict(int), 0, None
            for high, term in close:
                seen[term] += 1
                while seen[close[low][1]] > 1:
                    seen[close[low][1]] -= 1
                    low += 1
                if len(seen) == len(distinct) and close[low][0] <= anchor <= high and high - close[low][0] < span:
                    best = min(best or (span, 0, 0), (high - close[low][0], close[low][0], high))
            if best:
                found.append(best[1:])
        return sorted(set(found))

    def _between(self, term: int, low: int, high: int) -> list[int]:
        places = self.of(term)
        return places[np.searchsorted(places, low) : np.searchsorted(places, high)].tolist()


def _windows(items: list[tuple[str, list[bytes]]], window: int) -> bytes:
    """A block of test items for the search: its words' hashes, each window with the items and places it comes from, and the ids."""
    terms = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    windows: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
    for number, (_, words) in enumerate(items):
        coded = [terms[w] for w in words]
        for start in range(max(1, len(coded) - window + 1)):
            windows[tuple(coded[start : start + window])].append((number, start))
    return pickle.dumps((hashes(list(terms)), dict(windows), [item_id for item_id, _ in items]))


def _write_windows(items: DataFrame, window: int, folder: str) -> list[tuple[str, int]]:
    """Write the windows of all items with words to files of up to ``BLOCK_WORDS`` words, and return these with their sizes.

    Only a single longer item makes a larger file.
    """
    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches):
        count, block, held = 0, [], 0

        def file():
            uri, packed = f"{folder}/{TaskContext.get().partitionId()}-{count}", _windows(block, window)
            with new_file(uri) as out:
                out.write(packed)
            return pa.RecordBatch.from_pydict({"uri": [uri], "size": [len(packed)]})

        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = plain_words(text)
                if block and held + len(words) > BLOCK_WORDS:
                    yield file()
                    count, block, held = count + 1, [], 0
                if words:
                    block.append((item_id, words))
                    held += len(words)
        if block:
            yield file()

    # A word with the space after it takes about six bytes.
    files = texts.repartition(1 + n_bytes // (6 * BLOCK_WORDS)).mapInArrow(write, "uri string, size long").collect()
    return [(file.uri, file.size) for file in files]


@lru_cache(maxsize=1)
def _read_windows(uri: str, size: int) -> tuple[np.ndarray, dict, list[str]]:
    return pickle.loads(read_range(uri, 0, size))


def _matches(row: dict, block: tuple[np.ndarray, dict, list[str]], slop: int | None) -> list[tuple[int, dict]]:
    """Place in the segment and description of each match of a block's items."""
    wanted, windows, item_ids = block
    segment = _Segment(row, wanted)
    hits, found = [], []
    for phrase, origins in windows.items():
        if segment.size[list(phrase)].min() == 0:
            continue
        places = segment.phrase(phrase)
        hits += [np.stack(np.broadcast_arrays(number, places - start, places, start, len(phrase))) for number, start in origins if len(places)]
        if slop is not None:
            exact = set(places.tolist())
            near = [(a, b) for a, b in segment.near(phrase, len(phrase) + slop) if a not in exact]
            found += [(a, number, start, b - a + 1, False) for a, b in near for number, start in origins]
    if hits:
        # Windows of an item that follow each other in the text are one longer match.
        every = np.concatenate(hits, axis=1)
        every = every[:, np.lexsort(every[2::-1])]
        number, shift, place, start, size = every
        follows = (np.diff(number) == 0) & (np.diff(shift) == 0) & (np.diff(place) == 1)
        first, last = np.flatnonzero(np.append(True, ~follows)), np.flatnonzero(np.append(~follows, True))
        runs = (place[first], number[first], start[first], place[last] + size[last] - place[first])
        found += [(*run, True) for run in zip(*(r.tolist() for r in runs))]
    return [(place, {"item_id": item_ids[number], "item_start": start, "n_words": n, "exact": exact}) for place, number, start, n, exact in sorted(found)]


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int | None = None) -> DataFrame:
    """Passages of test items in the indexed documents.

    ``items`` holds ``item_id`` and ``text``. Any ``window`` consecutive words
    of an item count, and an item with fewer words counts as a whole; one
    without words never matches. With ``slop``, documents also match where all
    words of a window stand within ``window + slop`` words in any order.

    Returns one row per indexed document: ``doc_id``, ``n_words`` and
    ``matches``, longest runs with the item, the first word in the item and in
    the document, the length in words and whether the words are in order.
    """
    if not 0 < window < _GAP // 2 or (slop or 0) >= _GAP // 2:
        raise ValueError(f"window and slop must be below {_GAP // 2} words")
    files = _write_windows(items, window, new_folder(index.sparkSession, "test-windows"))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["n_words"])
                firsts = np.cumsum(lengths + _GAP) - lengths - _GAP
                matches = defaultdict(list)
                for uri, size in files:
                    found = _matches(row, _read_windows(uri, size), slop)
                    owners = np.searchsorted(firsts, [place for place, _ in found], "right") - 1
                    for doc, (place, match) in zip(owners.tolist(), found):
                        matches[doc].append({**match, "start": place - int(firsts[doc])})
                kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("start", pa.int64()), ("n_words", pa.int32()), ("exact", pa.bool_())]))
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(lengths), pa.array([matches.get(i, []) for i in range(len(lengths))], kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "matches"])

    return index.mapInArrow(search, f"doc_id long, n_words long, matches {_MATCHES}")


def covered_words(matches: Column) -> Column:
    """Number of words inside any of the matches of a document."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["n_words"]).alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(done, span):
        new = F.greatest(span["b"] - F.greatest(span["a"], done["end"]), F.lit(0))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["end"], span["b"]).alias("end"))

    return F.aggregate(spans, zero, add, lambda done: done["n"])
