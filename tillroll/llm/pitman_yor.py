"""Hierarchical Pitman-Yor model of texts.

The model seats tokens in restaurants. Each restaurant stands for a context,
its tables serve words or letters, and opening a table sends one customer to
the restaurant's parent, whose context is wider:

* every document has a restaurant for its words;
* a word on a new table there comes from the restaurant of the word before it,
  which all documents share;
* the parent of these is the corpus restaurant, which knows no context;
* a word on a new table there is spelled letter by letter in restaurants for
  the two bytes before a letter, whose parents know one byte, then none, and
  at the end all bytes are alike.

So a word is likely if its document has it already or if it often follows the
word before it, else by the number of words that it follows, and a new word by
its spelling. Seats of words and letters are drawn by Gibbs sampling, and the
probabilities of several seatings are averaged. In a document each word keeps
one table, which all but a few draws would give. A document sends one customer
per pair of words to the restaurant of the first. These start with a table for
each block of texts that has the pair. From that state the corpus restaurant
gets its first seating, and then every pair is seated anew, given the chance of
its second word and the tables of its first.

Texts are kept in blocks as numbers of the block's words. Pairs of words are
dealt out by their hashes, summed up over all blocks, and the sums return to
the blocks that asked, so that a frequent word's pairs never meet in one task.
Blocks seat their pairs by random numbers that come from the pairs' hashes, so
all that have a pair draw the same tables for it. Words are dealt out in the
same way. All figures travel as packed columns, not as a row for each word of a
block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import stored
from tillroll.llm.text_blocks import cut_blocks
from tillroll.llm.words import hashes, mix, number_spaced_words, sort_order

DISCOUNT = 0.6
STRENGTH = 1.0

#: The same for the restaurants of documents.
TEXT_DISCOUNT = 0.8
TEXT_STRENGTH = 60.0

#: Seatings whose predictions are averaged.
SAMPLES = 3

#: Bytes of text that are scored by one task at once; only a single longer text exceeds them.
BLOCK_BYTES = 1 << 23

#: Tokens whose words and pairs are summed up by one task at once, on average.
SHARE_TOKENS = 1 << 22

#: Ends every text as its last token, and every word as its last letter.
END = b"\n"


_SCORES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("learned", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("train_tokens", pa.int64()),
        ("word_score", pa.float64()),
        ("score", pa.float64()),
        ("perplexity", pa.float64()),
    ]
)


class HashedDraws:
    """Random numbers that depend on a seed and each dish's hash alone, so that separate tasks draw the same."""

    def __init__(self, codes: np.ndarray, seed: int):
        self.codes = mix(codes + np.uint64(seed))

    def in_order(self, order: np.ndarray) -> HashedDraws:
        """The same draws for the dishes in another order."""
        self.codes = self.codes[order]
        return self

    def binomial(self, n: np.ndarray | int, chance: np.ndarray) -> np.ndarray:
        """Number of successes in ``n`` trials for the first dishes; large means are drawn from the normal distribution."""
        codes = self.codes[: len(chance)]
        codes *= np.uint64(6364136223846793005)
        codes += np.uint64(1442695040888963407)
        even = codes * 2.0**-64
        drawn = (even < chance).astype(np.int64)
        if np.ndim(n) == 0:
            return drawn
        mean = n * chance
        many = np.flatnonzero(mean > 32)
        bell = np.sqrt(-2 * np.log(even[many].clip(2.0**-64))) * np.cos(2 * np.pi * 2.0**-64 * mix(codes[many]))
        drawn[many] = np.rint(mean[many] + bell * np.sqrt(mean[many] * (1 - chance[many]))).clip(0, n[many])
        # The others are found by adding up the chances of 0, 1, 2 and more successes.
        left, successes = np.flatnonzero(mean <= 32), 0
        even, n, chance = even[left], n[left], chance[left]
        up_to = exactly = (1 - chance) ** n
        while len(left):
            drawn[left] = successes
            more = (even >= up_to) & (successes < n)
            left, even, n, chance, exactly, up_to = (v[more] for v in (left, even, n, chance, exactly, up_to))
            exactly = exactly * (n - successes) / (successes + 1) * chance / (1 - chance)
            up_to = up_to + exactly
            successes += 1
        return drawn


def seat(counts: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator | HashedDraws) -> np.ndarray:
    """Draw the number of tables that serve each dish, by the Chinese restaurant process.

    ``opening`` is the weight of a new table for each dish: its parent's
    probability times strength plus discount times all tables. A dish's first
    customer opens a table, and each further one joins a table with weight
    ``seated - discount * tables``. Customers of a dish are seated one after
    the other up to the 32nd, then in groups of a sixteenth of those seated,
    for which the weights stay as they are.
    """
    drawn = np.minimum(counts, 1).astype(np.int64)
    # With the largest counts first, the dishes that still have customers waiting are a slice.
    several = np.flatnonzero(counts > 1)
    order = several[np.argsort(-counts[several], kind="stable")]
    counts, opening = counts[order], opening[order]
    if isinstance(rng, HashedDraws):
        rng = rng.in_order(order)
    tables, falling, seated = drawn[order], -counts, 1
    while waiting := int(np.searchsorted(falling, -seated)):
        group = 1 if seated < 32 else seated // 16
        opens = opening[:waiting] / (opening[:waiting] + seated - discount * tables[:waiting])
        tables[:waiting] += rng.binomial(1 if group == 1 else np.minimum(group, counts[:waiting] - seated), opens)
        seated += group
    drawn[order] = tables
    return drawn


def _predict(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probability of each dish in restaurants (rows) of seated customers."""
    opening = STRENGTH + DISCOUNT * tables.sum(-1, keepdims=True)
    return (customers - DISCOUNT * tables + opening * parent) / (STRENGTH + customers.sum(-1, keepdims=True))


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte triples (the two before a letter, then the letter) of all words, and where each word begins."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer(END.join(words) + END, np.uint8).astype(np.int32)
    before = np.roll(letters, 1)
    earlier = np.roll(before, 1)
    earlier[starts] = END[0]
    return earlier << 16 | before << 8 | letters, starts


class Spelling:
    """Seats the letters of spelled words and predicts further ones.

    ``triples`` are byte triples as above and ``counts`` how often each
    occurs. The size is bounded by the number of byte triples, whatever the
    corpus. Seats of longer contexts are drawn first, given the predictions of
    their parents, and then their tables are seated in the parents.
    """

    def __init__(self, triples: np.ndarray, counts: np.ndarray, rng: np.random.Generator, rounds: int = 3):
        contexts, row = np.unique(triples >> 8, return_inverse=True)
        pairs = np.zeros((len(contexts), 256), np.int64)
        pairs[row, triples & 255] = counts
        parents = contexts & 255
        even = np.full(256, 1 / 256)
        last, letter = np.full((256, 256), 1 / 256), even
        pair_tables, last_tables, letter_tables = (np.minimum(c, 1) for c in (pairs, np.zeros((256, 256), np.int64), np.zeros(256, np.int64)))

        def reseat(customers, tables, parent):
            opening = (STRENGTH + DISCOUNT * tables.sum(-1, keepdims=True)) * parent
            return seat(customers.ravel(), np.broadcast_to(opening, customers.shape).ravel(), DISCOUNT, rng).reshape(customers.shape)

        for _ in range(rounds):
            pair_tables = reseat(pairs, pair_tables, last[parents])
            lasts = np.zeros((256, 256), np.int64)
            np.add.at(lasts, parents, pair_tables)
            last_tables = reseat(lasts, last_tables, letter)
            letters = last_tables.sum(0)
            letter_tables = reseat(letters, letter_tables, even)
            letter = _predict(letters, letter_tables, even)
            last = _predict(lasts, last_tables, letter)
        self.after_last = last.astype(np.float32)
        self.after_pair = _predict(pairs, pair_tables, last[parents]).astype(np.float32)
        #: Row of ``after_pair`` for each pair of bytes, -1 for those that did not occur.
        self.rows = np.full(1 << 16, -1, np.int32)
        self.rows[contexts] = np.arange(len(contexts))

    def chances(self, words: list[bytes]) -> np.ndarray:
        """Probability of each word, its end included."""
        if not words:
            return np.zeros(0)
        triples, starts = _letters(words)
        pairs, letter = triples >> 8, triples & 255
        chances = self.after_last[pairs & 255, letter]
        rows = self.rows[pairs]
        known = np.flatnonzero(rows >= 0)
        chances[known] = self.after_pair[rows[known], letter[known]]
        # A very long word's chance is kept above the smallest number, so that its logarithm exists.
        return np.exp(np.add.reduceat(np.log(chances.astype(float)), starts).clip(-690))


@dataclass
class WordSampler:
    """The corpus restaurant: its customers in all, and for each sample the tables and the spelling below it."""

    customers: int
    samples: list[tuple[int, Spelling | None]]
    seed: int

    def tables(self, words: list[bytes], counts: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """Drawn tables of each word in a sample, and the weight of a new table for it."""
        opened, spelling = self.samples[sample]
        opening = (STRENGTH + DISCOUNT * opened) * (spelling.chances(words) if spelling else np.full(len(words), 1 / max(1, opened)))
        rng = np.random.default_rng([self.seed, sample, len(words), int(counts.sum())])
        return seat(counts, opening, DISCOUNT, rng), opening

    def log10(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Log10 of each word's probability, averaged over the samples that have a spelling."""
        total = np.zeros(len(words))
        used = [i for i, (_, spelling) in enumerate(self.samples) if spelling]
        for sample in used:
            tables, opening = self.tables(words, counts, sample)
            total += (counts - DISCOUNT * tables + opening) / (STRENGTH + self.customers)
        return np.log10(total / len(used))


def _fit(counts: DataFrame, customers: int, n_distinct: int, seed: int, samples: int) -> WordSampler:
    """Draw ``samples`` seatings of a table of ``word`` and ``customers``.

    Words stay in their partitions. Each pass seats them there and sends the
    number of tables and the letters of the words on them to the spelling.
    """
    sampler = WordSampler(customers, [(n_distinct, None)], seed)
    rng = np.random.default_rng(seed)
    for sample in range(samples):
        shared = counts.sparkSession.sparkContext.broadcast(sampler)

        def spell(batches, shared=shared, sample=sample):
            triples, sums, opened = np.empty(0, np.int64), np.empty(0), 0
            for batch in batches:
                words = _listed(batch.column("word"))
                if words:
                    tables, _ = shared.value.tables(words, np.asarray(batch.column("customers")), sample)
                    codes, starts = _letters(words)
                    times = np.repeat(tables, np.diff(starts, append=len(codes)))
                    opened += int(tables.sum())
                    codes = np.concatenate([triples, codes])
                    order = sort_order(codes.astype(np.uint64) << np.uint64(32))
                    firsts = np.flatnonzero(np.diff(codes[order], prepend=-1))
                    triples, sums = codes[order[firsts]], np.add.reduceat(np.concatenate([sums, times])[order], firsts)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(triples, -1)), pa.array(np.append(sums, opened).astype(np.int64))], ["triple", "n"])

        # At most one row per byte triple comes back, and the number of tables as triple -1.
        found = counts.mapInArrow(spell, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
        triples, sums = found["triple"].to_numpy(), found["n"].to_numpy()
        letters = triples >= 0
        sampler.samples.append((int(sums[~letters].sum()), Spelling(triples[letters], sums[letters], rng)))
    return sampler


def _in_texts(words: np.ndarray, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's words (as numbers) in turn, given each word's chance after the word before it."""
    starts = np.cumsum(lengths) - lengths
    order = sort_order(words.astype(np.uint64) << np.uint64(32))
    text = np.repeat(np.arange(len(lengths)), lengths)[order]
    places = np.arange(len(words))
    first = (np.diff(words[order], prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    before = np.empty(len(words))  # how often the text has had the word
    before[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    tables = np.cumsum(before == 0) - (before == 0)
    tables -= np.repeat(tables[starts], lengths)
    places -= np.repeat(starts, lengths)
    opening = (TEXT_STRENGTH + TEXT_DISCOUNT * tables) * chances
    return np.add.reduceat(np.log10((before - TEXT_DISCOUNT * (before > 0) + opening) / (TEXT_STRENGTH + places)), starts)


def _joined(words: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), b" ")[0].as_py()


def _listed(words: pa.Array) -> list[bytes]:
    """The same as ``to_pylist``, but many times as fast."""
    return _joined(words).split(b" ") if len(words) else []


def _join(words: pa.Array) -> bytes:
    return zstandard.compress(_joined(words))


def _split(joined: list[bytes]) -> pa.Array:
    """The words of all that were joined."""
    return pc.split_pattern(pa.array([b" ".join(map(zstandard.decompress, joined))], pa.binary()), b" ").flatten()


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Compress the first bytes of all numbers, then the second and so on."""
    each = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize)
    places = np.empty(each.shape[::-1], np.uint8)
    for i, place in enumerate(places):
        place[:] = each[:, i]
    return zstandard.compress(places)


def _to_numbers(packed: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    each = np.empty(places.shape[::-1], np.uint8)
    for i, place in enumerate(places):
        each[:, i] = place
    return each.view(kind).ravel()


_BLOCKS = "block long, doc_ids array<long>, learned array<boolean>, lengths array<long>, words binary, tokens binary"


def _read_texts(docs: DataFrame) -> DataFrame:
    """Pack texts into blocks of up to ``BLOCK_BYTES``: the block's words, and the number of each token's word."""

    def read(batches):
        for number, rows in cut_blocks(batches, BLOCK_BYTES):
            words, numbers, lengths = number_spaced_words([text or b"" for text in rows["text"].cast(pa.binary()).to_pylist()])
            # Word 0 ends each text.
            tokens = np.zeros(len(numbers) + len(lengths), np.int32)
            tokens[np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)), lengths)] = numbers + 1
            packed = [_join(pa.concat_arrays([pa.array([END]), words])), _to_bytes(tokens)]
            values = [number, rows["doc_id"].to_pylist(), rows["learns"].to_pylist(), lengths + 1, *packed]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["block", "doc_ids", "learned", "lengths", "words", "tokens"])

    return stored(docs.mapInArrow(read, _BLOCKS), "token-blocks")


class _Block:
    """Texts of a block, the order of its words by their hashes, and its distinct pairs of successive words in such an order.

    The word before a text's first is the end of a text.
    """

    def __init__(self, row: dict):
        self.doc_ids, self.learned, self.lengths = row["doc_ids"], np.array(row["learned"], bool), np.array(row["lengths"])
        self.words = _split([row["words"]])
        self.tokens = _to_numbers(row["tokens"], np.int32)
        self.before = np.roll(self.tokens, 1)
        codes = hashes(_listed(self.words))
        self.by_hash = sort_order(codes)
        self.hashes = codes[self.by_hash]
        pairs = mix(codes[self.before] + mix(codes)[self.tokens])
        self.order = sort_order(pairs)
        pairs = pairs[self.order]
        self.new = np.append(True, pairs[1:] != pairs[:-1])
        self.firsts = np.flatnonzero(self.new)
        self.pairs = pairs[self.firsts]

    def words_of_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the first and the second word of each pair."""
        shown = self.order[self.firsts]
        return self.before[shown], self.tokens[shown]

    def customers(self) -> np.ndarray:
        """Number of texts learned from that have each pair."""
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)[self.order]
        once = self.new | (np.diff(text, prepend=-1) != 0)
        return np.add.reduceat(once & self.learned[text], self.firsts, dtype=np.int32)

    def by_token(self, of_pairs: np.ndarray) -> np.ndarray:
        """Give every token the value of its pair."""
        values = np.empty(len(self.tokens), of_pairs.dtype)
        values[self.order] = of_pairs[np.cumsum(self.new) - 1]
        return values


def _shares(sorted_hashes: np.ndarray, shares: int) -> list[tuple[int, int, int]]:
    """Number, begin and end of each share that has some of the hashes."""
    share = (sorted_hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
    cuts = np.searchsorted(share, np.arange(shares + 1, dtype=np.uint64)).tolist()
    return [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _sum_pairs(blocks: DataFrame, shares: int) -> DataFrame:
    """Customers of each block's pairs in all texts.

    Returns rows of ``block``, ``share`` and two packed columns; in the order
    of ``share`` they hold a value for each pair of the block. ``owned`` is 1
    in one of the blocks that have a pair.
    """

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                customers = block.customers()
                for share, a, b in _shares(block.pairs, shares):
                    # Steps between sorted hashes have fewer bytes.
                    steps = np.diff(block.pairs[a:b], prepend=np.uint64(0))
                    columns = [[share], [row["block"]], [_to_bytes(steps)], [_to_bytes(customers[a:b])]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["share", "block", "steps", "customers"])

    def add_up(asked: pa.Table) -> pa.Table:
        pairs = [np.cumsum(_to_numbers(steps, np.uint64), dtype=np.uint64) for steps in asked["steps"].to_pylist()]
        customers = np.concatenate([_to_numbers(c, np.int32) for c in asked["customers"].to_pylist()])
        codes = np.concatenate(pairs)
        order = sort_order(codes)
        codes = codes[order]
        new = np.append(True, codes[1:] != codes[:-1])
        sums, owned = np.empty(len(codes), np.int64), np.empty(len(codes), np.uint8)
        sums[order] = np.add.reduceat(customers[order], np.flatnonzero(new), dtype=np.int64)[np.cumsum(new) - 1]
        owned[order] = new
        cuts = np.cumsum([len(p) for p in pairs])[:-1]
        packed = [[_to_bytes(part) for part in np.split(c, cuts)] for c in (sums, owned)]
        return pa.table([asked["share"], asked["block"], *(pa.array(c, pa.binary()) for c in packed)], names=["share", "block", "customers", "owned"])

    dealt = blocks.mapInArrow(deal, "share long, block long, steps binary, customers binary")
    return stored(dealt.groupBy("share").applyInArrow(add_up, "share long, block long, customers binary, owned binary"), "word-pairs")


def _open(parts: pa.Table) -> tuple[_Block, np.ndarray, np.ndarray]:
    """A block with the customers of its pairs, and whether it owns them."""
    rows = sorted(parts.to_pylist(), key=lambda row: -1 if row["share"] is None else row["share"])
    values = (np.concatenate([_to_numbers(row[name], kind) for row in rows[1:]]) for name, kind in (("customers", np.int64), ("owned", np.uint8)))
    return _Block(rows[0]), *values


#: What a block learns about its words.
_WORD_FIGURES = {"n": np.int64, "followers": np.int64, "follower_tables": np.int64, "log10": np.float64}

#: What it tells about them.
_TOLD = ("n", "customers", "followers", "follower_tables")
_TOLD_SCHEMA = "share long, block long, n_words long, words binary, " + ", ".join(f"{name} binary" for name in _TOLD) + ", tables binary"


def _tell(number: int, block: _Block, shares: int, customers: np.ndarray, tables: np.ndarray, owned: np.ndarray | int = 1) -> pa.Table:
    """A block's words with their figures, dealt out by share; the first row also keeps the tables of all its pairs."""
    n_words = len(block.words)
    n = np.bincount(block.tokens[np.repeat(block.learned, block.lengths)], minlength=n_words)
    first, second = block.words_of_pairs()
    # As a context, a word has the customers and tables of the pairs that it begins; tables of those that it ends are its own customers.
    begun = [np.bincount(first, values * owned, n_words) for values in (customers, tables)]
    own = np.bincount(second, tables * owned, n_words)
    words = block.words.take(pa.array(block.by_hash))
    dealt = _shares(block.hashes, shares)
    columns = {
        "share": [share for share, _, _ in dealt],
        "block": [number] * len(dealt),
        "n_words": [b - a for _, a, b in dealt],
        "words": [_join(words[a:b]) for _, a, b in dealt],
    }
    for name, values in zip(_TOLD, (n, own, *begun)):
        values = values.astype(np.int64)[block.by_hash]
        columns[name] = [_to_bytes(values[a:b]) for _, a, b in dealt]
    columns["tables"] = pa.array([_to_bytes(tables.astype(np.int64)), *[None] * (len(dealt) - 1)], pa.binary())
    return pa.table(columns)


def _told(block: _Block, words: pa.Table) -> np.ndarray:
    """The rows of ``_WORD_FIGURES`` for a block's words."""
    rows = words.sort_by("share").to_pylist()
    figures = np.zeros((len(_WORD_FIGURES), len(block.words)))
    for values, (name, kind) in zip(figures, _WORD_FIGURES.items()):
        values[block.by_hash] = np.concatenate([_to_numbers(row[name], kind) for row in rows])
    return figures


@dataclass
class _Corpus:
    """The words of all blocks: the shared seatings, the number of tokens and words, and the figures for each block."""

    sampler: Broadcast
    n_tokens: int
    n_distinct: int
    known: DataFrame


def _learn_words(in_blocks: DataFrame, seed: int, samples: int) -> _Corpus:
    """Add up the words that blocks tell about, seat them in the corpus restaurant, and answer each block."""

    def add_up(asked: pa.Table) -> pa.Table:
        """One row for each word of a share that the texts learned from have."""
        words = _split(asked["words"].to_pylist()).dictionary_encode()
        places = words.indices.to_numpy()
        sums = [np.bincount(places, np.concatenate([_to_numbers(v, np.int64) for v in asked[name].to_pylist()])).astype(np.int64) for name in _TOLD]
        share = np.full(len(words.dictionary), asked["share"][0].as_py())
        found = pa.table([pa.array(share), words.dictionary, *map(pa.array, sums)], names=["share", "word", *_TOLD])
        return found.filter(pa.array(sums[0] > 0))

    sums = in_blocks.drop("tables").groupBy("share").applyInArrow(add_up, "share long, word binary, " + ", ".join(f"{name} long" for name in _TOLD))
    counts = stored(sums, "word-counts")
    n_tokens, customers, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("customers"), F.lit(0)), F.count("*")).first()
    sampler = counts.sparkSession.sparkContext.broadcast(_fit(counts, customers, n_distinct, seed, samples))

    def rate(batches):
        for batch in batches:
            scores = sampler.value.log10(_listed(batch.column("word")), np.asarray(batch.column("customers")))
            kept = ["share", "word", "n", "followers", "follower_tables"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "log10"])

    def answer(rated: pa.Table, asked: pa.Table) -> pa.Table:
        """For each block that asked, the figures of its words in the order that it gave them, 0 for words not learned."""
        known = rated["word"].combine_chunks()
        at = pc.fill_null(pc.index_in(_split(asked["words"].to_pylist()), known), len(known)).to_numpy()
        parts = np.split(at, np.cumsum(asked["n_words"].to_numpy())[:-1])
        columns = []
        for name, kind in _WORD_FIGURES.items():
            values = np.append(rated[name].to_numpy(), 0).astype(kind)
            columns.append(pa.array([_to_bytes(values[part]) for part in parts], pa.binary()))
        return pa.table([asked["share"], asked["block"], *columns], names=["share", "block", *_WORD_FIGURES])

    rated = counts.mapInArrow(rate, "share long, word binary, n long, followers long, follower_tables long, log10 double")
    answered = "share long, block long, " + ", ".join(f"{name} binary" for name in _WORD_FIGURES)
    known = rated.groupBy("share").cogroup(in_blocks.select("share", "block", "n_words", "words").groupBy("share")).applyInArrow(answer, answered)
    return _Corpus(sampler, n_tokens, n_distinct, known)


def score_texts(docs: DataFrame, learns: str, seed: int = 5) -> DataFrame:
    """Learn from the texts for which the SQL condition ``learns`` holds, and score all texts.

    ``docs`` needs ``doc_id`` and ``text`` and the columns of the condition.
    A text's tokens are its words and one end. Returns one row per document:
    ``doc_id``, ``learned`` (whether it taught the model), ``n_tokens``,
    ``n_known`` (tokens that occur in the texts learned from),
    ``train_tokens`` (all tokens of these), ``word_score`` (log10 probability
    by smoothed word counts alone, for comparison), ``score`` (log10
    probability by the model) and ``perplexity`` (per token). Null and empty
    texts are scored by their end. Rows that repeat count as often as they
    occur. Without any text to learn from, every token is new.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.expr(learns), F.lit(False)).alias("learns"), F.col("text").cast("string"))
    blocks = _read_texts(chosen)
    shares = blocks.select(F.explode("lengths").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // SHARE_TOKENS + 1

    def start(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                customers = block.customers()
                yield from _tell(row["block"], block, shares, customers, np.minimum(customers, 1)).to_batches()

    first = _learn_words(stored(blocks.mapInArrow(start, _TOLD_SCHEMA).drop("tables"), "first-words"), seed, 1)
    parts = blocks.unionByName(_sum_pairs(blocks, shares), allowMissingColumns=True)

    def seat_pairs(parts: pa.Table, words: pa.Table) -> pa.Table:
        block, customers, owned = _open(parts)
        _, _, follower_tables, log10 = _told(block, words)
        first, second = block.words_of_pairs()
        opening = (STRENGTH + DISCOUNT * follower_tables)[first] * (10.0**log10)[second]
        tables = seat(customers, opening, DISCOUNT, HashedDraws(block.pairs, seed))
        return _tell(parts["block"][0].as_py(), block, shares, customers, tables, owned)

    in_blocks = stored(parts.groupBy("block").cogroup(first.known.groupBy("block")).applyInArrow(seat_pairs, _TOLD_SCHEMA), "block-words")
    corpus = _learn_words(in_blocks, seed, SAMPLES)
    sampler, n_tokens, n_distinct = corpus.sampler, corpus.n_tokens, corpus.n_distinct
    seated = corpus.known.unionByName(in_blocks.filter("tables IS NOT NULL").select("block", "tables"), allowMissingColumns=True)

    def score(parts: pa.Table, words: pa.Table) -> pa.Table:
        block, customers, _ = _open(parts)
        with_tables = pc.is_valid(words["tables"])
        tables = _to_numbers(words.filter(with_tables)["tables"][0].as_py(), np.int64)
        n, followers, follower_tables, log10 = _told(block, words.filter(pc.invert(with_tables)))
        new = np.flatnonzero(n == 0)
        log10[new] = sampler.value.log10(_listed(block.words.take(pa.array(new))), np.zeros(len(new), np.int64))
        opening = (STRENGTH + DISCOUNT * follower_tables)[block.before] * (10.0**log10)[block.tokens]
        chances = (block.by_token(customers - DISCOUNT * tables) + opening) / (STRENGTH + followers[block.before])
        smooth = np.log10((n + 0.1) / (n_tokens + 0.1 * (n_distinct + 1)))
        starts = np.cumsum(block.lengths) - block.lengths
        known, word_scores = (np.add.reduceat(of_words[block.tokens], starts) for of_words in ((n > 0).astype(np.int64), smooth))
        scores = _in_texts(block.tokens, block.lengths, chances)
        perplexity = 10 ** np.minimum(300.0, -scores / block.lengths)
        columns = [block.doc_ids, block.learned, block.lengths, known, np.full(len(starts), n_tokens), word_scores, scores, perplexity]
        return pa.table([pa.array(c, t) for c, t in zip(columns, _SCORES.types)], schema=_SCORES)

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, word_score double, score double, perplexity double"
    return parts.groupBy("block").cogroup(seated.groupBy("block")).applyInArrow(score, schema)
