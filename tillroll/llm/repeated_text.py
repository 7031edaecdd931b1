"""Removing long passages that occur more than once in a corpus.

A passage is repeated if a string of ``length`` bytes inside it starts
anywhere else too. Suffix arrays find such strings, but only texts in one
array are compared, so the corpus is dealt out such that equal strings meet:

* every string of ``length`` bytes has an anchor, the quarter of its length
  with the smallest hash; equal strings have equal anchors;
* neighbouring strings mostly share an anchor, and together they are one
  piece of text;
* pieces with the same anchor go to the same shard, where a suffix array and
  its common prefixes tell which of their strings occur twice.

Pieces whose anchor occurs once hold nothing repeated and are left out, and
equal pieces are sent once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import stored
from tillroll.llm.suffix_array import repeated_starts
from tillroll.llm.text_blocks import text_blocks, unpack
from tillroll.llm.words import mix

#: Bytes of text in a shard, on average.
SHARD_BYTES = 2_000_000

#: Bytes of text that are cut into pieces, or have passages removed, at once.
BLOCK_BYTES = 1 << 22

#: Different pieces of one anchor that share a shard. The strings of more frequent anchors are compared one by one across the cluster.
SHARD_PIECES = 4_000

_BYTES = np.random.default_rng(8).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = 0x9E3779B97F4A7C15
_SPANS = "array<struct<start:long, end:long>>"


def anchored_pieces(data: bytes, length: int) -> list[tuple[int, int, int]]:
    """Start, number of strings and anchor of each piece of a text: strings in a row that share an anchor."""
    size = max(1, length // 4)
    span = length - size + 1  # places for an anchor in a string
    n = len(data) - length + 1
    if n < 1:
        return []
    powers = np.cumprod(np.full(len(data), _ODD, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * powers)])
    inverse = np.cumprod(np.full(len(data), pow(_ODD, -1, 1 << 64), np.uint64))
    anchors = mix((sums[size:] - sums[:-size]) * inverse[: len(data) - size + 1])
    # The smallest hash among the next ``span`` places, the first of equals: minima up to and from the borders of blocks.
    bits = np.uint64(len(anchors).bit_length())
    ranked = anchors >> bits << bits | np.arange(len(anchors), dtype=np.uint64)
    blocks = np.pad(ranked, (0, -len(ranked) % span), constant_values=np.uint64(2**64 - 1)).reshape(-1, span)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    places = (np.minimum(since[:n], upto[span - 1 : span - 1 + n]) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return list(zip(starts.tolist(), np.diff(starts, append=n).tolist(), anchors[places[starts]].view(np.int64).tolist()))


def _encoded(rows: pa.Table) -> list[bytes]:
    return [text or b"" for text in rows["text"].cast(pa.binary()).to_pylist()]


def _spans(flags: np.ndarray, length: int) -> list[dict]:
    """Stretches of bytes covered by the flagged strings."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return [{"start": a, "end": b + length - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _repeated_in_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``piece`` and ``spans`` of distinct pieces (``anchor``, ``n_of_anchor``, ``piece``, ``copies``, ``data``) with repeated strings."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    total = pieces.agg(F.sum(F.length("data"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_BYTES + 1))

    def compare(table: pa.Table) -> pa.Table:
        flags = repeated_starts(table["data"].to_pylist(), length)
        # All strings of a piece with copies occur elsewhere.
        spans = [_spans(f | (copies > 1), length) for f, copies in zip(flags, table["copies"].to_pylist())]
        return pa.table({"anchor": table["anchor"], "piece": table["piece"], "spans": pa.array(spans, kind)})

    few = pieces.filter(F.col("n_of_anchor") <= SHARD_PIECES).withColumn("shard", shard)
    compared = few.groupBy("shard").applyInArrow(compare, f"anchor long, piece long, spans {_SPANS}")

    def split(batches):
        for batch in batches:
            for anchor, piece, copies, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "copies", "data"))):
                starts = range(len(data) - length + 1)
                strings = [xxhash.xxh3_128_digest(data[i : i + length]) for i in starts]
                numbers = [pa.array(c, pa.int64()) for c in ([anchor] * len(starts), [piece] * len(starts), starts, [copies] * len(starts))]
                yield pa.RecordBatch.from_arrays([*numbers, pa.array(strings, pa.binary())], ["anchor", "piece", "start", "copies", "string"])

    strings = pieces.filter(F.col("n_of_anchor") > SHARD_PIECES).mapInArrow(split, "anchor long, piece long, start long, copies long, string binary")
    twice = strings.groupBy("string").agg(F.sum("copies").alias("_n")).filter("_n > 1").drop("_n")
    span = F.struct(F.col("start"), (F.col("start") + length).alias("end"))
    single = strings.join(twice, "string").groupBy("anchor", "piece").agg(F.collect_list(span).alias("spans"))
    return compared.unionByName(single).filter(F.size("spans") > 0)


def remove_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a repeated string of ``length`` bytes out of the texts.

    All texts are judged as they came in, so no copy of a passage stays.
    Strings never reach across documents, but may repeat within one. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored. Returns for
    every row ``doc_id``, ``n_bytes``, ``removed`` (first byte and byte after
    the last of each stretch cut out) and ``kept`` (the other bytes, which may
    begin or end within a character). Null counts as empty. Rows that repeat
    are copies of each other.
    """
    blocks = text_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), BLOCK_BYTES)

    def cut(batches):
        for batch in batches:
            for block, rows in zip(*(c.to_pylist() for c in batch.columns)):
                found, offset = [], 0
                for data in _encoded(unpack(rows)):
                    pieces = anchored_pieces(data, length)
                    found += [(offset + a, n, anchor, xxhash.xxh3_64_intdigest(data[a : a + n + length - 1]) - (1 << 63)) for a, n, anchor in pieces]
                    offset += len(data)
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(4)]
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(found), pa.int64()), *columns], ["block", "start", "n", "anchor", "piece"])

    # Starts count from the beginning of a block's first text.
    pieces = stored(blocks.mapInArrow(cut, "block long, start long, n long, anchor long, piece long"), "pieces")
    distinct = pieces.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("block", "start", "n")).alias("at"))
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("n_of_anchor"), F.sum("copies").alias("_n")).filter("_n > 1").drop("_n")
    wanted = distinct.join(anchors, "anchor").select("at.block", F.struct("at.start", "at.n", "anchor", "n_of_anchor", "piece", "copies").alias("w"))
    with_text = wanted.groupBy("block").agg(F.collect_list("w").alias("wanted")).join(blocks, "block")

    def slice_texts(batches):
        for batch in batches:
            for rows, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                data = b"".join(_encoded(unpack(rows)))
                for w in wanted:
                    w["data"] = data[w["start"] : w["start"] + w["n"] + length - 1]
                yield pa.RecordBatch.from_pylist(wanted, schema)

    schema = pa.schema([("anchor", pa.int64()), ("n_of_anchor", pa.int64()), ("piece", pa.int64()), ("copies", pa.int64()), ("data", pa.binary())])
    sliced = with_text.select("rows", "wanted").mapInArrow(slice_texts, "anchor long, n_of_anchor long, piece long, copies long, data binary")
    repeated = _repeated_in_pieces(stored(sliced, "shared-pieces"), length)

    shift = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))
    spans = pieces.select("block", "start", "anchor", "piece").join(repeated, ["anchor", "piece"]).groupBy("block").agg(F.flatten(F.collect_list(shift)).alias("spans"))

    def remove(batches):
        for batch in batches:
            for rows, spans in zip(*(c.to_pylist() for c in batch.columns)):
                table = unpack(rows)
                texts = _encoded(table)
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                data = np.frombuffer(b"".join(texts), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, [s["start"] for s in spans or []], 1)
                np.add.at(depth, [s["end"] for s in spans or []], -1)
                gone = np.cumsum(depth[:-1]) > 0
                cuts = np.cumsum(sizes)[:-1]
                removed = [_spans(g, 1) for g in np.split(gone, cuts)]
                kept = [d[~g].tobytes() for d, g in zip(np.split(data, cuts), np.split(gone, cuts))]
                columns = [pa.array(sizes), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), *columns], ["doc_id", "n_bytes", "removed", "kept"])

    return blocks.join(spans, "block", "left").select("rows", "spans").mapInArrow(remove, f"doc_id long, n_bytes long, removed {_SPANS}, kept binary")
