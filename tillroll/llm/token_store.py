"""Token ids of a corpus in binary files that give any token without decoding a block.

Ids are stored as directly addressable codes. An id is cut into chunks of
eight bits. Level 0 holds the lowest chunk of every id, level 1 the next
chunk of those ids that need one, and so on. A bitmap beside each level marks
the ids that go on, and a directory of running bit counts tells where the
next chunk of an id lies, so a token costs a few byte reads wherever it is.

A file holds segments of whole documents in ascending order of their id; the
table of segments is written beside the files with Spark.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import storage
from tillroll.llm.encoding import word_encoder

#: A segment is closed once it holds so many tokens; only a single longer document makes a larger one.
SEGMENT_TOKENS = 1 << 20

#: Bits of a bitmap summed up by one entry of its rank directory.
RANK_BITS = 512

_HEADER = struct.Struct("<4sIQI")
_MAGIC = b"DAC1"
_SEGMENTS = "file string, number long, position long, bytes long, n_docs long, n_tokens long"


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels = []
    rest = np.asarray(ids, np.uint32)
    while not levels or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        ones = np.bitwise_count(bits.reshape(-1, RANK_BITS // 8)).sum(1, dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4") if len(ones) else np.empty(0, "<u4")
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> np.uint32(8)
    return struct.pack("<I", len(levels)) + b"".join(levels)


class Codes:
    """Reads packed ids: one at a time, or all at once."""

    def __init__(self, packed: bytes):
        self.levels = []
        (n_levels,), at = struct.unpack_from("<I", packed), 4
        for _ in range(n_levels):
            (n,), at = struct.unpack_from("<Q", packed, at), at + 8
            blocks = -(-n // RANK_BITS)
            chunks = np.frombuffer(packed, np.uint8, n, at)
            bits = np.frombuffer(packed, np.uint8, blocks * RANK_BITS // 8, at + n)
            ranks = np.frombuffer(packed, "<u4", blocks, at + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * depth
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            before = bits[block * RANK_BITS // 8 : i >> 3]
            i = int(ranks[block]) + int(np.bitwise_count(before).sum()) + (int(bits[i >> 3]) & (1 << (i & 7)) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            higher, values = values, chunks.astype(np.uint32)
            values[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= higher << np.uint32(8)
        return values


def _segment(doc_ids: list, ids: list[np.ndarray]) -> bytes:
    """Header, document ids (with flags for nulls), document lengths, packed ids."""
    known = np.array([d is not None for d in doc_ids], np.uint8)
    numbers = np.array([d or 0 for d in doc_ids], "<i8")
    lengths = np.array([len(x) for x in ids], "<u8")
    packed = pack(np.concatenate(ids))
    return _HEADER.pack(_MAGIC, len(doc_ids), int(lengths.sum()), len(packed)) + known.tobytes() + numbers.tobytes() + lengths.tobytes() + packed


def parse_segment(data: bytes) -> tuple[list, np.ndarray, Codes]:
    """Document ids, document lengths and ids of a segment."""
    magic, n, _, _ = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a segment of a token file")
    at = _HEADER.size
    known = np.frombuffer(data, np.uint8, n, at)
    numbers = np.frombuffer(data, "<i8", n, at + n)
    lengths = np.frombuffer(data, "<u8", n, at + 9 * n)
    doc_ids = [int(d) if k else None for k, d in zip(known, numbers)]
    return doc_ids, lengths.astype(np.int64), Codes(data[at + 17 * n :])


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text whole and write the ids below the new folder ``path``.

    ``docs`` needs the columns ``doc_id`` and ``text``; others are ignored.
    ``tokenizer`` is the JSON definition of a vocabulary that
    :class:`~tillroll.llm.encoding.WordEncoder` accepts. ``end_id`` follows
    each document. A null or empty text gives the end id alone; repeated rows
    are stored as often as they occur, rows without ``doc_id`` come first. An
    empty table gives a store without segments.

    Returns the table of segments. Documents are dealt out by ranges of their
    id, so no task holds more than a range, and it writes it piece by piece.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)

    def write(batches):
        encoder = word_encoder(definition.value)
        number = TaskContext.get().partitionId()
        name = f"{path}/tokens/{number:06d}.dac"
        end = np.array([end_id], "<u4")
        rows, doc_ids, ids, held, position = [], [], [], 0, 0

        def close(out):
            nonlocal doc_ids, ids, held, position
            data = _segment(doc_ids, ids)
            out.write(data)
            rows.append((name, number << 32 | len(rows), position, len(data), len(doc_ids), held))
            doc_ids, ids, held, position = [], [], 0, position + len(data)

        first = next(batches, None)
        if first is None:
            return
        with storage.new_file(name) as out:
            while first is not None:
                for doc_id, text in zip(first.column(0).to_pylist(), first.column(1).to_pylist()):
                    found = np.concatenate([encoder.encode(text), end])
                    if held and held + len(found) > SEGMENT_TOKENS:
                        close(out)
                    doc_ids.append(doc_id)
                    ids.append(found)
                    held += len(found)
                first = next(batches, None)
            if doc_ids:
                close(out)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "number", "position", "bytes", "n_docs", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id", F.length("text"))
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, _SEGMENTS).write.parquet(f"{path}/segments")
    return spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents of a token store in its files' order.

    Columns: ``doc_id``, ``start`` (number of ids stored before the
    document), ``n_tokens`` (its end id included), ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit integers) and, if asked for, ``ids``.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    # Segments are counted file by file first, so that only one row per file is summed up in a row.
    per_file = segments.groupBy("file").agg(F.sum("n_tokens").alias("_n"))
    before_file = per_file.select("file", (F.sum("_n").over(Window.orderBy("file")) - F.col("_n")).alias("_before"))
    in_file = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("number")) - F.col("n_tokens")
    placed = segments.withColumn("_first", in_file).join(before_file, "file")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths, codes = parse_segment(storage.read_range(row["file"], row["position"], row["bytes"]))
                ids, ends = codes.all().astype("<u4"), np.cumsum(lengths)
                starts = ends - lengths
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(starts + row["start"]),
                    pa.array(lengths),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    located = placed.select("file", "position", "bytes", (F.col("_before") + F.col("_first")).alias("start"))
    return located.repartition("file", "position").mapInArrow(read, schema)


def read_token(spark: SparkSession, path: str, place: int) -> int:
    """The id at a place of the whole store, from the one segment that holds it."""
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    running = segments.withColumn("_end", F.sum("n_tokens").over(Window.orderBy("number")))
    row = running.filter((F.col("_end") > place) & (F.col("_end") - F.col("n_tokens") <= place)).first()
    if row is None or place < 0:
        raise IndexError(place)
    _, _, codes = parse_segment(storage.read_range(row.file, row.position, row.bytes))
    return codes[place - (row._end - row.n_tokens)]


def new_store_path(root: str) -> str:
    """A folder name below ``root`` that no other run uses."""
    return f"{root.rstrip('/')}/token-store-{uuid.uuid4().hex[:12]}"
