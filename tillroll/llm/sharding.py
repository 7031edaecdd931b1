"""Shards of equal size that hold documents with similar metadata.

A k-d tree cuts the documents: each node is split along the dimension in
which its documents spread widest (source, language or size), at the place
that gives both sides their share of the bytes. The place is found by adding
up bytes in bins and looking closer into the bin that holds it, so no sort
and no list of documents is needed. All nodes of a level are split at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stages import stored

#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16

#: Places in a dimension, and bits of the hash that orders the documents at one place.
_PLACES = 1 << 12
_TIE_BITS = 24

#: Bins in which bytes are added up to find a place; two rounds tell any two hashes apart.
_BINS = 1 << 16

#: A split may miss its place by this share of a shard.
_PRECISION = 0.001

#: Documents of a shard that are numbered in one group.
_GROUP_ROWS = 20_000


@dataclass(frozen=True)
class Level:
    """One cut through all nodes, each known by its first shard: documents from ``cut`` on go ``step`` shards further."""

    dimension: list[int]
    cut: list[int]
    step: list[int]


def _metadata(docs: DataFrame, *columns: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    crc = F.crc32(text.cast("binary"))
    # Names have no order of their own: equal ones lie together, at a place given by a hash.
    names = [F.pmod(F.xxhash64(name), F.lit(_PLACES)) for name in ("source", "lang")]
    places = F.array(*names, F.floor(F.log2(size) * (_PLACES // 64)))
    tie = F.pmod(F.xxhash64("doc_id", crc), F.lit(1 << _TIE_BITS))
    # All documents start in node 0. As a computed column it can be joined on, which a constant can't.
    root = F.shiftright(tie, _TIE_BITS).cast("int")
    return docs.select("doc_id", *columns, size.alias("size"), crc.alias("text_crc32"), places.alias("_places"), tie.alias("_tie"), root.alias("shard"))


def _with_node(rows: DataFrame, **values: list[int]) -> DataFrame:
    """Give each document the ``values`` of its node; each list has one for every shard."""

    def at(constants: list[int]) -> Column:
        return F.get(F.split(F.lit(",".join(map(str, constants))), ",").cast("array<long>"), F.col("id").cast("int"))

    size = len(next(iter(values.values())))
    nodes = rows.sparkSession.range(size).select(F.col("id").cast("int").alias("shard"), *(at(v).alias(f"_{name}") for name, v in values.items()))
    return rows.join(nodes, "shard")


def _position() -> Column:
    return F.get("_places", F.col("_dimension").cast("int")) * (1 << _TIE_BITS) + F.col("_tie")


def _descend(rows: DataFrame, level: Level) -> DataFrame:
    further = F.when(_position() >= F.col("_cut"), F.col("_step")).otherwise(0)
    at_nodes = _with_node(rows, dimension=level.dimension, cut=level.cut, step=level.step)
    return at_nodes.select(*[c for c in rows.columns if c != "shard"], (F.col("shard") + further).cast("int").alias("shard"))


def _split(rows: DataFrame, nodes: dict[int, int], spread: list[int] | None, shards: int) -> tuple[Level, list[int]]:
    """Find where to cut the ``nodes`` (first shard: number of shards); ``spread`` is that of all documents."""
    ends = [f(F.get("_places", F.lit(d))).alias(f"{name}{d}") for name, f in (("low", F.min), ("high", F.max)) for d in range(3)]
    found = {r.shard: r for r in rows.groupBy("shard").agg(F.sum("size").alias("size"), *ends).collect() if r.shard in nodes}
    spreads = {shard: [r[f"high{d}"] - r[f"low{d}"] for d in range(3)] for shard, r in found.items()}
    spread = spread or spreads.get(0, [0, 0, 0])

    level = Level([0] * shards, [1 << 62] * shards, [0] * shards)
    start, width, share, least = [0] * shards, [1] * shards, [0] * shards, [0] * shards
    for shard, row in found.items():
        widest = max(range(3), key=lambda d: spreads[shard][d] / max(1, spread[d]))
        level.dimension[shard], level.step[shard] = widest, nodes[shard] // 2
        start[shard] = row[f"low{widest}"] << _TIE_BITS
        width[shard] = -(-((spreads[shard][widest] + 1) << _TIE_BITS) // _BINS)
        share[shard] = row["size"] * level.step[shard] // nodes[shard]
        least[shard] = int(row["size"] / nodes[shard] * _PRECISION)
    looking = set(found)
    while looking:
        bins = (
            _with_node(rows.filter(F.col("shard").isin(sorted(looking))), dimension=level.dimension, start=start, width=width)
            .withColumn("_from", _position() - F.col("_start"))
            .filter((F.col("_from") >= 0) & (F.col("_from") < F.col("_width") * _BINS))
            .groupBy("shard", F.call_function("div", F.col("_from"), F.col("_width")).alias("_bin"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        )
        up_to = F.sum("size").over(Window.partitionBy("shard").orderBy("_bin"))
        reached = _with_node(bins.withColumn("_up_to", up_to), share=share).filter(F.col("_up_to") >= F.col("_share"))
        for r in reached.groupBy("shard").agg(F.min(F.struct("_bin", "size", "n", "_up_to")).alias("bin")).collect():
            shard, chosen = r.shard, r.bin
            before = chosen["_up_to"] - chosen["size"]
            start[shard] += chosen["_bin"] * width[shard]
            if chosen["n"] == 1 or chosen["size"] <= least[shard] or width[shard] == 1:
                nearer_end = chosen["_up_to"] - share[shard] < share[shard] - before
                level.cut[shard] = start[shard] + (width[shard] if nearer_end else 0)
                looking.remove(shard)
            else:
                share[shard] -= before
                width[shard] = -(-width[shard] // _BINS)
    return level, spread


def _children(nodes: dict[int, int]) -> dict[int, int]:
    left = {first: max(1, count // 2) for first, count in nodes.items()}
    right = {first + count // 2: count - count // 2 for first, count in nodes.items() if count > 1}
    return left | right


def _grow_tree(metadata: DataFrame, shards: int) -> list[Level]:
    rows, nodes, tree, spread = metadata, {0: shards}, [], None
    while any(count > 1 for count in nodes.values()):
        level, spread = _split(rows, {first: count for first, count in nodes.items() if count > 1}, spread, shards)
        rows, nodes = _descend(rows, level), _children(nodes)
        tree.append(level)
    return tree


def _in_shards(metadata: DataFrame, tree: list[Level]) -> DataFrame:
    return reduce(_descend, tree, metadata)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Deal all documents out to ``shards`` shards of nearly equal bytes.

    ``docs`` has the columns ``doc_id``, ``text``, ``source`` and ``lang``.
    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus
    ``ROW_BYTES``), ``text_crc32``, ``shard`` (from 0) and ``slot``, the place
    in the shard (from 0, without gaps). Null is a source and a language like
    any other. Rows with equal id and text are in one shard. A shard can't be
    closer to its share than the documents at its edges are long, and with
    fewer documents than shards some stay empty.
    """
    metadata = stored(_metadata(docs), "shard-metadata")
    placed = _in_shards(metadata, _grow_tree(metadata, shards))
    groups = max(1, metadata.count() // (shards * _GROUP_ROWS))
    grouped = placed.withColumn("_group", F.pmod(F.xxhash64("_tie"), F.lit(groups)))
    earlier_groups = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_n"))
    first = counts.select("shard", "_group", F.coalesce(F.sum("_n").over(earlier_groups), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_tie", "doc_id"))
    numbered = grouped.withColumn("_place", place).join(first, ["shard", "_group"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_place") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, target_bytes: int) -> int:
    """Write the documents as Parquet to ``path/shard=N``, each shard of up to about ``target_bytes``.

    Returns the number of shards. ``docs`` is as for ``shard_documents``.
    """
    metadata = stored(_metadata(docs), "shard-metadata")
    total = metadata.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // target_bytes))
    placed = _in_shards(_metadata(docs, "source", "lang", "text"), _grow_tree(metadata, shards))
    in_order = placed.repartitionByRange("shard", "_tie").select("doc_id", "source", "lang", "text", "shard")
    in_order.write.partitionBy("shard").parquet(path)
    return shards
