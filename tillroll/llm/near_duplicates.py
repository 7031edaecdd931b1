"""Groups of near-duplicate texts, by MinHash with combined table keys.

A text is a set of word shingles. Two small collections of keys are drawn for
each set, every key from three minimum hashes; a hash table is kept for each
pair of a key of the first collection with one of the second. At a similarity
of 0.85, 11 + 11 keys serve 121 tables, for which 66 hashes do instead of 726.
The collections are as large as it takes for two sets that are just similar
enough to share a table with a chance of 99.99 %.

Texts that share a table, in one step or several, form a family. All sets of a
family are compared in full, so no link is made without proof. Large families
are compared in parts, which share some representatives: these join what is
alike. After that, only texts that share a table with a text of another group
meet again, and only across groups.
"""

from __future__ import annotations

from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.stages import stored
from tillroll.llm.words import hashes, mix, spaced_words

#: Words in a shingle.
SHINGLE = 5

#: Minimum hashes in a key.
HASHES_IN_KEY = 3

#: Chance that two sets of just the similarity asked for share no table.
MISSED = 1e-4

#: Texts of a family that are compared with each other in one task.
PIECE = 1000

#: Texts of a large family that meet all its parts.
REPRESENTATIVES = 16


def _factors(seed: int, n: int) -> np.ndarray:
    """Odd random numbers, the same on every machine."""
    return np.random.default_rng(seed).integers(1, 1 << 63, (n,), np.uint64) * np.uint64(2) + np.uint64(1)


_FACTORS = _factors(20, SHINGLE)


def collection_size(percent: int) -> int:
    """Keys that each of the two collections needs for sets of this similarity."""
    equal_keys = min((percent / 100) ** HASHES_IN_KEY, 0.99)
    return ceil(log(MISSED / 2) / log1p(-equal_keys))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; a text of fewer words is one shingle."""
    words = hashes(spaced_words(text))
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64) + np.uint64(size)
    for i in range(size):
        runs = mix(runs + words[i : i + len(runs)]) * _FACTORS[i]
    return np.unique(runs)


def _keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The keys of both collections for a set of shingles."""
    # Each hash function orders the shingles by the high half of a product.
    least = np.array([(found * factor >> np.uint64(20)).min() for factor in factors], np.uint64).reshape(-1, HASHES_IN_KEY)
    return mix(least[:, 0] + mix(least[:, 1] + mix(least[:, 2] + np.arange(len(least), dtype=np.uint64)))).view(np.int64)


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """Size, fingerprint and keys of every text's set."""
    factors = _factors(21, 2 * size * HASHES_IN_KEY)

    def sketch(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                found = shingles(text)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), _keys(found, factors).tolist()) if len(found) else (0, None, []))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "fingerprint", "keys"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(chosen.mapInArrow(sketch, "doc_id long, n_shingles long, fingerprint binary, keys array<long>"), "sketches")


def _candidates(sets: DataFrame, size: int, group: str = "doc_id") -> DataFrame:
    """Links between each text and the first text of every table bucket that it shares with another ``group``."""
    own = list(dict.fromkeys(["doc_id", group]))
    keys = sets.select(*own, F.posexplode("keys").alias("place", "key"))
    # A text can only share a bucket if others have its key in both collections.
    shared = keys.join(keys.groupBy("place", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), ["place", "key"])
    first, second = (F.collect_list(F.when(side, F.col("key"))) for side in (F.col("place") < size, F.col("place") >= size))
    tables = (
        shared.groupBy(*own)
        .agg(first.alias("first"), second.alias("second"))
        .select(*own, F.explode("first").alias("first"), "second")
        .select(*own, F.explode(F.transform("second", lambda key: F.xxhash64("first", key))).alias("bucket"))
    )
    buckets = tables.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.min(group).alias("_low"), F.max(group).alias("_high"))
    return tables.join(buckets.filter("_low < _high").select("bucket", "b"), "bucket").select(F.col("doc_id").alias("a"), "b")


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join sets with 100 * intersection >= percent * union, enough to connect all that are.

    Two sets are compared if their groups differ, and their sides too or both are 0.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    # Sets with a shingle, shingle by shingle, in ascending order.
    owner, begins = owner[order], np.flatnonzero(np.diff(every[order], prepend=~every[order][:1]))
    stops = np.append(begins[1:], len(every))
    number = np.empty(len(every), np.int64)
    number[order] = np.repeat(np.arange(len(begins)), stops - begins)
    common = stops - begins > 1
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links, at = [], 0
    for i, size in enumerate(sizes.tolist()):
        own = number[at : at + size]
        at += size
        own = own[common[own]]
        if not len(own):
            continue
        lengths = stops[own] - begins[own]
        places = np.arange(lengths.sum()) + np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(owner[places], minlength=len(sets))
        similar = 100 * both >= percent * (size + sizes - both)
        similar[: i + 1] = False
        similar &= ((side != side[i]) | (side == 0)) & (group != group[i])
        for j in np.flatnonzero(similar).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                links.append((i, j))
    return links


def deal_parts(members: DataFrame) -> DataFrame:
    """Deal families (``doc_id``, ``family``) to tasks of bounded size.

    The parts of a large family share its representatives, so the rows dealt
    grow with the family and not with its square.
    """
    chosen = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(REPRESENTATIVES)]
    families = members.groupBy("family").agg(F.ceil(F.count("*") / PIECE).alias("n"), F.array_distinct(F.array(*chosen)).alias("chosen"))
    own = members.join(families, "family").select("doc_id", "family", F.pmod(F.xxhash64("doc_id"), "n").alias("part"))
    shared = families.filter("n > 1").select("family", "n", F.explode("chosen").alias("doc_id"))
    everywhere = shared.select("doc_id", "family", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("part"))
    dealt = own.unionByName(everywhere).distinct()
    return dealt.select("doc_id", F.xxhash64("family", "part").alias("task"), F.lit(0).alias("side"), F.col("doc_id").alias("group"))


def deal_groups(members: DataFrame, percent: int) -> DataFrame:
    """Deal families (``doc_id``, ``n_shingles``, ``family``, ``group``) to tasks in which texts of different groups meet.

    Sets can only be linked if the smaller has ``percent`` % of the larger's
    shingles. So texts are sorted into levels by size, each ``percent`` % of the
    next, and cut into pieces; pieces of equal and neighbouring levels meet in
    pairs. Those of a family's largest group don't meet each other.
    """
    counted = members.groupBy("family", "group").agg(F.count("*").alias("n"))
    largest = counted.groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    level = F.floor(F.log("n_shingles") / log(100 / min(percent, 99)) + 1e-9)
    leveled = members.join(largest, "family").select("doc_id", "family", "group", level.alias("level"), (F.col("group") == F.col("largest")).alias("main"))
    cells = leveled.groupBy("family", "level", "main").agg(F.ceil(F.count("*") / (PIECE / 2)).alias("n"))
    pieces = cells.select("family", "level", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("piece"))
    place = F.struct("level", "main", "piece")
    near = F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.col("level") + step)).alias("level")
    rest = pieces.filter("NOT main").select("family", place.alias("one"), near)
    pairs = rest.join(pieces.select("family", "level", place.alias("other")), ["family", "level"]).filter("other.main OR one <= other")

    def side(name: str, number: int) -> Column:
        return F.struct(F.col(name).alias("place"), F.lit(number).alias("side"))

    sides = F.when(F.col("one") == F.col("other"), F.array(side("one", 0))).otherwise(F.array(side("one", 1), side("other", 2)))
    tasks = pairs.select("family", F.xxhash64("family", "one", "other").alias("task"), F.explode(sides).alias("at")).select("family", "task", "at.*")
    placed = leveled.join(cells, ["family", "level", "main"]).withColumn("piece", F.pmod(F.xxhash64("doc_id"), "n"))
    return placed.select("doc_id", "family", "group", place.alias("place")).join(tasks, ["family", "place"]).select("doc_id", "task", "side", "group")


def _compare(dealt: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Proven links between texts of the same task."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = texts.join(dealt, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def compare(table: pa.Table) -> pa.Table:
        doc_ids = table["doc_id"].to_numpy()
        found = linked_pairs([shingles(text) for text in table["text"].to_pylist()], table["side"].to_numpy(), table["group"].to_numpy(), percent)
        return pa.table({"a": pa.array([doc_ids[i] for i, _ in found], pa.int64()), "b": pa.array([doc_ids[j] for _, j in found], pa.int64())})

    return dealt.join(wanted, "doc_id").groupBy("task").applyInArrow(compare, "a long, b long")


def _groups(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every set that is linked with another."""
    size = collection_size(percent)
    families = connected_components(_candidates(sets, size)).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = stored(sets.select("doc_id", "n_shingles").join(families, "doc_id"), "families")
    groups = connected_components(_compare(deal_parts(members), docs, percent))

    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    several = grouped.groupBy("family").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    apart = stored(grouped.join(several.filter((F.col("n") > PIECE) & (F.col("low") < F.col("high"))).select("family"), "family").drop("family"), "groups-apart")
    if apart.isEmpty():
        return groups
    near = connected_components(_candidates(apart.join(sets.select("doc_id", "keys"), "doc_id"), size, "group"))
    met = apart.join(near.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id")
    links = _compare(stored(deal_groups(met, percent), "meetings"), docs, percent)
    return connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The group of near duplicates of each document.

    Two texts are linked if the sets of their shingles have ``100 *
    intersection >= percent * union``, and a group is all that links connect.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` of
    the group) for every row. Null texts and texts without words are groups of
    their own; rows without ``doc_id`` are in no group (null). ``doc_id``
    should be unique: if several texts share one, a link of either counts for
    both, but only one of them is compared in full.
    """
    sketches = _sketch(docs, collection_size(percent))
    # Equal sets are compared once.
    same = sketches.filter(F.col("fingerprint").isNotNull() & F.col("doc_id").isNotNull())
    firsts = stored(same.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "distinct-sets")
    groups = _groups(firsts, docs, percent).select(F.col("node").alias("_first"), "component")
    grouped = firsts.select("fingerprint", F.col("doc_id").alias("_first")).join(groups, "_first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "_first", "doc_id"))
    return sketches.join(grouped, "fingerprint", "left").select("doc_id", "n_shingles", component.alias("component_id"))
