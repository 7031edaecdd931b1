"""Exact search for the vectors with the largest inner products.

Vectors are stored in blocks together with the largest and smallest value of
each component. The sum of a query's products with these bounds what any
vector of the block can score. A query takes the blocks with the highest
bounds first and stops when the next bound falls below its k-th best score.

Blocks are searched in many tasks at once. So that none starts from nothing, a
query first meets the vectors stored beside it, which are alike: its k-th best
score among them is a limit that all tasks share.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stages import stored

#: Vectors in a block, blocks that a task searches, and queries that it searches them for.
BLOCK_ROWS = 256
TASK_BLOCKS = 32
TASK_QUERIES = 2048

#: Components whose signs put similar vectors side by side before they are cut into blocks.
_SORTED_BY = 16

_PACKED = "dim int, number long, ids binary, rows binary, n_asked long, asked_ids binary, asked_rows binary, limits binary"

#: Limit of a query that has met fewer than k vectors.
_NO_LIMIT = np.iinfo(np.int64).min


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in floating point where that is exact."""
    largest = max(1, np.abs(left).max(initial=0)) * max(1.0, float(np.abs(right).max(initial=0))) * left.shape[-1]
    if largest < 1 << 53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def shared_limits(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k``-th best score among some vectors, which its ``k``-th best among all can't fall below."""
    if len(ids) <= k:
        return np.full(len(query_ids), _NO_LIMIT)
    scores = _products(queries, rows)
    scores[query_ids[:, None] == ids] = _NO_LIMIT
    return np.partition(scores, -k, axis=1)[:, -k]


def _pack(k: int):
    """Pack rows of ``id``, ``vector`` and ``asks`` into blocks of vectors of one length, with their queries and these queries' limits."""

    def pack(batches):
        for batch in batches:
            vectors = batch.column("vector")
            ids, asks, lengths = np.asarray(batch.column("id")), batch.column("asks").to_numpy(zero_copy_only=False), np.asarray(vectors.value_lengths())
            values, ends = np.asarray(vectors.flatten()), np.cumsum(lengths)
            cuts = np.flatnonzero(np.diff(lengths, prepend=-1))
            for begin, end in zip(cuts, np.append(cuts[1:], len(ids))):
                near, near_ids = values[ends[begin] - lengths[begin] : ends[end - 1]].reshape(end - begin, lengths[begin]), ids[begin:end]
                asked, limits = np.flatnonzero(asks[begin:end]), np.full(end - begin, _NO_LIMIT)
                for some in np.split(asked, range(BLOCK_ROWS, len(asked), BLOCK_ROWS)):
                    limits[some] = shared_limits(near[some], near_ids[some], near, near_ids, k)
                for a in range(0, end - begin, BLOCK_ROWS):
                    block = slice(a, a + BLOCK_ROWS)
                    some = asked[(asked >= a) & (asked < a + BLOCK_ROWS)]
                    packed = [x.tobytes() for x in (near_ids[some], near[some], limits[some])]
                    row = [lengths[begin], near_ids[a], near_ids[block].tobytes(), near[block].tobytes(), len(some), *packed]
                    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], [c.split()[0] for c in _PACKED.split(", ")])

    return pack


def _join_queries(table: pa.Table) -> pa.Table:
    """The queries of several blocks in one row."""
    joined = [b"".join(table[c].to_pylist()) for c in ("asked_ids", "asked_rows", "limits")]
    return pa.table([table["group"][:1], table["dim"][:1], *(pa.array([x], pa.binary()) for x in joined)], ["group", "dim", "asked_ids", "asked_rows", "limits"])


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, limits: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int):
    """Yield (query id, ids, scores) of each query's ``k`` best vectors in the blocks that reach its limit, ties to smaller ids."""
    above = np.array([rows.max(0) for _, rows in blocks])
    below = np.array([rows.min(0) for _, rows in blocks])
    bounds = _products(queries.clip(0), above) + _products(queries.clip(None, 0), below)
    for query, query_id, limit, bound in zip(queries, query_ids.tolist(), limits.tolist(), bounds):
        scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] < limit:
                break
            block_ids, rows = blocks[block]
            new = _products(query, rows)
            wanted = (block_ids != query_id) & (new >= limit)
            if wanted.any():
                scores, ids = _best(np.append(scores, new[wanted]), np.append(ids, block_ids[wanted]), k)
                if len(scores) == k:
                    limit = max(limit, scores[-1])
        yield query_id, ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` holds ``id`` (long) and ``vector`` (array of long). Rows for
    which ``is_query`` holds are the queries; every row but those with the
    query's own id is a candidate. Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``; ties go to the smaller id, and a query with fewer
    candidates gets them all. Null vectors, vectors with null components and
    rows without id take no part, equal rows count once, and only vectors of
    the same length meet. Scores must fit into 64 bits.
    """
    whole = vectors.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    sign = [F.when(F.get("vector", F.lit(i)) > 0, 1 << _SORTED_BY - i).otherwise(0) for i in range(_SORTED_BY)]
    asks = F.coalesce(is_query, F.lit(False)).alias("asks")
    keyed = whole.select("id", "vector", F.size("vector").alias("_dim"), reduce(Column.__add__, sign).alias("_side"), asks).distinct()
    side_by_side = keyed.repartitionByRange("_dim", "_side", "id").sortWithinPartitions("_dim", "_side", "id")
    blocks = stored(side_by_side.select("id", "vector", "asks").mapInArrow(_pack(k), _PACKED), "vector-blocks")

    # Each group of queries meets each group of blocks once, in a task of bounded size.
    n_blocks, n_queries = blocks.agg(F.count("*"), F.coalesce(F.sum("n_asked"), F.lit(0))).first()
    n_tasks, n_groups = max(1, -(-n_blocks // TASK_BLOCKS)), max(1, -(-n_queries // TASK_QUERIES))
    group, task = (F.pmod(F.xxhash64("number"), F.lit(n)).cast("int") for n in (n_groups, n_tasks))
    parts = blocks.filter("n_asked > 0").select(group.alias("group"), "dim", "asked_ids", "asked_rows", "limits")
    queries = stored(parts.groupBy("group", "dim").applyInArrow(_join_queries, parts.schema), "vector-queries")
    asked = queries.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))))
    offered = blocks.select("dim", "ids", "rows", task.alias("task"), F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"))

    def search(asking: pa.Table, offering: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(offering):
            dim = asking["dim"][0].as_py()

            def vectors(ids: bytes, rows: bytes) -> tuple[np.ndarray, np.ndarray]:
                numbers = np.frombuffer(ids, np.int64)
                return numbers, np.frombuffer(rows, np.int64).reshape(len(numbers), dim)

            blocks = [vectors(r["ids"], r["rows"]) for r in offering.select(["ids", "rows"]).to_pylist()]
            for r in asking.to_pylist():
                query_ids, queries = vectors(r["asked_ids"], r["asked_rows"])
                found += search_blocks(queries, query_ids, np.frombuffer(r["limits"], np.int64), blocks, k)
        columns = [[q for q, ids, _ in found for _ in ids], [i for _, ids, _ in found for i in ids.tolist()], [s for _, _, scores in found for s in scores.tolist()]]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    keys = ("group", "task", "dim")
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
