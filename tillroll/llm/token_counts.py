"""Documents and their lengths from flat token files that have no index.

A flat file is a row of unsigned ids of 16 or 32 bits in which an end-of-document
id closes each document. The files are cut into blocks. Tasks search their
blocks for the end id with vector operations, and a running maximum over the
blocks of a file tells each block where its first document began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import storage

#: Ids per block; a block is read by one task at once.
BLOCK_TOKENS = 1 << 22


def count_documents(
    spark: SparkSession, files: DataFrame, end_id: int, block_tokens: int = BLOCK_TOKENS, id_bytes: int = 4
) -> DataFrame:
    """One row per document of flat token files.

    ``files`` holds the columns ``file`` (URI) and ``size`` (bytes); an id takes
    ``id_bytes`` little-endian bytes, 2 or 4. Returns
    ``file``, ``document`` (its number in the file, from 0), ``start`` (place
    of its first id in the file), ``n_tokens`` (its end id included) and
    ``complete`` (false for ids after the last end id of a file). An empty
    file has no documents; adjacent end ids make documents of one token. A
    size that is no whole number of ids is an error; files listed twice are
    counted once. Documents may span any number of blocks.
    """
    if id_bytes not in (2, 4):
        raise ValueError(f"ids take 2 or 4 bytes, not {id_bytes}")
    odd = F.raise_error(F.concat(F.lit("not a flat token file: "), "file"))
    total = F.when(F.col("size") % id_bytes == 0, (F.col("size") / id_bytes).cast("long")).otherwise(odd)
    starts = F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens).cast("long"))
    blocks = (
        files.select("file", "size")
        .dropna()
        .distinct()
        .select("file", total.alias("total"))
        .filter("total > 0")
        .select("file", "total", F.explode(starts).alias("at"))
        .repartition("file", "at")
    )

    def ends_of(file: str, at: int, total: int) -> np.ndarray:
        """Places right after the end ids of a block."""
        ids = np.frombuffer(storage.read_range(file, id_bytes * at, id_bytes * min(block_tokens, total - at)), f"<u{id_bytes}")
        return np.flatnonzero(ids == end_id) + at + 1

    def summarise(batches):
        for batch in batches:
            found = [ends_of(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "total")))]
            last = pa.array([int(e[-1]) if len(e) else None for e in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, last, pa.array(map(len, found), pa.int64())], [*batch.schema.names, "last_end", "n_ends"])

    def list_documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = ends_of(row["file"], row["at"], row["total"])
                n_whole = len(ends)
                if row["is_last"] and (ends[-1] if n_whole else row["open_since"]) < row["total"]:
                    ends = np.append(ends, row["total"])
                begins = np.concatenate([[row["open_since"]], ends[:-1]])[: len(ends)].astype(np.int64)
                order = np.arange(len(ends))
                columns = [pa.array([row["file"]] * len(ends), pa.string()), order + row["n_before"], begins, ends - begins, order < n_whole]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "document", "start", "n_tokens", "complete"])

    by_place = Window.partitionBy("file").orderBy("at")
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.mapInArrow(summarise, "file string, total long, at long, last_end long, n_ends long").select(
        "file",
        "total",
        "at",
        F.coalesce(F.max("last_end").over(earlier), F.lit(0)).alias("open_since"),
        F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("n_before"),
        F.lead("at").over(by_place).isNull().alias("is_last"),
    )
    schema = "file string, document long, start long, n_tokens long, complete boolean"
    return stitched.repartition("file", "at").mapInArrow(list_documents, schema)


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """URI and size of the token files directly in a folder."""
    return spark.createDataFrame(storage.file_sizes(folder), "file string, size long")
