"""Texts packed into compressed blocks.

Jobs that bring something back to the texts it was found in send the texts
through a shuffle. As blocks they take little disk there and in the shared
folder, and far fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.stages import stored

#: Bytes that a row counts for in a block besides its text.
_ROW_BYTES = 32


def cut_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.Table]]:
    """Number and rows of each block of up to ``size`` bytes in a task's rows; only a single longer text exceeds them."""
    parts, held, count = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        begin = 0
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)) + _ROW_BYTES
        for row, n in enumerate(sizes.tolist()):
            if held and held + n > size:
                parts.append(batch.slice(begin, row - begin))
                yield count, pa.Table.from_batches(parts)
                parts, held, count, begin = [], 0, count + 1, row
            held += n
        parts.append(batch.slice(begin))
    if held:
        yield count, pa.Table.from_batches(parts)


def text_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Pack the rows of ``docs`` into blocks as ``cut_blocks`` does.

    ``docs`` has a string column ``text``. Returns the stored table of
    ``block`` (its number) and ``rows`` (for ``unpack``).
    """

    def pack(batches):
        for number, rows in cut_blocks(batches, size):
            sink = pa.BufferOutputStream()
            compressed = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
            with pa.ipc.new_stream(sink, rows.schema, options=compressed) as out:
                out.write_table(rows.combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])], ["block", "rows"])

    return stored(docs.mapInArrow(pack, "block long, rows binary"), "text-blocks")


def unpack(rows: bytes) -> pa.Table:
    """The rows of a block, with the columns they were packed with."""
    return pa.ipc.open_stream(rows).read_all()
