"""Documents packed into training sequences of one length, with next to no padding and few cuts.

Each task keeps the windows it has begun, and in a level array how many of them
are filled to each height.  A document, or what is left of it after whole
windows are cut off, goes to the height that makes the sum of the squared
counts smallest.  This keeps windows of all heights at hand, so later documents
find an exact fit.  Windows still open at the end of a task share their content
out again, cut where a window is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.encoding import encoder, read_tokenizer

#: Windows that a task may hold open; beyond, it shares their content out and begins anew.
MAX_OPEN = 8192
#: Texts encoded in one go.
TEXTS_AT_ONCE = 500

PIECES = pa.schema(
    [("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)

Piece = tuple[int | None, int, bytes, int]  # key, start in its document, ids, tokens of the document


class Packer:
    """Places pieces of documents in windows of a given length; finished windows gather in rows."""

    def __init__(self, length: int, first_sequence: int = 0):
        self.length, self.sequence = length, first_sequence
        self.levels = np.zeros(length + 1)
        self.levels[length] = -0.5  # a full window leaves the count, so it adds nothing to the sum
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]
        self.rows: list[tuple] = []

    def add(self, key: int | None, ids: bytes) -> None:
        n, step = len(ids) // 4, self.length * 4
        whole = len(ids) - len(ids) % step
        for i in range(0, whole, step):
            self._emit([(key, i // 4, ids[i : i + step], n)])
        if whole < len(ids):
            self._place((key, whole // 4, ids[whole:], n))
        if self.levels[:-1].sum() > MAX_OPEN:
            self.finish()

    def _place(self, piece: Piece) -> None:
        size, counts = len(piece[2]) // 4, self.levels
        # Change of the sum of squares when a window rises from each height h to h + size.
        change = 2 * (counts[1 + size :] - counts[1 : self.length - size + 1]) + 2
        change[counts[1 : self.length - size + 1] == 0] = np.inf
        level = int(change.argmin()) + 1 if len(change) else 0
        if not len(change) or change[level - 1] > 2 * counts[size] + 1:
            level, window = 0, []
        else:
            window = self.open[level].pop()
            counts[level] -= 1
        window.append(piece)
        if level + size == self.length:
            self._emit(window)
        else:
            self.open[level + size].append(window)
            counts[level + size] += 1

    def _emit(self, window: list[Piece]) -> None:
        offset = 0
        for key, start, ids, n in window:
            self.rows.append((key, start, len(ids) // 4, ids, n, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def finish(self) -> None:
        """Share the content of the open windows out over full ones; the rest fills windows of 2**k tokens."""
        pieces = [p for at in reversed(self.open) for window in at for p in window]
        left = sum(len(p[2]) // 4 for p in pieces)
        window, room = [], 0
        for key, start, ids, n in pieces:
            while ids:
                room = room or (self.length if left >= self.length else 1 << (left.bit_length() - 1))
                part, ids = ids[: room * 4], ids[room * 4 :]
                window.append((key, start, part, n))
                size = len(part) // 4
                start, room, left = start + size, room - size, left - size
                if not room:
                    self._emit(window)
                    window = []
        self.open = [[] for _ in range(self.length)]
        self.levels[:-1] = 0


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ids and end_id, as pieces of sequences of at most length tokens; one row per piece.

    ids holds a piece's ids as little-endian 32-bit integers.  A piece lies at
    offset in sequence_id and begins start tokens into its document of
    doc_tokens tokens.  Sequences are full, but for up to log2(length) shorter
    ones a task, whose lengths are powers of two.  A null or empty text is
    end_id alone.  Rows with a null or repeated key are packed like any others.
    """
    spec = read_tokenizer(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                encoded = encoder(spec).ids([t or "" for t in part.column(1).to_pylist()])
                for k, ids in zip(part.column(0).to_pylist(), encoded):
                    packer.add(k, ids + end)
                yield taken(packer)
        packer.finish()
        yield taken(packer)

    def taken(packer: Packer) -> pa.RecordBatch:
        rows, packer.rows = packer.rows, []
        columns = zip(*rows) if rows else [[]] * len(PIECES)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        pack, "key bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
