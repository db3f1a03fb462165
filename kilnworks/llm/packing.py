"""Token sequences of one length, filled with documents by the sum-of-squares rule.

Each document goes to the partly filled window that leaves the smallest sum of
squares of the numbers of windows per fill level. That keeps windows of many
different levels at hand, so most get filled to the last token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.tokens import text_encoder

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
#: A piece of a document: its id, the ids before it there, its own ids, the document's ids.
Piece = tuple[int, int, np.ndarray, int]


class Packer:
    """Windows of ``size`` tokens that are open, by how full they are."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, length: int) -> int:
        """The fill level whose window should take ``length`` tokens; 0 opens a new one."""
        room, levels = self.size - length, self.levels
        growth = np.where(levels[1:room + 1] > 0,
                          2 * (levels[1 + length:] - levels[1:room + 1]) + 2, np.iinfo(np.int64).max)
        if room and levels[room]:
            growth[-1] -= 1
        best = int(growth.argmin()) if room else 0
        return best + 1 if room and growth[best] <= 2 * levels[length] + 1 else 0

    def add(self, piece: Piece) -> list[list[Piece]]:
        """Place a piece shorter than a window; return the windows that are done."""
        length = len(piece[2])
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.levels[level] -= bool(level)
        window.append(piece)
        if level + length == self.size:
            return [window]
        self.levels[level + length] += 1
        self.open.setdefault(level + length, []).append(window)
        return self.close() if self.levels.sum() > self.most_open else []

    def close(self) -> list[list[Piece]]:
        """Join what the open windows hold and cut it into full ones; the last may have room."""
        done, window, room = [], [], self.size
        for doc_id, start, ids, total in (
                piece for level in sorted(self.open) for part in self.open[level] for piece in part):
            while len(ids):
                head, ids = ids[:room], ids[room:]
                window.append((doc_id, start, head, total))
                start, room = start + len(head), room - len(head)
                if not room:
                    done.append(window)
                    window, room = [], self.size
        self.open, self.levels[:] = {}, 0
        return done + [window] * bool(window)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096,
                   most_open: int = 4096) -> DataFrame:
    """Pack the tokens of ``doc_id, text`` into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its place in
    the document), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place there). Every id is in exactly one
    piece. Null texts count as empty and give the end id alone.

    Each partition of the input is packed as it is read. A document fills whole
    windows first and its rest is placed by the rule; at the end, and whenever
    more than ``most_open`` windows are open, what they hold is joined and cut,
    so a partition pads one sequence at most.
    """
    def rows(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
        out = [(doc_id, start, ids.astype("<u4").tobytes(), total, first + number, offset)
               for number, window in enumerate(windows)
               for (doc_id, start, ids, total), offset in
               zip(window, np.cumsum([0, *(len(piece[2]) for piece in window)]).tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*out), PIECE)], schema=PIECE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, done = text_encoder(tokenizer, end_id), Packer(size, most_open), []
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, ends = encoder.encode(batch["text"].to_pylist()) if batch.num_rows else ((), ())
            begin = 0
            for doc_id, end in zip(batch["doc_id"].to_pylist(), ends):
                total = int(end) - begin
                for start in range(0, total, size):
                    piece = (doc_id, start, ids[begin + start:min(begin + start + size, end)], total)
                    done += [[piece]] if len(piece[2]) == size else packer.add(piece)
                begin = int(end)
                if len(done) >= 200:
                    yield rows(done, number)
                    number, done = number + len(done), []
        if done := done + packer.close():
            yield rows(done, number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
