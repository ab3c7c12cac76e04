"""Packing of tokenised documents into training sequences of one length.

A document fills whole sequences of its own; what is left of it goes, uncut, into
a partly filled one.  Of all fill levels that have room, it takes the one after
which the sum of squared numbers of windows per level is smallest.  That keeps
the levels mixed, so a window to complete is nearly always at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA
from carepulse.llm.tokens import id_bytes, word_tokenizer

_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
# Sequence numbers of one task; the task's number stands above them.
_NUMBERS = 1 << 36

Piece = tuple[int | None, int, np.ndarray, int]


class LevelPacker:
    """Places pieces of at most ``length`` ids, one after the other, into open windows."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.count = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def place(self, piece: Piece) -> Iterator[tuple]:
        """Yields the pieces of a window that ``piece`` completes."""
        size = len(piece[2])
        if size == self.length:
            yield from self._close([piece])
            return
        # Moving a window from one level to another changes the sum of squares by twice
        # the difference of their counts, plus 2; a new window has no count to lower.
        change = 2 * (self.count[size:] - self.count[: self.length - size + 1]) + 2
        change[0] = 2 * self.count[size] + 1
        change[-1] = 1 - 2 * self.count[self.length - size]
        free = self.count[: self.length - size + 1] > 0
        free[0] = True
        level = int(np.argmin(np.where(free, change, np.iinfo(np.int64).max)))
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        window.append(piece)
        if level + size == self.length:
            yield from self._close(window)
        else:
            self.open.setdefault(level + size, []).append(window)
            self.count[level + size] += 1

    def finish(self) -> Iterator[tuple]:
        """Joins the open windows end to end and cuts them into full ones.

        The rest goes into sequences of a power of two, which need no padding.
        """
        left = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        total, window, room = sum(len(p[2]) for p in left), [], 0
        for doc, start, ids, size in left:
            while len(ids):
                if not room:
                    room = self.length if total >= self.length else 1 << (total.bit_length() - 1)
                take = ids[:room]
                window.append((doc, start, take, size))
                ids, start, room, total = ids[len(take) :], start + len(take), room - len(take), total - len(take)
                if not room:
                    yield from self._close(window)
                    window = []


def _pack(vocabulary: str, length: int, end_id: int):
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*rows, strict=True)
        long = lambda x: pa.array(x, pa.int64())
        return pa.RecordBatch.from_arrays([long(doc), long(start), id_bytes(ids), long(total), long(sequence), long(offset)], [c.split()[0] for c in _SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        packer = LevelPacker(length, TaskContext.get().partitionId() * _NUMBERS)
        for batch in batches:
            for part in TA.slices(batch):
                done: list[tuple] = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text")), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    for start in range(0, len(ids), length):
                        done += packer.place((doc, start, ids[start : start + length].copy(), len(ids)))
                if done:
                    yield batch_of(done)
        last = list(packer.finish())
        if last:
            yield batch_of(last)

    return run


def pack_documents(documents: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of every document: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers and
    ``start`` how many ids of the document come before it; ``doc_tokens`` counts the
    document's ids with the ``end_id`` that closes it.  A sequence is the pieces of
    one ``sequence_id`` by ``offset``.  Sequences hold ``length`` ids, but for a few of
    a power of two at the end of each task, so nothing is padded.

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library that every
    executor has.  Null and empty texts consist of ``end_id`` alone.  Repeated rows are
    packed each.  Reads only ``doc_id`` and ``text``.  Each task packs its own rows as
    they come: a lost task is repeated alike if ``documents`` comes from tables.

    Windows still open at the end of a task are joined end to end, so their pieces may be
    cut.  They hold a tenth of the ids in a task of 8,000 documents and half of them in one
    of 300; large tasks keep more documents whole.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pack(vocabulary, length, end_id), _SCHEMA)
