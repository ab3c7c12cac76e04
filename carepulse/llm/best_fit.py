"""Best-fit packing of tokenised documents with a fixed number of open sequences.

Documents come one after the other; each goes, uncut, into the open sequence with
the least free space that still holds it.  One bit for each free space tells whether
a sequence with just that much is open, so the best fit is the lowest bit from the
document's length on.  When a new sequence is needed and no more may be open, the
fullest one closes.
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

_SCHEMA = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long"
# Sequence numbers of one task; the task's number stands above them.
_NUMBERS = 1 << 36

Piece = tuple[int | None, int, int, np.ndarray]


class BestFitPacker:
    """Places pieces of at most ``length`` ids into at most ``most_open`` open sequences."""

    def __init__(self, length: int, most_open: int, first_id: int = 0):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.spaces = 0  # bit s: a sequence with s free places is open
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0

    def _take(self, space: int) -> list[Piece]:
        held = self.open[space]
        window = held.pop()
        if not held:
            self.spaces &= ~(1 << space)
        self.n_open -= 1
        return window

    def _close(self, window: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, piece, start, ids in window:
            yield doc, piece, start, ids, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def _close_fullest(self) -> Iterator[tuple]:
        return self._close(self._take((self.spaces & -self.spaces).bit_length() - 1))

    def place(self, piece: Piece) -> Iterator[tuple]:
        """Yields the pieces of the sequences that close."""
        size = len(piece[3])
        fitting = self.spaces >> size
        window, space = [], self.length
        if fitting and size < self.length:
            space = size + (fitting & -fitting).bit_length() - 1
            window = self._take(space)
        window.append(piece)
        space -= size
        if not space:
            yield from self._close(window)
            return
        if self.n_open == self.most_open:
            yield from self._close_fullest()
        self.open.setdefault(space, []).append(window)
        self.spaces |= 1 << space
        self.n_open += 1

    def finish(self) -> Iterator[tuple]:
        """Closes all open sequences as they are."""
        while self.n_open:
            yield from self._close_fullest()


def _pack(vocabulary: str, length: int, end_id: int, most_open: int):
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        doc, piece, start, ids, sequence, offset = zip(*rows, strict=True)
        long = lambda x: pa.array(x, pa.int64())
        return pa.RecordBatch.from_arrays([long(doc), pa.array(piece, pa.int32()), long(start), id_bytes(ids), long(sequence), long(offset)], [c.split()[0] for c in _SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        packer = BestFitPacker(length, most_open, TaskContext.get().partitionId() * _NUMBERS)
        for batch in batches:
            for part in TA.slices(batch):
                done: list[tuple] = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text")), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    for k, start in enumerate(range(0, len(ids), length)):
                        done += packer.place((doc, k, start, ids[start : start + length]))
                if done:
                    yield batch_of(done)
        last = list(packer.finish())
        if last:
            yield batch_of(last)

    return run


def pack_best_fit(documents: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0, most_open: int = 2048) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, ids, sequence_id, offset``.

    A document is its token ids and ``end_id``.  Only documents longer than ``length``
    are cut, into pieces of ``length`` ids and a last one that may be shorter; ``piece``
    numbers them from 0 and ``start`` counts the document's ids before the piece.  ``ids``
    holds little-endian unsigned 32-bit numbers.  A sequence is the pieces of one
    ``sequence_id`` by ``offset``; what it lacks to ``length`` is for the reader to pad.

    ``vocabulary`` is a BPE file of the ``tokenizers`` library that every executor has.
    Null and empty texts consist of ``end_id`` alone; repeated rows are packed each; no
    rows give no pieces.  Reads only ``doc_id`` and ``text``.  Each task packs its own
    rows as they come, with at most ``most_open`` sequences in memory (8 KB each at 2048
    ids), so a lost task is repeated alike if ``documents`` comes from tables.
    """
    if length < 1 or most_open < 1:
        raise ValueError("length and most_open must be positive")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pack(vocabulary, length, end_id, most_open), _SCHEMA)
