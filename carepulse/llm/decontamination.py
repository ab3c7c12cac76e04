"""Benchmark passages in documents, found by the rarest pieces of each passage.

Of e + 1 separate pieces of a benchmark text, e edits leave at least one whole.  So
each text is looked up by as many short pieces as it needs, those that are rarest in
the documents.  Where one stands, the share of common 4-grams around it tells
whether the rest can be there too; only then are the texts aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA

# Bytes of a piece, at most; short texts have shorter ones.
PIECE = 8
_BITS = 22
# Benchmark text that tasks search for at a time; larger benchmarks take further passes.
PASS_BYTES = 4 << 20

_SCHEMA = "doc_id long, item_id long, start long, length long, edits long"


def _plain(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case and any white character as a space, byte for byte."""
    data = TA.lower(data)
    data[TA.WHITE[data]] = 32
    return data


def _grams(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from every place on, up to 8, as a number."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    return np.ndarray(len(data) - width + 1, "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * width) - 1)


def _slot(gram: np.ndarray, bits: int) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def rarest_pieces(cost: np.ndarray, width: int, count: int) -> list[int]:
    """Places of ``count`` pieces that don't overlap and have the least total ``cost``."""
    best, steps = np.zeros(len(cost) + width), []
    for _ in range(count):
        # The least total if the last piece starts at a place, then at that place or before.
        total = best[: len(cost)] + cost
        least = np.minimum.accumulate(total)
        steps.append(np.maximum.accumulate(np.where(total == least, np.arange(len(cost)), 0)))
        best = np.r_[np.full(width, np.inf), least]
    places, end = [], len(cost) - 1
    for step in reversed(steps):
        places.append(int(step[end]))
        end = places[-1] - width
    return places


def align(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Start, length and edits of the place in ``text`` that is nearest to ``item``, or None beyond ``budget``.

    ``text`` is a band of a few times ``budget`` around the expected place, so each row
    of the table covers the band only.
    """
    whole = text.tobytes().find(item.tobytes())
    if whole >= 0:
        return whole, len(item), 0
    width = max(1, len(text) - len(item) + 1) + 2 * budget
    far = len(item) + len(text) + 1
    step = np.arange(width)
    # Column k of row i stands for text place i + k - budget; a passage may begin anywhere in the band.
    place = step - budget
    cost = np.where((place >= 0) & (place <= len(text)), 0, far)
    origin = place.copy()
    skipped, later = np.full(width, far + 1), np.zeros(width, np.int64)
    for i, byte in enumerate(item, 1):
        place = i + step - budget
        valid = (place >= 0) & (place <= len(text))
        prior = np.clip(place - 1, 0, max(0, len(text) - 1))
        straight = cost + ((text[prior] != byte) | (place < 1))
        skipped[:-1], later[:-1] = cost[1:] + 1, origin[1:]
        take = skipped < straight
        best, begin = np.where(take, skipped, straight), np.where(take, later, origin)
        best[~valid] = far
        # Insertions run along the row: the least of cost minus place, so far, plus place.
        lead = np.minimum.accumulate(best - step)
        source = np.maximum.accumulate(np.where(best - step == lead, step, 0))
        cost, origin = lead + step, begin[source]
        cost[~valid] = far
        # No later row costs less.
        if cost.min() > budget:
            return None
    k = int(np.argmin(cost))
    if cost[k] > budget:
        return None
    return int(origin[k]), int(len(item) + k - budget - origin[k]), int(cost[k])


class _Index:
    """Benchmark texts by their pieces that are rarest in ``sample``, with a bitmap that rules out most places."""

    def __init__(self, items: list[tuple[int, str]], share: float, sample: np.ndarray):
        self.ids = [i for i, _ in items]
        self.texts = [_plain(np.frombuffer(t.encode(), np.uint8)) for _, t in items]
        self.size = np.array([len(t) for t in self.texts])
        self.budget = (self.size * share).astype(np.int64)
        widths = np.minimum(PIECE, self.size // (self.budget + 1))
        self.pieces = []
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            known, common = np.unique(_grams(sample, width), return_counts=True)
            gram, item, place = [], [], []
            for i in own.tolist():
                all_ = _grams(self.texts[i], width)
                k = np.minimum(np.searchsorted(known, all_), max(0, len(known) - 1))
                cost = np.where(known[k] == all_, common[k], 0) if len(known) else np.zeros(len(all_))
                at = rarest_pieces(cost, width, int(self.budget[i]) + 1)
                gram.append(all_[at])
                item += [i] * len(at)
                place += at
            gram = np.concatenate(gram)
            order = np.argsort(gram, kind="stable")
            any_ = np.zeros(1 << _BITS, bool)
            any_[_slot(gram, _BITS)] = True
            self.pieces.append((width, any_, gram[order], np.array(item)[order], np.array(place)[order]))

    def _places(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, row and expected start, sorted, wherever a piece stands."""
        found = []
        for width, any_, grams, items, places in self.pieces:
            gram = _grams(data, width)
            hit = np.flatnonzero(any_[_slot(gram, _BITS)])
            low, high = (np.searchsorted(grams, gram[hit], side) for side in ("left", "right"))
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            place = np.repeat(hit, count)
            row = np.searchsorted(at, place, "right") - 1
            inside = place + width <= at[row + 1]
            found.append(np.stack([items[entry], row, place - places[entry]])[:, inside])
        item, row, start = np.concatenate(found, 1)
        order = np.lexsort((start, item))
        item, row, start = item[order], row[order], start[order]
        # A start can lie before its row, so equal starts may belong to two rows.
        new = np.r_[True, (item[1:] != item[:-1]) | (start[1:] != start[:-1]) | (row[1:] != row[:-1])][: len(item)]
        return item[new], row[new], start[new]

    def search(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, start, length and edits of each passage in the texts of ``data``."""
        item, row, start = self._places(data, at)
        four = _slot(_grams(np.r_[data, np.zeros(3, np.uint8)], 4), 16).astype(np.uint16)
        edge = np.flatnonzero(np.r_[True, item[1:] != item[:-1], True]) if len(item) else np.zeros(1, np.int64)
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
            i = int(item[a])
            text, budget = self.texts[i], int(self.budget[i])
            own = np.zeros(1 << 16, bool)
            own[_slot(_grams(text, 4), 16)] = True
            # An edit changes four 4-grams at most, and shifts the rest by one byte.
            needed, reach = len(text) - 3 - 4 * budget, np.arange(-budget, len(text) + budget)
            likely = np.concatenate([
                own[four[np.clip(start[k : min(k + 4096, b)][:, None] + reach, 0, len(data) - 1)]].sum(1) >= needed
                for k in range(a, b, 4096)])
            seen: set[tuple[int, int]] = set()
            near = a + np.flatnonzero(likely)
            # Starts within the budget of each other are one place.
            cut = np.flatnonzero(np.r_[True, (row[near][1:] != row[near][:-1]) | (start[near][1:] // (budget + 1) != start[near][:-1] // (budget + 1))]) if len(near) else near
            for group in np.split(near, cut[1:]) if len(near) else ():
                r = int(row[group[0]])
                begin = max(int(at[r]), int(start[group[0]]) - budget)
                end = min(int(at[r + 1]), int(start[group[-1]]) + len(text) + budget)
                found = align(text, data[begin:end], budget)
                if found and (r, begin + found[0]) not in seen:
                    seen.add((r, begin + found[0]))
                    yield r, i, begin + found[0] - int(at[r]), found[1], found[2]


def _find(items: list[tuple[int, str]], share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            for part in TA.slices(batch):
                data, at = TA.text_bytes(part.column("text"))
                data = _plain(data)
                # Any choice of pieces finds the same passages, so each task may go by its first texts.
                index = index or _Index(items, share, data)
                found = list(index.search(data, at))
                if found:
                    row, item, *rest = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(row)), pa.array([index.ids[i] for i in item], pa.int64()), *(pa.array(x, pa.int64()) for x in rest)],
                        [c.split()[0] for c in _SCHEMA.split(", ")])

    return run


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, share: float = 0.1) -> DataFrame:
    """``doc_id, item_id, start, length, edits`` of every benchmark text that a document holds.

    A benchmark text counts as held if at most ``share`` of its bytes need an edit;
    letter case and the kind of white space don't matter.  ``start`` and ``length``
    are in bytes.

    Benchmark texts under ``PIECE`` bytes, empty or null are not searched for, nor are
    rows without an ``item_id``.  Null texts hold nothing.  Repeated benchmark rows
    count once, repeated documents each.  The benchmark is small beside the
    documents; it goes to the tasks in parts of at most ``PASS_BYTES``, with one pass
    over the documents for each part.
    """
    if not 0 <= share < 0.5:
        raise ValueError(f"share must be at least 0 and under 0.5, not {share}")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.where(F.octet_length(F.col("text").cast("string")) >= PIECE).where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    found, part, size = None, [], 0

    def search(part: list[tuple[int, str]], found: DataFrame | None) -> DataFrame:
        now = texts.mapInArrow(_find(part, share), _SCHEMA)
        return now if found is None else found.unionByName(now)

    for row in items.orderBy("item_id", "text").toLocalIterator():
        if part and size + len(row.text.encode()) > PASS_BYTES:
            found, part, size = search(part, found), [], 0
        part.append((row.item_id, row.text))
        size += len(row.text.encode())
    if part:
        found = search(part, found)
    return found if found is not None else documents.sparkSession.createDataFrame([], _SCHEMA)
