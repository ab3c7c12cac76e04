"""Removal of passages that stand earlier in the corpus, by a depth-limited suffix sort.

Suffixes are ordered only as deep as the threshold, most significant digits
first, so equal groups are exactly the repeated windows.  A digit is a stretch of
text that all windows of a run share: the first pass groups runs by a fragment of
it, later passes by nearly whole windows, the last by whole ones.  After each
pass, runs whose digit occurs once are done (nothing in them repeats), runs that
repeat whole are done too, and only the rest is cut finer.  Sorting is left to
Spark's shuffles, with hashes as keys; counts are combined before each shuffle,
so a passage that a third of all documents carry stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA
from carepulse.llm.staging import written

# Bytes hashed at a time; small enough for the processor's cache.
SEGMENT = 1 << 17
# Windows of a run in the second pass.
RUN = 8

_RUNS = "digit long, whole long, doc_id long, start long, windows long"
_BASE = 0x9E3779B97F4A7C15


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every ``width``-byte string in ``data``, by doubling."""
    power = data.astype(np.uint64) + np.uint64(1)
    total, done, step = None, 0, 1
    while True:
        if width & step:
            if total is None:
                total = power.copy()
            else:
                n = max(0, len(data) - done - step + 1)
                total = total[:n] * np.uint64(pow(_BASE, step, 1 << 64)) + power[done : done + n]
            done += step
        if 2 * step > width:
            return TA.mix(total)
        n = max(0, len(data) - 2 * step + 1)
        power = power[:n] * np.uint64(pow(_BASE, step, 1 << 64)) + power[step : step + n]
        step *= 2


def _least_at(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` consecutive values is; the first of equals."""
    bits = np.uint64(int(len(values)).bit_length())
    now = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        now = np.minimum(now[: len(now) - step], now[step:])
        step *= 2
    if width > step:
        now = np.minimum(now[: len(now) - width + step], now[width - step :])
    return (now & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def _runs(data: np.ndarray, at: np.ndarray, length: int, fragment: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut pieces of text, which start at ``at``, into runs of windows that share their least fragment.

    Yields the fragment's hash, the hash of all text of the run, the piece, the
    first window's place in it and the number of windows.  The text alone decides
    where runs begin and end, so copies are cut alike.  No window occurs twice in a run.
    """
    for low in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = data[low : low + SEGMENT + length - 1]
        whole, pieces = _rolling(part, length), _rolling(part, fragment)
        least = _least_at(pieces, length - fragment + 1)
        place = np.arange(low, low + len(whole))
        piece = np.searchsorted(at, place, "right") - 1
        inside = place + length <= at[piece + 1]
        change = np.ones(len(place) + 1, bool)
        change[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(change[:-1] & inside)
        last = np.flatnonzero(change[1:] & inside)
        # Two whole windows less than a length apart hold all text of the run.
        union = TA.mix(whole[first] * np.uint64(3) + whole[last] + (last - first).astype(np.uint64))
        yield pieces[least[first]].view(np.int64), union.view(np.int64), piece[first], place[first] - at[piece[first]], last - first + 1


def _run_batch(ids: np.ndarray, base: np.ndarray, data: np.ndarray, at: np.ndarray, length: int, fragment: int) -> Iterator[pa.RecordBatch]:
    for digit, whole, piece, start, windows in _runs(data, at, length, fragment):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (digit, whole, ids[piece], base[piece] + start, windows)], ["digit", "whole", "doc_id", "start", "windows"])


def _fragments(length: int, fragment: int):
    """Hashes of the fragments that ``_cut_texts`` cuts by; a run may give its fragment twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in TA.slices(batch):
                data, at = TA.text_bytes(part.column("text"))
                for low in range(0, max(0, len(data) - length + 1), SEGMENT):
                    pieces = _rolling(data[low : low + SEGMENT + length - 1], fragment)
                    least = _least_at(pieces, length - fragment + 1)
                    chosen = np.flatnonzero(np.bincount(least))
                    # Windows across the end of a text choose fragments too; those in one text are enough.
                    place = low + chosen
                    whole = np.searchsorted(at, place, "right") == np.searchsorted(at, place + fragment - 1, "right")
                    yield pa.RecordBatch.from_arrays([pa.array(pieces[chosen[whole]].view(np.int64))], ["digit"])

    return run


def _cut_texts(length: int, fragment: int):
    """Runs of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in TA.slices(batch):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield from _run_batch(ids, np.zeros(len(ids), np.int64), *TA.text_bytes(part.column("text")), length, fragment)

    return run


def _cut_runs(length: int, fragment: int):
    """Finer runs of the given ``runs`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in TA.slices(batch):
                data, at = TA.text_bytes(part.column("text"))
                runs = part.column("runs")
                row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
                start, windows = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[row]
                # As many runs at a time as keep their text within a slice, however often they overlap.
                size = windows + length - 1
                group = np.cumsum(size) // TA.SLICE_BYTES
                for own in np.split(np.arange(len(row)), np.flatnonzero(np.diff(group)) + 1):
                    if len(own):
                        begin = at[row[own]] + start[own]
                        text = np.concatenate([data[b : b + n] for b, n in zip(begin, size[own], strict=True)])
                        yield from _run_batch(ids[own], start[own], text, np.r_[0, np.cumsum(size[own])], length, fragment)

    return run


def sort_pass(runs: DataFrame) -> DataFrame:
    """``doc_id, start, windows, copy``: runs that stand earlier as a whole, and runs to cut finer.

    Where all runs of a ``digit`` have the same ``whole`` text, the first one
    stays, its copies go and nothing is left to find.
    """
    firsts = runs.groupBy("digit", "whole").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    several = firsts.groupBy("digit").agg((F.count(F.lit(1)) > 1).alias("open"), F.sum("n").alias("n")).where("n > 1").drop("n")
    placed = runs.join(firsts.drop("n").join(several, "digit"), ["digit", "whole"]).withColumn("copy", F.struct("doc_id", "start") > F.col("first"))
    return placed.where("copy or open").select("doc_id", "start", "windows", "copy")


def repeated_windows(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, windows``: runs of ``length``-byte windows that also start earlier."""
    fragments = sorted({max(1, length // 3), max(1, length - RUN + 1), length})
    digits = documents.mapInArrow(_fragments(length, fragments[0]), "digit long")
    runs = documents.mapInArrow(_cut_texts(length, fragments[0]), _RUNS)
    # Most fragments occur once.  Counting them alone first, and cutting the texts once more
    # for the rest, keeps most runs out of all tables.
    shared = written(digits.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digit"), "passage-digits")
    runs, found = written(runs.join(shared, "digit", "left_semi"), "passage-runs"), None
    for fragment in [*fragments[1:], None]:
        sorted_ = written(sort_pass(runs), "passage-sorted")
        copies = sorted_.where("copy").drop("copy")
        found = copies if found is None else found.unionByName(copies)
        if fragment:
            left = sorted_.where("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
            runs = written(documents.join(left, "doc_id").mapInArrow(_cut_runs(length, fragment), _RUNS), "passage-runs")
    return found


def _without(length: int):
    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        data, at = TA.text_bytes(text)
        kept, removed, spans = [], [], []
        for k, found in enumerate(runs.to_pylist()):
            body, out, done, n = data[at[k] : at[k + 1]], [], 0, 0
            for r in sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in found or ()):
                if r[0] > done or not n:
                    out.append(body[done : r[0]])
                    n += 1
                done = max(done, r[1])
            out.append(body[done:])
            kept.append(b"".join(x.tobytes() for x in out))
            removed.append(len(body) - len(kept[-1]))
            spans.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return cut


def remove_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """``documents`` with ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``.

    Removes every byte covered by a ``length``-byte string that also starts
    earlier: in a smaller ``doc_id``, or further up in the same document.  Strings
    are judged on the input, so overlapping copies go together; they never run
    across documents.

    A null text counts as empty, and texts shorter than ``length`` stay whole.
    Rows without a ``doc_id`` come back whole.  A row that repeats another with the
    same ``doc_id`` is no earlier copy of it.  Further columns are passed on, but for
    those that the three new ones replace.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = repeated_windows(texts, length).groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set(F.struct("start", "windows")).alias("_runs"))
    joined = documents.join(found, F.col("doc_id") == F.col("_of"), "left").withColumn("_cut", _without(length)(F.col("text").cast("string"), "_runs"))
    return joined.select(*[documents[c] for c in documents.columns if c not in ("kept", "n_removed", "n_spans")], "_cut.*")
