"""Runs of words that repeat with a fixed period, such as loops in generated text.

Every stretch of 1, 2, 4, 8 ... words in a text gets a name, the same for equal ones:
the names of its two halves together.  Where a stretch comes again within twice its
length, and once more as far on, the words between repeat with that distance as
their period.  Starts in a row with the same period belong to one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA

_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(word: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of each run of three periods or more, by start and period.

    ``word`` holds the codes of the words of many texts and ``doc`` each word's text, in
    order.  Starts count over all texts.  Some runs of less than four periods are missing.
    """
    n, length = len(word), 1
    found = [np.zeros((3, 0), np.int64)]
    at, name = np.arange(n), TA.mix(word + TA.mix(doc.astype(np.uint64)))
    while len(at) > 2:
        order = np.argsort(name, kind="stable")
        place, name = at[order], name[order]
        same = name[1:] == name[:-1]
        gap = np.zeros(n, np.int64)
        gap[place[:-1][same]] = np.diff(place)[same]

        start = np.flatnonzero((gap > 0) & (gap <= length))
        start = start[gap[start + gap[start]] == gap[start]]
        if len(start):
            period = gap[start]
            cut = np.flatnonzero((np.diff(start) != 1) | (np.diff(period) != 0))
            first, last = np.r_[0, cut + 1], np.r_[cut, len(start) - 1]
            found.append(np.stack([start[first], start[last] - start[first] + 2 * period[first] + length, period[first]]))

        # Only stretches that come again can be halves of longer ones that do.
        again = np.r_[False, same] | np.r_[same, False]
        names = np.zeros(n + length, np.uint64)
        names[place[again]] = np.cumsum(np.r_[True, ~same])[again]
        at = np.flatnonzero((names[:n] > 0) & (names[length:] > 0))
        name = names[at] << np.uint64(32) | names[at + length]
        length *= 2
    start, period, size = np.unique(np.concatenate(found, axis=1)[[0, 2, 1]], axis=1)
    return start, size, period


def _collapse(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray, kept: np.ndarray) -> pa.Array:
    """For each text, its kept words with one space between."""
    rows = len(before) - 1
    doc = np.repeat(np.arange(rows), np.diff(before))[kept]
    start, end = start[kept], end[kept]
    # All but a text's first kept word take along the white byte in front of them.
    joined = np.r_[False, doc[1:] == doc[:-1]] if len(doc) else np.zeros(0, bool)
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, start - joined, 1)
    np.add.at(edge, end, -1)
    out = data.copy()
    out[start[joined] - 1] = 32
    size = np.bincount(doc, end - start + joined, rows).astype(np.int64)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.py_buffer(out[np.cumsum(edge[:-1]) > 0]))


def _search(shortest: int, periods: int):
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in TA.slices(batch):
                data, at = TA.text_bytes(part.column("text"))
                start, end, before = TA.words(data, at)
                doc = np.repeat(np.arange(len(part)), np.diff(before))
                first, size, period = find_runs(TA.word_hashes(data, start, end), doc)
                long = size >= np.maximum(shortest, periods * period)
                first, size, period = first[long], size[long], period[long]
                again = np.zeros(len(start) + 1, np.int64)
                np.add.at(again, first + period, 1)
                np.add.at(again, first + size, -1)
                of = doc[first]
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (first - before[of], size, period)], fields=list(kind))
                ends = np.r_[0, np.cumsum(np.bincount(of, minlength=len(part)))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), runs), _collapse(data, start, end, before, np.cumsum(again[:-1]) == 0)],
                    ["doc_id", "runs", "collapsed"])

    return run


def periodic_runs(documents: DataFrame, shortest: int = 6, periods: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    A run is a stretch of words in which words ``period`` apart are equal, for the
    smallest such period, and which no neighbouring word extends.  ``runs`` lists the
    ``start`` (word number from 0), ``length`` and ``period`` of those with at least
    ``shortest`` words and ``periods`` (4 or more) periods, by start and period.
    ``collapsed`` is the text with the first period of each run alone: its words with one
    space between.

    Null, empty and blank texts have no runs and collapse to the empty text.  Repeated
    rows are searched each; no rows give no rows.  Reads only ``doc_id`` and ``text``.
    """
    if periods < 4:
        raise ValueError("periods must be 4 or more")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_search(shortest, periods), _SCHEMA)


def run_summary(runs: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: number of runs, the run with the most
    periods (of equals the first, then the shortest period; null without runs), and
    SHA-256 sums of the list of runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return runs.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
