"""How filters interact: what each removes in every order in which they could run.

A document fails some of the filters.  In a given order, the first of these removes
it.  Orders that start alike are neighbours in lexicographic order, so a document's
removal at one step covers whole intervals of orders.  Documents that fail the same
filters are counted together; their number is added where an interval begins and taken
off where it ends, and running sums over the orders then give all totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.staging import written

_WHITE = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(documents: DataFrame) -> DataFrame:
    """``doc_id, part, A, B, C, D, E``: which filters each document fails.

    ``part`` is the language, the empty string where there is none.  The filters are

    * A: fewer than 200 words,
    * B: fewer distinct words than half of all words,
    * C: capital letters A-Z make up more than 3 % of the characters,
    * D: one of ``#$%&*|`` occurs,
    * E: a document with a smaller ``doc_id`` has the same text.

    Null texts are empty.  Rows that repeat a ``doc_id`` are judged each and don't count
    as smaller than one another; a row without ``doc_id`` never fails E.
    """
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(lang, F.lit("")).alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", _WHITE), ""))
    n, size = F.size("words"), F.char_length("text")
    judged = written(words.select(
        "doc_id", "part",
        (n < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * n).alias("B"),
        (100 * (size - F.char_length(F.translate("text", _CAPITALS, ""))) > 3 * size).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    ), "filter-failures")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    # Joined by id too, a text that many documents share is no hot key.
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", "A", "B", "C", "D", copied.alias("E"))


def _first_rank(prefix: Sequence[int], n: int) -> int:
    """Lexicographic number, from 0, of the first permutation of ``range(n)`` that starts so."""
    free, rank = list(range(n)), 0
    for k, item in enumerate(prefix):
        rank += free.index(item) * factorial(n - 1 - k)
        free.remove(item)
    return rank


def _removals(n: int) -> Iterator[tuple[int, int, int, int]]:
    """``failed, step, first, end``: a document that fails the filters whose bits are set
    in ``failed`` goes at ``step`` in the orders numbered from ``first`` to before ``end``."""
    for failed in range(1, 1 << n):
        passed = [k for k in range(n) if not failed >> k & 1]
        for before in range(len(passed) + 1):
            for start in permutations(passed, before):
                for k in range(n):
                    if failed >> k & 1:
                        first = _first_rank([*start, k], n)
                        yield failed, before + 1, first, first + factorial(n - 1 - before)


def audit_filters(failures: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of each order, for every ``part``.

    ``failures`` has a row per document: ``part``, a boolean column for each of the
    ``filters`` (names of one letter, 7 at most) and for each of the ``marks``, which tell
    documents of interest.  Null is false, and a null ``part`` is the empty string.

    Returns ``part, filter_order, step`` and, for the filter that the order has at that
    step: ``kept`` documents after it, ``removed`` by it, ``redundant`` (it fails them, but
    an earlier one removed them), ``unique_fails`` (no other filter fails them),
    ``<mark>_lost`` (removed by it, with that mark), and ``shapley``, its ``removed`` summed
    over all orders.  Every part has a row for each order and step, zeros included;
    without documents there are none.
    """
    n, spark = len(filters), failures.sparkSession
    if not 1 <= n <= 7:
        raise ValueError("between 1 and 7 filters")
    yes = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("int")
    failed = sum((yes(f) * (1 << k) for k, f in enumerate(filters)), F.lit(0))
    totals = ["removed", *(f"{m}_lost" for m in marks)]
    counts = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("removed"), *(F.sum(yes(m)).alias(f"{m}_lost") for m in marks))
    # A few rows for each part; both uses below read them.
    counts = written(counts, "filter-counts")

    change = lambda rank, sign: F.struct(F.col(rank).alias("rank"), *((sign * F.col(t)).alias(t) for t in totals))
    intervals = F.broadcast(spark.createDataFrame(list(_removals(n)), "failed int, step int, first int, end int"))
    changes = counts.join(intervals, "failed").select("part", "step", F.explode(F.array(change("first", 1), change("end", -1))).alias("c")).select("part", "step", "c.*")
    orders = ["".join(o) for o in permutations(filters)]
    cells = F.explode(F.sequence(F.lit(0), F.lit(len(orders) * n - 1))).alias("cell")
    none = counts.select("part").distinct().select("part", cells).select("part", (F.col("cell") % n + 1).alias("step"), F.floor(F.col("cell") / n).cast("int").alias("rank"), *(F.lit(0).cast("long").alias(t) for t in totals))
    running = Window.partitionBy("part", "step").orderBy("rank")
    table = changes.unionByName(none).groupBy("part", "step", "rank").agg(*(F.sum(t).alias(t) for t in totals)).select("part", "step", "rank", *(F.sum(t).over(running).alias(t) for t in totals)).where(F.col("rank") < len(orders))

    names = F.broadcast(spark.createDataFrame([(r, s + 1, o, o[s]) for r, o in enumerate(orders) for s in range(n)], "rank int, step int, filter_order string, filter string"))
    bit = lambda k: F.shiftright("failed", k).bitwiseAND(1)
    own = F.explode(F.array(*(F.struct(F.lit(f).alias("filter"), (F.col("removed") * bit(k)).alias("fails"), F.when(F.col("failed") == 1 << k, F.col("removed")).otherwise(0).alias("alone")) for k, f in enumerate(filters)))).alias("own")
    by_filter = counts.select("part", "removed", own).groupBy("part", "own.filter").agg(
        F.sum("removed").alias("documents"), F.sum("own.fails").alias("fails"), F.sum("own.alone").alias("unique_fails"))
    steps, everywhere = Window.partitionBy("part", "rank").orderBy("step"), Window.partitionBy("part", "filter")
    gone: Column = F.sum("removed").over(steps)
    # What a filter fails but does not remove, an earlier one removed.
    return table.join(names, ["rank", "step"]).join(by_filter, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - gone).alias("kept"), "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", *totals[1:], F.sum("removed").over(everywhere).alias("shapley"))
