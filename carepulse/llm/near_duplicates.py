"""Near-duplicate documents from bottom-k sketches of one hash function.

Each document keeps the smallest hashes of its word shingles.  The documents
that retain values form inverted lists.  Two similar documents share most retained
values, so each needs to enter only the lists of its rarest ones; a passage that a
third of all documents carry therefore makes no candidates.  The
documents of a list are compared with the list's most typical member, and those
unlike it with the rest of its group, in blocks.  The union of two sketches tells
how similar the documents about are; links are confirmed on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA
from carepulse.llm.components import connected_components
from carepulse.llm.staging import written

# Values that a sketch holds, and the fewest that two documents of similarity 0.8 share
# in it: 51 on average, under 32 less than once in ten million pairs.
SKETCH = 64
SHARED = 32
# Share of a sketch, its rarest values, that finds partners.  Text that fills less than the
# rest of many documents makes no candidates.
RARE = 0.6
# Of so few rare values, every pair has a list; of more, neighbours by size do.
FEW = 8
# Least share of common values in the union of two sketches: documents of similarity 0.8
# fall below it less than once in ten million pairs.
ESTIMATE = 0.5
# Tasks that share the copies of one text.
SPLITS = 64
# Documents of a group that one task compares with each other at a time.
BLOCK = 256


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles, in lower case (A-Z).

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    data, at = TA.text_bytes(texts)
    data = TA.lower(data)
    start, end, before = TA.words(data, at)
    word = TA.word_hashes(data, start, end)
    run = word.copy()
    for k in range(1, width):
        run = TA.mix(run[: max(0, len(word) - k)] * np.uint64(3) + word[k:] + np.uint64(k))
    out = []
    for a, b in zip(before[:-1], before[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(run[a : b - width + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in word[a:b]:
                whole = TA.mix(whole * np.uint64(5) + h)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in TA.slices(batch):
                sets = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "content", "sketch"])

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in TA.slices(batch):
                sets = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    return run


class _Sketches:
    """The smallest values of many sets, to estimate how similar each is to one more."""

    def __init__(self, sets: list[np.ndarray]):
        sketches = [s[:SKETCH] for s in sets]
        self.size = np.array([len(s) for s in sketches])
        self.values, self.at = np.concatenate(sketches), np.r_[0, np.cumsum(self.size)[:-1]]
        self.known = np.array([self.reach(s) for s in sets], np.uint64)

    @staticmethod
    def reach(values: np.ndarray) -> np.uint64:
        """Up to which value the sketch of a set tells all that it holds."""
        return values[SKETCH - 1] if len(values) > SKETCH else np.uint64(2**64 - 1)

    def similarity(self, values: np.ndarray) -> np.ndarray:
        """Common share of what each set and this one hold as far as both sketches reach."""
        mine, reach = values[:SKETCH], np.minimum(self.known, self.reach(values))
        within = self.values <= np.repeat(reach, self.size)
        hit = within & (mine[np.minimum(np.searchsorted(mine, self.values), len(mine) - 1)] == self.values)
        common, own = (np.add.reduceat(x.astype(np.int64), self.at) for x in (hit, within))
        return common / np.maximum(1, own + np.searchsorted(mine, reach, "right") - common)


def _alike(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def _compare_with_hub(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("shingles"), batch.column("hub_shingles"), strict=True):
                a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                near = _Sketches([a]).similarity(b)[0] >= ESTIMATE
                linked.append(near and _alike(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
            yield pa.RecordBatch.from_arrays([batch.column("hub"), batch.column("doc_id"), pa.array(linked, pa.bool_())], ["hub", "doc_id", "linked"])

    return run


def _compare_block(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy()
        # Members linked with the hub are together already, so the hub stands for them.
        names = np.where(rows.column("linked").to_numpy(), rows.column("hub").to_numpy(), rows.column("doc_id").to_numpy())
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        others = np.flatnonzero(~asks)
        top: dict[int, int] = {}

        def root(x: int) -> int:
            while top.get(x, x) != x:
                x = top[x]
            return x

        found: list[tuple[int, int]] = []
        if len(others):
            sketches = _Sketches([sets[k] for k in others])
            for k in np.flatnonzero(asks):
                near = [x for x in others[sketches.similarity(sets[k]) >= ESTIMATE]
                        if _alike(len(np.intersect1d(sets[x], sets[k], assume_unique=True)), len(sets[x]), len(sets[k]), percent)]
                for other in np.unique(names[near]).tolist():
                    x, y = root(int(names[k])), root(other)
                    if x != y:
                        top[max(x, y)] = min(x, y)
                        found.append((int(names[k]), other))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def candidate_groups(sketches: DataFrame, percent: int) -> DataFrame:
    """``hub, doc_id``: documents that may be similar share a hub.

    Counting how many documents retain each value tells the rare ones.  A document
    with a similar partner shares most of its sketch with others, and of its rarest
    values some neighbours by size stand side by side in the partner's sketch too;
    each such pair of values has a list.  Short sketches have one for every pair.  Single values would do in a small corpus,
    but in a large one any two texts share a few.

    The hub of a list is the member whose values are the most widespread: in a group
    of edited copies, the text that the others were made from.
    """
    kept = F.least("n_shingles", F.lit(SKETCH))
    # Up to this size, a similar document is in its sketch whole, and the overlap is certain.
    certain = F.col("n_shingles") <= SKETCH * percent // 100
    needed = F.when(certain, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(F.lit(SHARED))
    entries = sketches.select("doc_id", kept.alias("size"), needed.cast("int").alias("needed"), F.explode("sketch").alias("value"))
    counts = entries.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    by_doc = (
        entries.join(counts, "value")
        .groupBy("doc_id", "size", "needed")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"), F.sum("holders").alias("spread"))
        .where(F.size("shared") >= F.col("needed"))
        # Values that no other document holds are the rarest of all.
        .withColumn("take", F.greatest(F.lit(2), (F.ceil(F.col("size") * RARE) - F.col("size")).cast("int") + F.size("shared")))
        .withColumn("rare", F.array_sort(F.transform(F.slice("shared", F.lit(1), F.col("take")), lambda v: v["value"])))
    )
    # Two values have the same list in whichever order they stand.
    both = lambda v, w: F.xxhash64(F.least(v, w), F.greatest(v, w))
    # The last value is next to the first.
    neighbours = F.transform("rare", lambda v, k: both(v, F.element_at("rare", (k + 1) % F.size("rare") + 1)))
    # Sets of 4 and 5 shingles may have just two of their rarest values in common, with others between them.
    every = F.flatten(F.transform("rare", lambda v, k: F.transform(F.slice("rare", k + 2, F.size("rare")), lambda w: both(v, w))))
    pairs = F.when(F.size("rare").between(2, FEW), every).otherwise(neighbours)
    lists = written(by_doc.select("doc_id", "spread", F.explode(F.array_distinct(pairs)).alias("pair")), "near-lists")
    hubs = lists.groupBy("pair").agg(F.max(F.struct("spread", "doc_id")).alias("top"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = written(lists.join(hubs.select("pair", "top"), "pair").select("top", "doc_id").distinct(), "near-hubs")
    # A hub that belongs to a more typical one hands all its members on to it, so a
    # document has few hubs.
    above = found.groupBy("doc_id").agg(F.max("top").alias("above"))
    return found.join(above.withColumnRenamed("doc_id", "of"), F.col("top.doc_id") == F.col("of")).select(F.col("above.doc_id").alias("hub"), "doc_id").distinct()


def similar_pairs(documents: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links that join the same documents as all similar pairs within the groups would.

    Documents similar to the hub are joined through it.  The others are compared
    with every member, a block of them against a block of members at a time.
    """
    members = written(groups, "near-groups")
    sets = written(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_full_sets(width), "doc_id long, shingles binary"), "near-sets")
    hubs = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    spokes = members.where("hub != doc_id").join(sets, "doc_id").join(hubs, "hub")
    spokes = written(spokes.mapInArrow(_compare_with_hub(percent), "hub long, doc_id long, linked boolean"), "near-spokes")

    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    sizes = spokes.groupBy("hub").agg(F.count(F.lit(1)).alias("all"), F.count_if(~F.col("linked")).alias("apart")).where("apart > 0 and all > 1")
    rows = spokes.join(sizes, "hub").withColumn("h", F.abs(F.xxhash64("doc_id")))
    asking = rows.where("not linked").select("hub", "doc_id", "linked", F.lit(True).alias("asks"), (F.col("h") % blocks("apart")).alias("i"), every("all").alias("j"))
    asked = rows.select("hub", "doc_id", "linked", F.lit(False).alias("asks"), every("apart").alias("i"), (F.col("h") % blocks("all")).alias("j"))
    rest = asking.unionByName(asked).join(sets, "doc_id").groupBy("hub", "i", "j").applyInArrow(_compare_block(percent), "a long, b long")
    return spokes.where("linked").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).unionByName(rest)


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    ``doc_id`` that links reach, and that document is ``kept``.

    Null and blank texts have no shingles and stay alone.  Rows without a
    ``doc_id`` are left out.  Repeated rows are each returned, in the same group; rows
    with one ``doc_id`` and different texts have the links of each text.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = written(documents.mapInArrow(_sketches(width), "doc_id long, n_shingles long, content binary, sketch array<long>"), "near-sketches")
    # Documents with the same set are one class; its first document stands for all of it.
    # A class may hold a third of all documents, so it stays split wherever its rows are joined.
    split = lambda c: F.pmod(F.xxhash64(c), F.lit(SPLITS)).cast("int").alias("split")
    parts = sketches.where("n_shingles > 0").groupBy("content", split("doc_id")).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    classes = written(
        parts.groupBy("content").agg(F.min("first_id").alias("first_id"), F.sum("n").alias("n"), F.collect_list("split").alias("splits"))
        .where("n > 1").select("content", F.explode("splits").alias("split"), "first_id"), "near-classes")
    grouped = written(sketches.withColumn("split", split("doc_id")).join(classes, ["content", "split"], "left").drop("content"), "near-classed")
    repeated = grouped.where("first_id = doc_id").dropDuplicates(["doc_id"])
    heads = grouped.where("first_id is null and n_shingles > 0").unionByName(repeated)
    links = written(similar_pairs(documents, candidate_groups(heads, percent), width, percent), "near-links")
    roots = connected_components(links).select(F.col("node").alias("first_id"), "root")
    places = classes.select("first_id", "split").unionByName(roots.select("first_id", split("first_id"))).distinct()
    own = F.coalesce("root", "first_id")
    return (
        grouped.select("doc_id", "n_shingles", "split", F.coalesce("first_id", "doc_id").alias("first_id"))
        .join(roots.join(places, "first_id"), ["first_id", "split"], "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept"))
    )
