"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids, with an end-of-document id after each
document.  Tasks search blocks of it at once; a running maximum over the blocks of a
file then tells where the first document of each block began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.staging import written

BLOCK_IDS = 4 << 20


def _scan(end_id: int, kind: str):
    width = np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, n in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "n_ids")), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(n * width, start * width), np.dtype(kind).newbyteorder("<"))
                ends = np.flatnonzero(ids == end_id) + start
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "start", "ends"])

    return run


def count_document_tokens(files: DataFrame, end_id: int, kind: str = "uint16", block: int = BLOCK_IDS) -> DataFrame:
    """``path, doc_index, start, n_tokens, ended`` of every document in the files.

    ``files`` has the ``path`` (a URI that pyarrow opens on every executor) and the
    size ``n_ids`` of each file; ids are little-endian numbers of ``kind``.  ``start`` is the
    place of the document's first id and ``n_tokens`` leaves out the end id, so an empty
    document has 0.  Ids after the last end id are a last document that has not
    ``ended``.  Empty files have no documents; repeated rows and rows without a path or
    size are left out.
    """
    files = files.where("path is not null and n_ids > 0").groupBy("path").agg(F.max("n_ids").alias("n_ids"))
    blocks = files.select("path", F.col("n_ids").alias("all"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_ids") - 1, F.lit(block).cast("long"))).alias("start"))
    blocks = blocks.select("path", "start", F.least(F.lit(block).cast("long"), F.col("all") - F.col("start")).alias("n_ids"))
    # Blocks are a few bytes each as rows, yet each is work for a task.
    spread = blocks.repartition(blocks.sparkSession.sparkContext.defaultParallelism * 4, "path", "start")
    found = written(spread.mapInArrow(_scan(end_id, kind), "path string, start long, ends array<long>"), "token-ends")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    seams = found.select("path", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    seams = seams.select("path", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("open"))
    ended = (
        found.join(seams, ["path", "start"])
        .select("path", "before", F.posexplode(F.arrays_zip(F.concat(F.array("open"), F.slice("ends", F.lit(1), F.greatest(F.size("ends") - 1, F.lit(0)))).alias("prior"), F.col("ends").alias("end"))).alias("k", "d"))
        .where("d.end is not null")
        .select("path", (F.col("before") + F.col("k")).alias("doc_index"), (F.col("d.prior") + 1).alias("start"), (F.col("d.end") - F.col("d.prior") - 1).alias("n_tokens"), F.lit(True).alias("ended"))
    )
    last = found.groupBy("path").agg(F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)).alias("last"), F.sum(F.size("ends")).alias("n"))
    rest = last.join(files, "path").where("last < n_ids - 1").select("path", F.col("n").alias("doc_index"), (F.col("last") + 1).alias("start"), (F.col("n_ids") - F.col("last") - 1).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(rest)
