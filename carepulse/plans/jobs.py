"""Daily jobs: entity extraction, publishing and backfills.

Entity extraction tokenizes once and tags with every model in the same pass
(the lexicon table holds all models), so a day's input is scanned once however
many models run.  Results are published per export name and day as pipe CSV;
a day is replaced whole, so reruns never add copies.  The files repeat a text for each of
its chunks, so they are compressed (gzip, which CSV readers open by the file name).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import lexicon as L
from carepulse.session import existing, new_run_dir
from carepulse.sources import csv as C

ENTITY_HEADER = ["IDs", "Contents", "chunk", "ner_label"]
ENTITY_SCHEMA = "ids string, contents string, chunk string, ner_label string"


def lexicon_models(lexicon: DataFrame, models=L.MODELS) -> DataFrame:
    """Clean lookup of the chosen models."""
    return L.load_lexicon_model(lexicon).where(F.col("model").isin(list(models)))


def ner(rows: DataFrame, lexicon: DataFrame, models=L.MODELS, keep=("ids",), clean: bool = True) -> DataFrame:
    """Entity rows ``keep..., contents, chunk, ner_label, model`` of all chosen models.

    ``clean`` deletes double quotes from the text first (the container variant
    of the job reads comma exports and keeps them).
    """
    chunks = L.entity_chunks(rows, lexicon_models(lexicon, models), keep=keep, clean=clean)
    return chunks.select(*keep, "contents", "chunk", "ner_label", "model")


def day_str(day) -> str:
    return day.isoformat() if isinstance(day, _dt.date) else str(day)


def publish_day(df: DataFrame, root: str, export: str, day) -> str:
    """Replace ``<root>/<export>/<day>/`` with ``df`` as pipe CSV with header."""
    path = f"{root}/{export}/{day_str(day)}"
    C.write_csv(df.select("ids", "contents", "chunk", "ner_label"), path, sep="|", header_names=ENTITY_HEADER, compression="gzip")
    return path


def read_published(spark: SparkSession, root: str, export: str, days) -> DataFrame:
    """Rows published under ``export`` for ``days`` with their ``batch_date``."""
    out = None
    for d in days:
        part = C.read_pipe_csv(spark, f"{root}/{export}/{day_str(d)}", ENTITY_SCHEMA).withColumn(
            "batch_date", F.lit(d).cast("date")
        )
        out = part if out is None else out.unionByName(part)
    return out


def publish_models(entities: DataFrame, root: str, day, models=L.MODELS) -> DataFrame:
    """Publish each model's rows of one day under its export name; returns the rows.

    They are computed once, into a compressed table in the shared folder, for all writes
    and the caller.
    """
    spark = entities.sparkSession
    path = new_run_dir(spark, "published_entities")
    entities.write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema(entities.schema).parquet(path)
    for m in models:
        publish_day(rows.where(F.col("model") == m), root, L.EXPORT_NAMES[m], day)
    return rows


def publish_range(entities: DataFrame, root: str) -> str:
    """Publish a multi-day result in one write, one folder per export and day
    (``<root>/export=<name>/batch_date=<day>/``); only the days written are replaced."""
    names = F.create_map(*[x for m, e in L.EXPORT_NAMES.items() for x in (F.lit(m), F.lit(e))])
    out = entities.withColumn("export", names[F.col("model")]).select(
        "ids", "contents", "chunk", "ner_label", "export", "batch_date"
    )
    # write_csv adds a REBALANCE on the partition columns: adaptive execution
    # groups each day's rows into few files and splits a hot day over tasks.
    C.write_csv(out, root, sep="|", header_names=ENTITY_HEADER, partition_by=("export", "batch_date"), dynamic=True, compression="gzip")
    return root


def days_between(first_day, last_day) -> list[_dt.date]:
    """The inclusive list of calendar days (parameters only, no data)."""
    a = _dt.date.fromisoformat(day_str(first_day))
    b = _dt.date.fromisoformat(day_str(last_day))
    return [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]


class NerBackfill:
    """Entity extraction with all models over a day range, resumable.

    Days are processed together (or in chunks of consecutive days); each chunk
    is one scan and one write that replaces exactly its (export, day) folders through
    Spark's dynamic partition overwrite (a job writes to a staging folder and
    moves whole day folders in at commit).  After a chunk commits, its days
    are appended to the progress table of its range; a restart with the same
    range skips recorded days and redoes every other day whole.  A range that ends
    clears its progress, so the next run reads all its days anew.
    """

    def __init__(self, out: str, chunk_days: int | None = None):
        """``chunk_days`` None processes all unfinished days in one scan and one
        write; a number trades that for finer restart points."""
        self.out = out.rstrip("/")
        self.chunk_days = chunk_days

    def progress_path(self, first_day, last_day) -> str:
        return f"{self.out}/_progress/{day_str(first_day)}_{day_str(last_day)}"

    def finished(self, spark: SparkSession, first_day, last_day) -> set:
        """The days that an interrupted run over this range has published."""
        done = existing(lambda: spark.read.schema("batch_date date").parquet(self.progress_path(first_day, last_day)))
        return set() if done is None else {r[0] for r in done.distinct().collect()}

    def run(self, rows: DataFrame, lexicon: DataFrame, first_day, last_day, stop_after_chunks: int | None = None) -> list:
        """Process the days that an interrupted run over the range has left, else all;
        returns the days processed in this call."""
        spark, progress = rows.sparkSession, self.progress_path(first_day, last_day)
        days, finished = days_between(first_day, last_day), self.finished(rows.sparkSession, first_day, last_day)
        todo = [d for d in days if d not in finished] or days
        record = lambda new, mode: spark.createDataFrame([(d,) for d in new], "batch_date date").write.mode(mode).parquet(progress)
        done = []
        step = self.chunk_days or max(1, len(todo))
        for n, start in enumerate(range(0, len(todo), step)):
            if stop_after_chunks is not None and n >= stop_after_chunks:
                return done
            chunk = todo[start:start + step]
            part = rows.where(F.col("batch_date").isin(chunk))
            ent = ner(part, lexicon, keep=("batch_date", "ids")).persist()
            try:
                publish_range(ent, self.out)
                written = {(r[0], r[1]) for r in ent.select("model", "batch_date").distinct().collect()}
                self._clear_unwritten(ent, chunk, written)
            finally:
                ent.unpersist()
            record(chunk, "append")
            done.extend(chunk)
        record([], "overwrite")
        return done

    def _clear_unwritten(self, ent: DataFrame, days: list, written: set) -> None:
        """Overwrite each (export, day) folder of ``days`` that got no rows with an
        empty result, so output left by an interrupted attempt cannot survive."""
        spark = ent.sparkSession
        empty = ent.limit(0).select("ids", "contents", "chunk", "ner_label")
        for model, export in L.EXPORT_NAMES.items():
            for d in days:
                path = f"{self.out}/export={export}/batch_date={day_str(d)}"
                if (model, d) not in written and _exists(spark, path):
                    C.write_csv(empty, path, sep="|", header_names=ENTITY_HEADER)

    def read(self, spark: SparkSession, first_day, last_day) -> DataFrame:
        """Everything published for the range, with ``batch_date`` and ``model``."""
        names = F.create_map(*[x for m, e in L.EXPORT_NAMES.items() for x in (F.lit(e), F.lit(m))])
        schema = f"{ENTITY_SCHEMA}, export string, batch_date date"
        try:
            df = (
                spark.read.options(**C.READ_OPTIONS).option("sep", "|").option("header", "true")
                .option("basePath", self.out).schema(schema).csv(f"{self.out}/export=*")
            )
        except Exception:
            return spark.createDataFrame([], "batch_date date, ids string, contents string, chunk string, ner_label string, model string")
        return df.where(F.col("batch_date").between(F.lit(day_str(first_day)).cast("date"), F.lit(day_str(last_day)).cast("date"))).select(
            "batch_date", "ids", "contents", "chunk", "ner_label", names[F.col("export")].alias("model")
        )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (a file listing, no job)."""
    try:
        spark.read.format("text").load(path)
        return True
    except Exception:
        return False
