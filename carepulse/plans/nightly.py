"""The nightly run: yesterday's tweets from the feed, then their entities.

The run date alone decides what is read and how results are named; no clock is read, so
a late or repeated run gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import annotations as AN
from carepulse.functions import dates as D
from carepulse.operators import lexicon as L
from carepulse.plans import ingest_jobs as IJ
from carepulse.plans import jobs as J
from carepulse.sources import csv as C

TWEET_FILE = "name string, ids string, stakeholder_categories string, contents string, date string"


def annotated_tweets(rows: DataFrame, lexicon: DataFrame, keep=("ids",)) -> DataFrame:
    """``keep..., document, model, ner_chunk``: annotation arrays of each tweet and model
    with a mention.  A chunk's label is its metadata value ``entity``."""
    found = L.match_rows(L.tokenized_rows(rows, keep), J.lexicon_models(lexicon), keep)
    document = AN.assemble_document(F.col("contents"))
    spans = lambda model: F.transform(F.filter("ms", lambda m: m["model"] == model), lambda m: F.struct(
        m["begin"].alias("begin"), m["end"].alias("end"), F.substring("contents", m["begin"] + 1, m["end"] - m["begin"] + 1).alias("result"), m["label"].alias("label")))
    by_model = F.array(*(F.struct(F.lit(m).alias("model"), AN.with_metadata(spans(m), entity="label").alias("ner_chunk")) for m in L.MODELS))
    return found.select(*keep, document.alias("document"), F.explode(by_model).alias("a")).select(*keep, "document", "a.*").where("size(ner_chunk) > 0")


def flat_chunks(annotated: DataFrame, keep=("ids",)) -> DataFrame:
    """``keep..., contents, chunk, ner_label, model``: one row per chunk."""
    chunks = AN.zip_annotations(F.col("ner_chunk.result"), F.col("ner_chunk"), "chunk", "annotation")
    return annotated.select(*keep, F.get("document", F.lit(0))["result"].alias("contents"), "model", F.explode(chunks).alias("c")).select(
        *keep, "contents", "c.chunk", AN.annotation_field(F.col("c.annotation"), "entity").alias("ner_label"), "model")


def nightly_run(pages: DataFrame, lexicon: DataFrame, run_date, out: str, **options) -> DataFrame:
    """Ingest the tweets of the day before ``run_date`` and extract all models' entities.

    The tweets file and the published entities go to folders of that day below ``out``,
    each replaced as a whole.  Returns ``run_label, ids, contents, chunk, ner_label``.
    ``options`` are those of :func:`ingest_jobs.flat_feeds`.
    """
    day = D.day_before(run_date)
    _, path = IJ.ingest_feed(pages, day, "tweets", out, **options)
    tweets = C.read_pipe_csv(pages.sparkSession, path, TWEET_FILE)
    mentions = J.publish_models(flat_chunks(annotated_tweets(tweets, lexicon)), out, day)
    return mentions.select(D.run_date_label(run_date, F.concat(F.lit("ner_"), F.col("model"))).alias("run_label"), "ids", "contents", "chunk", "ner_label")
