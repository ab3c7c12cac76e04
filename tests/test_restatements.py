from collections import Counter

from pyspark.sql import functions as F

from carepulse.plans import ingest_jobs as IJ
from carepulse.plans import jobs as J
from carepulse.plans import queries as Q
from carepulse.sources import tables as TB


def test_equals_both_states_ingested_apart(spark, table_dir):
    pages, lexicon = TB.feed_pages(spark, table_dir), TB.ner_lexicon(spark, table_dir)

    def mentions(pages):
        tweets = IJ.flat_feeds(IJ.day_records(pages))["tweets"]
        found = J.ner(tweets, lexicon, keep=("batch_date",)).select("batch_date", "model", "chunk").collect()
        return Counter((r.batch_date, r.model, " ".join(r.chunk.lower().split())) for r in found)

    first = mentions(pages.where(F.col("fetched_at") < F.date_add("batch_date", 2).cast("timestamp_ntz")))
    final = mentions(pages)
    got = Q.entity_count_restatements(spark, table_dir).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (first[k], final[k]) for k in first | final}
    assert len(got) == len(first | final) and first != final
