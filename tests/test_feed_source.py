import os

from pyspark.sql import functions as F

from carepulse.operators import pages as P
from carepulse.sources import feed_source as FS
from carepulse.sources import tables as TB


def test_file_transport_reads_landed_pages(spark, sf001, tmp_path):
    pages = P.usable_current(TB.feed_pages(spark, sf001)).where(
        F.col("batch_date").between(F.lit("2024-04-09").cast("date"), F.lit("2024-04-11").cast("date"))
    ).select("feed", "batch_date", "fetch_id", "payload").collect()
    for i, r in enumerate(pages):
        folder = tmp_path / r.feed / r.batch_date.isoformat()
        os.makedirs(folder, exist_ok=True)
        (folder / f"{i}.json").write_text(r.payload, encoding="utf-8")
    FS.register(spark)
    got = (
        spark.read.format("carepulse_feed")
        .option("root", str(tmp_path)).option("first_day", "2024-04-09").option("last_day", "2024-04-11")
        .load()
    )
    assert got.rdd.getNumPartitions() == 9
    assert sorted((r.feed, r.batch_date, r.payload) for r in got.collect()) == sorted((r.feed, r.batch_date, r.payload) for r in pages)
    statuses = P.classify(got.withColumn("fetch_id", F.lit(1))).select("status").distinct().collect()
    assert [r.status for r in statuses] == ["usable"]
