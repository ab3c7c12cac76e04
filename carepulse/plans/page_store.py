"""A persistent store of the latest version of each fetched page.

The store is a Parquet table keyed by ``page_cursor`` and partitioned by a
hash bucket of the cursor.  A merge reads only the buckets a batch touches,
keeps per cursor the row with the latest ``fetched_at`` and then the larger
``fetch_id`` -- a maximum, so merging is idempotent and the order of batches
never matters -- and replaces those buckets through dynamic partition
overwrite.  The merged rows are checkpointed to the shared checkpoint folder
first, so the write never reads the folders it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import pages as P
from carepulse.session import existing, work_root

STORE_COLUMNS = ["page_cursor", "fetch_id", "feed", "batch_date", "fetched_at", "http_status", "payload"]
STORE_SCHEMA = (
    "page_cursor bigint, fetch_id bigint, feed string, batch_date date, "
    "fetched_at timestamp_ntz, http_status int, payload string"
)


class PageStore:
    def __init__(self, root: str, buckets: int = 16):
        self.root = root.rstrip("/")
        self.buckets = buckets

    @property
    def data(self) -> str:
        return f"{self.root}/data"

    def _bucket(self):
        return F.pmod(F.xxhash64("page_cursor"), F.lit(self.buckets)).cast("int")

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        return existing(lambda: spark.read.schema(f"{STORE_SCHEMA}, bucket int").parquet(self.data))

    def read(self, spark: SparkSession) -> DataFrame:
        stored = self._stored(spark)
        if stored is None:
            return spark.createDataFrame([], STORE_SCHEMA)
        return stored.select(*STORE_COLUMNS)

    def merge(self, batch: DataFrame) -> list:
        """Upsert ``batch`` (page rows); returns the batch days it touched."""
        spark = batch.sparkSession
        work_root(spark)
        b = batch.select(*STORE_COLUMNS).withColumn("bucket", self._bucket())
        touched = [r[0] for r in b.select("bucket").distinct().collect()]  # at most `buckets` values
        if not touched:
            return []
        days = [r[0] for r in b.select("batch_date").distinct().collect()]
        stored = self._stored(spark)
        both = b if stored is None else stored.where(F.col("bucket").isin(touched)).unionByName(b)
        merged = P.latest_pages(both.drop("bucket")).withColumn("bucket", self._bucket()).checkpoint()
        # Large buckets are split among tasks.  Rows are sorted by day, so Parquet row-group
        # statistics let day lookups (the streaming ingest's re-reads) skip other days.
        (
            merged.hint("rebalance", "bucket").sortWithinPartitions("bucket", "batch_date", "page_cursor")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket").parquet(self.data)
        )
        return days
