"""Entity taggers learnt from lexicon-tagged tweets."""

import numpy as np


def test_minhash_values_follow_from_one_hash_of_each_shingle(spark):
    from pyspark.sql import functions as F
    from carepulse.operators import neardup as ND

    texts = spark.createDataFrame([(1, ["a b c", "ü d e"]), (2, ["x"])], "tid long, shingles array<string>")
    one_by_one = [F.expr(f"array_min(transform(shingles, s -> xxhash64(s, {i})))") for i in range(5)]
    assert ND.minhash_signatures(texts, 5).collect() == texts.select("tid", F.array(*one_by_one).alias("mh")).collect()
