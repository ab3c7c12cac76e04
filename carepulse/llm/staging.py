"""Intermediate tables in the shared folder, which outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carepulse.session import new_run_dir

# Shuffle files of a finished write are of no more use: its rows are read from the table.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to a fresh shared folder and read back.

    Later steps read the table, so nothing above it is computed twice and a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
