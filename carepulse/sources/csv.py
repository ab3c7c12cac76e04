"""Pipe and comma CSV files as the daily jobs exchange them.

Writers quote fields holding the separator, quotes or line breaks, double
inner quotes, keep leading and trailing spaces and write empty strings as
empty fields.  Readers accept quoted multi-line fields.  An empty field reads
back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quoteAll": "false",
}
READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, sep: str = "|", header: bool = True, header_names=None, partition_by=(), dynamic: bool = False,
              compression: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV; ``header_names`` renames columns in the header."""
    out = df
    if header_names:
        out = df.toDF(*header_names, *partition_by) if partition_by else df.toDF(*header_names)
        if partition_by:
            out = out.hint("rebalance", *partition_by)
    w = out.write.mode("overwrite").options(**WRITE_OPTIONS).option("sep", sep).option("header", str(header).lower())
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.csv(path)


def read_csv(spark: SparkSession, path, schema: str, sep: str = "|", header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared all-string schema."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("sep", sep)
        .option("header", str(header).lower())
        .schema(schema)
        .csv(path)
    )


def read_pipe_csv(spark: SparkSession, path, schema: str) -> DataFrame:
    return read_csv(spark, path, schema, sep="|")


def read_comma_csv(spark: SparkSession, path, schema: str) -> DataFrame:
    return read_csv(spark, path, schema, sep=",")
