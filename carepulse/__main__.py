"""Run one named query over a folder of tables and write its result.

    spark-submit --py-files carepulse.zip carepulse/__main__.py QUERY --tables DIR --out PATH \
        [--format parquet] [--param day=2024-04-10 ...]
    python -m carepulse QUERY --tables DIR --out PATH

The session is the one ``spark-submit`` provides (or a local one); published
files go below its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from carepulse.plans import queries as Q


def names() -> list:
    return sorted(n for n, f in vars(Q).items() if inspect.isfunction(f) and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])


def converted(query, text: list) -> dict:
    """``name=value`` texts as the types that the query's defaults have; lists are separated by commas."""
    known, out = inspect.signature(query).parameters, {}
    for name, value in (t.split("=", 1) for t in text):
        default = known[name].default if name in known else None
        if isinstance(default, (list, tuple, set, frozenset)):
            item = type(next(iter(default))) if default else str
            out[name] = [item(v) for v in value.split(",")]
        else:
            out[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return out


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="carepulse", description="Run a named carepulse query.")
    ap.add_argument("query", choices=names())
    ap.add_argument("--tables", required=True, help="folder holding the workload's Parquet tables")
    ap.add_argument("--out", required=True, help="where to write the result")
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--param", action="append", default=[], help="keyword parameter as name=value")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"carepulse-{a.query}").getOrCreate()
    query = getattr(Q, a.query)
    df = query(spark, a.tables, **converted(query, a.param))
    df.write.mode("overwrite").format(a.format).save(a.out)


if __name__ == "__main__":
    main()
