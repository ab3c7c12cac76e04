"""Annotation arrays: the ``struct<begin, end, result, metadata>`` layout that
text stages exchange, for callers that want per-row annotation columns rather
than exploded tables.

Offsets count code points from 0 in the cleaned text and ``end`` is inclusive;
``metadata`` is a string map (``entity`` holds an entity label).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNOTATION = "struct<begin:int,end:int,result:string,metadata:map<string,string>>"
_EMPTY_MAP = F.create_map().cast("map<string,string>")


def assemble_document(text: Column) -> Column:
    """One annotation holding the whole text; none for NULL text."""
    return F.when(
        text.isNotNull(),
        F.array(F.struct(F.lit(0).alias("begin"), (F.length(text) - 1).alias("end"), text.alias("result"),
                         _EMPTY_MAP.alias("metadata"))),
    ).otherwise(F.array().cast(f"array<{ANNOTATION}>"))


def with_metadata(spans: Column, **fields) -> Column:
    """Adds ``metadata`` to an array of ``begin/end/result`` structs; values of
    ``fields`` are struct field names copied into the map under their key."""

    def one(x):
        kv = [c for k, f in fields.items() for c in (F.lit(k), x[f].cast("string"))]
        meta = F.create_map(*kv) if kv else _EMPTY_MAP
        return F.struct(x["begin"].alias("begin"), x["end"].alias("end"), x["result"].alias("result"), meta.alias("metadata"))

    return F.transform(spans, one)


def zip_annotations(a: Column, b: Column, a_name: str = "a", b_name: str = "b") -> Column:
    """Pairs two annotation arrays by position under explicit field names
    (the shorter one is padded with NULL)."""
    return F.arrays_zip(a.alias(a_name), b.alias(b_name))


def annotation_field(annotation: Column, key: str) -> Column:
    """A metadata value of one annotation (``entity`` for entity chunks)."""
    return F.try_element_at(annotation["metadata"], F.lit(key))
