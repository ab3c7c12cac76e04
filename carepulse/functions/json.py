"""JSON field helpers over VARIANT values and raw JSON text.

Structure checks (is it an object, is a key present, is a value a string) use
VARIANT, which tells an absent key (SQL NULL) from a JSON null.  Leaf values are
read from the raw record text with ``get_json_object``, which returns string
contents unescaped and other values as their JSON text as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_ARRAY_SCHEMA = "struct<tweets:array<string>,influencers:array<string>,urls:array<string>>"


def vtype(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (OBJECT..., ARRAY..., STRING, VOID for
    JSON null), NULL when the path is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant")) if path != "$" else F.schema_of_variant(v)


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(vtype(v, path).startswith("OBJECT"), F.lit(False))


def is_string(v: Column, path: str = "$") -> Column:
    return F.coalesce(vtype(v, path) == "STRING", F.lit(False))


def present(v: Column, path: str) -> Column:
    """Key present, JSON null included."""
    return F.variant_get(v, path, "variant").isNotNull()


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(is_string(v, path), F.variant_get(v, path, "string"))


def text_at(raw: Column, path: str) -> Column:
    """Strings unescaped, other values as their JSON text; NULL if absent or null."""
    return F.get_json_object(raw, path)


def default_missing(raw: Column, path: str) -> Column:
    """``text_at`` with ``''`` for an absent or null value."""
    return F.coalesce(text_at(raw, path), F.lit(""))


def prefix_handle(screen_name: Column) -> Column:
    """``'@' + screen_name``, ``''`` when it is absent."""
    return F.coalesce(F.concat(F.lit("@"), screen_name), F.lit(""))


def category_array(v: Column, path: str) -> Column:
    """Category list as ``array<variant>``; NULL when absent, null or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def bad_categories(cats: Column) -> Column:
    """True when some element lacks a string ``name``."""
    return F.coalesce(F.exists(cats, lambda c: ~is_string(c, "$.name")), F.lit(False))


def join_categories(cats: Column) -> Column:
    """Names joined with ``' , '`` in order, repeats kept; NULL if none."""
    names = F.transform(cats, lambda c: F.variant_get(c, "$.name", "string"))
    return F.when(F.size(cats) > 0, F.array_join(names, " , "))


def prefix_description(col: Column, prefix: str) -> Column:
    return F.concat(F.lit(prefix), col)
