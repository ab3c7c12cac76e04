"""Linking of tool calls with their results in chat transcripts.

Runs on DataFrame functions alone: a hash join by call identifier, layers of
dependencies, a check of the arguments against each tool's schema and canonical
JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.staging import written

# What the value of a parameter of each declared type looks like as a VARIANT.
_TYPES = {
    "string": "^(STRING|UUID|DATE|TIMESTAMP.*)$",
    "integer": "^(BIGINT|WHOLE)$",
    "number": "^(BIGINT|WHOLE|DOUBLE|FLOAT|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY<.*$",
    "object": "^OBJECT<.*$",
}
_CALL = ["conv_id", "call_id"]


def dependency_layers(needs: DataFrame) -> DataFrame:
    """``conv_id, call_id, layer`` for ``conv_id, call_id, needs_id``: each call one layer above all that it needs.

    Calls that need nothing form layer 0 and get no row.  Every round meets the needs
    that wait for nobody; there are as many rounds as the longest chain has calls.
    Calls in or behind a circle get no row either.
    """
    waiting, layer = written(needs.distinct(), "tool-needs"), 0
    done = waiting.select(*_CALL, F.lit(0).alias("layer")).where("false")
    while True:
        calls = waiting.select(*_CALL).distinct()
        met = waiting.select("conv_id", "needs_id").distinct().join(calls.withColumnRenamed("call_id", "needs_id"), ["conv_id", "needs_id"], "left_anti")
        left = written(waiting.join(met, ["conv_id", "needs_id"], "left_anti").select(*_CALL, "needs_id"), "tool-needs")
        layer += 1
        ready = written(calls.join(left, _CALL, "left_anti").withColumn("layer", F.lit(layer)), "tool-layers")
        if ready.isEmpty():
            return done
        done, waiting = done.unionByName(ready), left


def _is_of(declared: Column, kind: Column) -> Column:
    found = F.lit(False)
    for name, pattern in _TYPES.items():
        found = found | ((declared == name) & kind.rlike(pattern))
    return found


def argument_faults(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``calls`` with ``parsed`` arguments and ``fault``: null if they fit the tool's parameters.

    ``parameters``: ``name`` of the tool, ``parameter``, ``type`` as in JSON Schema and
    ``required``; a row with a null parameter declares a tool that takes none.
    """
    tools = parameters.groupBy("name").agg(
        F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("declared"))
    parsed = calls.withColumn("parsed", F.try_parse_json("arguments")).withColumn("given", F.from_json(F.when(F.col("parsed").isNotNull(), F.col("arguments")), "map<string,variant>"))
    joined = parsed.join(tools, "name", "left")
    value = lambda p: F.try_element_at("given", p["parameter"])
    # Numbers such as 5.0 and those of 20 digits are integers too.
    whole = lambda v: F.schema_of_variant(v).rlike("^(DECIMAL|DOUBLE|FLOAT)") & (F.try_variant_get(v, "$", "double") % 1 == 0)
    kind = lambda p: F.when(whole(value(p)), "WHOLE").otherwise(F.schema_of_variant(value(p)))
    fits = lambda p: F.coalesce(_is_of(p["type"], kind(p)), F.lit(False))
    given = F.map_keys("given")
    fault = (
        F.when(F.col("declared").isNull(), "unknown tool")
        .when(F.col("given").isNull(), "arguments are no JSON object")
        .when(F.exists("declared", lambda p: p["required"] & ~F.array_contains(given, p["parameter"])), "required argument missing")
        .when(F.size(F.array_except(given, F.transform("declared", lambda p: p["parameter"]))) > 0, "unknown argument")
        .when(F.exists("declared", lambda p: F.array_contains(given, p["parameter"]) & ~fits(p)), "argument of the wrong type")
    )
    return joined.withColumn("fault", fault).drop("given", "declared")


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame, needs: DataFrame) -> DataFrame:
    """One row per call, and per result without a call, in canonical form.

    ``calls``: ``conv_id, call_id, turn, name, arguments`` (JSON text).  ``results``:
    ``conv_id, call_id, turn, content``.  ``parameters``: see ``argument_faults``.
    ``needs``: ``conv_id, call_id, needs_id`` where a call uses another's result.

    Returns ``conv_id, layer, turn, call_id, status, record``.  By ``layer``, then
    ``turn``, every call stands after those it needs; ``layer`` is null for calls that
    wait for each other in a circle.  ``status``: ``ok``, ``no result``, ``no call`` or what
    is wrong with the arguments.  ``record`` is JSON with sorted keys and no spaces.

    Repeated rows count once.  Of calls or results that share an identifier, the
    earliest one counts.  Rows without an identifier stay unlinked.  Needs for calls
    that don't exist are ignored.
    """
    def earliest(df: DataFrame, *columns: str) -> DataFrame:
        named = df.where("conv_id is not null and call_id is not null").groupBy(*_CALL).agg(F.min(F.struct("turn", *columns)).alias("e")).select(*_CALL, "e.*")
        return named.unionByName(df.where("conv_id is null or call_id is null").select(*_CALL, "turn", *columns).distinct())

    called = argument_faults(earliest(calls, "name", "arguments"), parameters)
    answered = earliest(results, "content").select(*_CALL, F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    linked = called.withColumn("called", F.lit(True)).join(answered.hint("shuffle_hash"), _CALL, "full")
    known = calls.select("conv_id", "call_id").distinct()
    real = needs.select(*_CALL, "needs_id").join(known, _CALL, "left_semi").join(known.withColumnRenamed("call_id", "needs_id"), ["conv_id", "needs_id"], "left_semi").select(*_CALL, "needs_id")
    real = written(real, "tool-needs")
    layers = dependency_layers(real)
    bound = real.select(*_CALL).distinct().withColumn("bound", F.lit(True))
    status = F.when(F.col("called").isNull(), "no call").when(F.col("fault").isNotNull(), F.col("fault")).when(F.col("answered").isNull(), "no result").otherwise("ok")
    # Fields in alphabetical order; a VARIANT writes its own keys sorted.
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), "call_id", "name", F.col("content").alias("result")))
    return (
        linked.join(layers, _CALL, "left").join(bound, _CALL, "left")
        .select("conv_id", F.coalesce("layer", F.when(F.col("bound").isNull(), 0)).alias("layer"), F.coalesce("turn", "result_turn").alias("turn"), "call_id", status.alias("status"), record.alias("record"))
    )
