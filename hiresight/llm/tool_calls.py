"""Linking tool calls with their results in chat data.

Calls and results meet in a hash join on conversation and call id. Calls are put in an order in
which every call follows those whose results it uses, their arguments are checked against the
tools' schemas, and each linked call is written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.llm.tables import stored

KEY = ["conv_id", "call_id"]
TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "array": list,
    "object": dict,
}


def link_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """One row per call, and per result that no call's row holds.

    The columns are ``conv_id, call_id, name, step, status, problem, record``.

    ``calls`` has ``conv_id, call_id, name, arguments`` (JSON) and ``results`` has ``conv_id,
    call_id, content``. An argument ``{"$result": "<call id>"}`` stands for the result of an
    earlier call. ``step`` is 0 for calls that use no result, else one more than the last step
    they wait for; it is null for calls that wait for each other or for a missing call.
    ``status`` is ``linked``, ``no result``, or ``unordered``; rows that cannot be linked have one
    of those below. ``problem`` names the first
    breach of the tool's schema, null if there is none. ``record`` is JSON with sorted keys
    and no spare space.

    Of calls or results that repeat an id the smallest by name and arguments, or by content, is
    linked; the others are a ``repeated call`` or ``repeated result``. Without a conversation or
    id they are an ``unidentified call`` or ``unidentified result``. A result without content is
    an ``empty result``, and one whose call is missing a ``result without call``. Other columns
    are ignored.
    """
    needs = F.array_distinct(_needed_calls(F.col("arguments")))
    calls = stored(calls.select(*KEY, "name", "arguments").withColumn("row", F.monotonically_increasing_id()), "calls")
    results = results.select(*KEY, "content").withColumn("row", F.monotonically_increasing_id())
    results = stored(results, "results")
    identified, contents = calls.dropna(subset=KEY), results.dropna(subset=[*KEY, "content"])
    made, more_calls = _first_of_each(identified, "name", "arguments")
    answers, more_results = _first_of_each(contents, "content")
    steps = order_calls(made.select(*KEY, needs.alias("needs")))
    linked = made.join(answers, KEY, "left").join(steps, KEY, "left")
    unidentified = F.col("conv_id").isNull() | F.col("call_id").isNull()
    others = {
        "repeated call": more_calls,
        "unidentified call": calls.where(unidentified),
        "repeated result": more_results,
        "unidentified result": results.where(unidentified),
        "empty result": results.where(~unidentified & F.col("content").isNull()),
        "result without call": answers.join(made, KEY, "left_anti"),
    }
    status = (
        F.when(F.col("step").isNull(), "unordered").when(F.col("content").isNull(), "no result").otherwise("linked")
    )

    @F.pandas_udf("problem string, record string")
    def check(calls: pd.DataFrame) -> pd.DataFrame:
        rows = [_record(row, schemas) for row in calls.itertuples(index=False)]
        return pd.DataFrame(rows, columns=["problem", "record"], dtype=object)

    rows = linked.withColumn("status", status)
    for kind, more in others.items():
        rows = rows.unionByName(more.drop("row").withColumn("status", F.lit(kind)), allowMissingColumns=True)
    checked = check(F.struct("call_id", "name", "arguments", "content"))
    is_result = F.col("status").isin([kind for kind in others if "result" in kind])
    problem = F.when(~is_result, F.col("checked.problem")).alias("problem")
    return rows.withColumn("checked", checked).select(*KEY, "name", "step", "status", problem, "checked.record")


def _first_of_each(rows: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """For each conversation and id the smallest row by ``order``, and all other rows.

    Only the number of each smallest row is looked up again, so an id that very many rows
    repeat does not gather them in one task.
    """
    first = rows.groupBy(*KEY).agg(F.min(F.struct(*order, "row")).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").drop("row"), rows.join(first, "row", "left_anti")


def order_calls(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step`` for ``calls(conv_id, call_id, needs)`` that can be ordered.

    The waiting of calls for one another is kept as rows ``conv_id, call_id, need, far``: the
    call comes ``far`` steps after ``need`` at least or, where ``need`` is null, after the start.
    A round replaces each need that itself waits for a single call by that one, so distances
    double and a chain is resolved in rounds that grow with the logarithm of its length. Calls
    that join several chains are resolved once these are; only such joins, one after another,
    take a round each. Every round is written to the shared folder and read by the next.

    A distance beyond the number of calls shows that calls wait for each other in a circle. These,
    those with a missing need, and all that wait for them get no row.
    """
    free = calls.where(F.size("needs") == 0).select(*KEY, F.lit(None).cast("string").alias("need"), F.lit(0).alias("far"))
    bound = calls.where(F.size("needs") > 0).select(*KEY, F.explode("needs").alias("need"), F.lit(1).alias("far"))
    waits = stored(free.unionByName(bound), "waiting-calls")
    longest = waits.count()
    while True:
        state = waits.groupBy(*KEY).agg(
            F.count("need").alias("open"),
            F.max("need").alias("via"),
            F.max(F.when(F.col("need").isNotNull(), F.col("far"))).alias("onward"),
            F.max(F.when(F.col("need").isNull(), F.col("far"))).alias("start"),
        )
        # A call that waits for itself is never resolved, and nothing may jump over it.
        passable = state.where((F.col("open") == 0) | (F.col("open") == 1) & (F.col("via") != F.col("call_id")))
        passable = passable.withColumnRenamed("call_id", "need").drop("open")
        needs = waits.where("need is not null").join(passable.withColumn("passed", F.lit(True)), ["conv_id", "need"], "left")
        after = F.array(
            F.struct(F.col("via").alias("need"), (F.col("far") + F.col("onward")).alias("far")),
            F.struct(F.lit(None).cast("string").alias("need"), (F.col("far") + F.col("start")).alias("far")),
        )
        stays = F.array(F.struct("need", "far"))
        jumped = needs.select(*KEY, "passed", F.explode(F.when(F.col("passed"), after).otherwise(stays)).alias("next"))
        jumped = jumped.where("next.far is not null").select(*KEY, "next.need", "next.far", "passed")
        settled = waits.where("need is null").withColumn("passed", F.lit(None).cast("boolean"))
        merged = settled.unionByName(jumped).groupBy(*KEY, "need").agg(F.max("far").alias("far"), F.max("passed").alias("passed"))
        circular = F.col("need").isNotNull() & (F.col("far") > longest)
        merged = merged.withColumn("need", F.when(circular, F.col("call_id")).otherwise(F.col("need")))
        waits = stored(merged.withColumn("far", F.least("far", F.lit(longest + 1))), "waiting-calls")
        if waits.where("passed").isEmpty():
            break
        waits = waits.drop("passed")
    placed = waits.groupBy(*KEY).agg(F.count("need").alias("open"), F.max("far").alias("step"))
    return placed.where("open = 0").drop("open")


def _needed_calls(arguments):
    """Call ids in ``{"$result": "..."}`` of a JSON text."""
    return F.coalesce(
        F.regexp_extract_all(arguments, F.lit(r'\{\s*"\$result"\s*:\s*"([^"\\]*)"\s*\}'), F.lit(1)),
        F.array().cast("array<string>"),
    )


def _record(call, schemas: Mapping[str, dict]) -> tuple[str | None, str]:
    """The first breach of the schema, and the call with its result as canonical JSON."""
    try:
        arguments = json.loads(call.arguments) if isinstance(call.arguments, str) else None
        problem = breach(arguments, schemas.get(call.name))
    except ValueError:
        arguments, problem = call.arguments, "arguments are not JSON"
    call_id, name, result = (x if isinstance(x, str) else None for x in (call.call_id, call.name, call.content))
    record = {"arguments": arguments, "id": call_id, "name": name, "result": result}
    return problem, json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def breach(value, schema: dict | None, at: str = "arguments") -> str | None:
    """What is wrong with ``value`` under a JSON schema of types, enums and properties."""
    if schema is None:
        return "unknown tool"
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None  # filled in when the call runs
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{at} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if found := breach(value[name], known[name], f"{at}.{name}"):
                    return found
            elif not schema.get("additionalProperties", True):
                return f"{at}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next((found for n, x in enumerate(value) if (found := breach(x, schema["items"], f"{at}[{n}]"))), None)
    return None
