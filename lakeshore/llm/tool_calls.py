"""Linking tool calls with their results in chat transcripts.

Calls and results meet in a hash join on conversation and call identifier.
Arguments are checked against the tool's schema, calls are put in an order
where every call stands after the calls whose results it uses, and each linked
call becomes one canonical JSON text.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.graph import connected_components
from lakeshore.llm.scratch import Scratch

REFERENCE = r"\$\{([^}]+)\}"
JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """Compact JSON with sorted names; fails on numbers and characters that JSON text can't hold."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def schema_faults(value: object, schema: dict, place: str = "$") -> list[str]:
    """Faults against ``type``, ``enum``, ``properties``, ``required``, ``additionalProperties`` and ``items``."""
    expected = schema.get("type", [])
    expected = [expected] if isinstance(expected, str) else expected
    allowed = [name for name in expected if isinstance(value, JSON_TYPES[name]) and not (isinstance(value, bool) and name in ("integer", "number"))]
    if expected and not allowed:
        return [f"{place}: not of type {' or '.join(expected)}"]
    faults = [f"{place}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        faults += [f"{place}.{name}: missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            faults += [f"{place}.{name}: unknown" for name in sorted(value.keys() - known.keys())]
        for name in sorted(value.keys() & known.keys()):
            faults += schema_faults(value[name], known[name], f"{place}.{name}")
    if isinstance(value, list) and "items" in schema:
        for number, item in enumerate(value):
            faults += schema_faults(item, schema["items"], f"{place}[{number}]")
    return faults


def check_arguments(tool: str | None, arguments: str | None, schemas: dict[str, dict]) -> dict:
    """The arguments as canonical JSON, NULL if they can't be parsed, and all faults."""
    try:
        value = json.loads(arguments or "")
        text = canonical(value)
    except (ValueError, RecursionError):
        return {"json": None, "faults": ["$: not JSON"]}
    faults = schema_faults(value, schemas[tool]) if tool in schemas else [f"unknown tool {tool}"]
    return {"json": text, "faults": faults}


def place_calls(uses: pa.Table) -> pa.Table:
    """``after_turn`` and ``step`` of all calls in ``uses``, the used ones first.

    Calls without open uses are placed and taken off until none is left; what
    remains is in a circle or waits for one.
    """
    turns, users, open_uses = {}, defaultdict(list), Counter()
    for row in uses.to_pylist():
        call, used = (row["conv_id"], row["call_id"]), (row["conv_id"], row["used_id"])
        turns[call], turns[used] = row["turn"], row["used_turn"]
        users[used].append(call)
        open_uses[call] += 1
    places = {call: (float("-inf") if turn is None else turn, 0) for call, turn in turns.items()}
    placed = [call for call in turns if not open_uses[call]]
    for call in placed:
        turn, step = places[call]
        for user in users[call]:
            places[user] = max(places[user], (turn, step + 1))
            open_uses[user] -= 1
            if not open_uses[user]:
                placed.append(user)
    rows = [
        {"conv_id": call[0], "call_id": call[1], "after_turn": None if turn == float("-inf") else turn, "step": step}
        for call, (turn, step) in ((call, places[call]) for call in placed)
    ]
    rows += [{"conv_id": call[0], "call_id": call[1], "after_turn": turns[call], "step": None} for call in turns if open_uses[call]]
    types = {name: uses.schema.field(name).type for name in ("conv_id", "call_id", "turn")}
    return pa.Table.from_pylist(rows, pa.schema({"conv_id": types["conv_id"], "call_id": types["call_id"], "after_turn": types["turn"], "step": pa.int32()}))


def order_calls(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds ``after_turn`` and ``step``, by which every call follows those it uses.

    A call normally stands at its own turn.  One that uses a later call moves
    behind it, one step on, and so do the calls that use the moved one.  Calls
    that use each other in a circle, and those that wait for them, can't be
    ordered: they get a NULL ``step``.  Only groups of calls connected by
    their uses are ordered together, not whole conversations.
    """
    used = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))))
    known = calls.select("conv_id", F.col("call_id").alias("used_id"), F.col("turn").alias("used_turn"))
    uses = scratch.save(calls.select("conv_id", "call_id", "turn", used.alias("used_id")).join(known, ["conv_id", "used_id"]))
    if uses.where("used_turn >= turn").isEmpty():
        return calls.withColumns({"after_turn": F.col("turn"), "step": F.lit(0)})
    uses = uses.withColumns({"node": F.xxhash64("conv_id", "call_id"), "used_node": F.xxhash64("conv_id", "used_id")})
    groups = scratch.save(connected_components(uses.select(F.col("node").alias("a"), F.col("used_node").alias("b")), scratch))
    grouped = scratch.save(uses.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node", "used_node"))
    moving = grouped.join(grouped.where("used_turn >= turn").select("component").distinct(), "component", "left_semi")
    kinds = {name: calls.schema[name].dataType.simpleString() for name in ("conv_id", "call_id", "turn")}
    placed = moving.groupBy("component").applyInArrow(place_calls, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, after_turn {kinds['turn']}, step int")
    placed = placed.select("conv_id", "call_id", F.struct("after_turn", "step").alias("place"))
    return calls.join(placed, ["conv_id", "call_id"], "left").select(
        *calls.columns,
        F.when(F.col("place").isNull(), F.col("turn")).otherwise(F.col("place.after_turn")).alias("after_turn"),
        F.when(F.col("place").isNull(), 0).otherwise(F.col("place.step")).alias("step"),
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and one per result without a call.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text, where
    ``${id}`` stands for the result of another call); ``results`` has
    ``conv_id, turn, call_id, content``.  The output has ``conv_id, after_turn,
    step, call_id, status, faults, message``; sort by ``after_turn, step,
    call_id`` for the order of calls in a conversation.

    ``status`` is ``linked``, ``invalid`` (faulty arguments), ``unanswered``
    or ``orphan`` (a result without a call).  Of repeated calls or results
    with one identifier the earliest counts, by turn and then by content; the
    others are ``repeated``.  Rows with a NULL conversation or identifier
    can't be linked and stay ``unanswered`` or ``orphan``.  Extra columns are
    ignored, and empty tables give no rows.
    """
    scratch = Scratch(calls.sparkSession, "tool-calls")

    @F.arrow_udf("json string, faults array<string>")
    def checked(tools: pa.Array, arguments: pa.Array) -> pa.Array:
        rows = [check_arguments(tool, text, schemas) for tool, text in zip(tools.to_pylist(), arguments.to_pylist(), strict=True)]
        return pa.array(rows, pa.struct({"json": pa.string(), "faults": pa.list_(pa.string())}))

    @F.arrow_udf("string")
    def message(ids: pa.Array, tools: pa.Array, arguments: pa.Array, contents: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), tools.to_pylist(), arguments.to_pylist(), contents.to_pylist(), strict=True)
        return pa.array([canonical({"id": i, "tool": t, "arguments": json.loads(a) if a else None, "result": c}) for i, t, a, c in rows], pa.string())

    def numbered(rows: DataFrame, content: list[str]) -> DataFrame:
        same = Window.partitionBy("conv_id", "call_id").orderBy("turn", *content)
        rows = rows.select("conv_id", "turn", "call_id", *content)
        keyed = rows.where("conv_id IS NOT NULL AND call_id IS NOT NULL").withColumn("copy", F.row_number().over(same))
        return keyed.unionByName(rows.where("conv_id IS NULL OR call_id IS NULL").withColumn("copy", F.lit(1)))

    asked = scratch.save(numbered(calls, ["tool", "arguments"]).withColumn("checked", checked("tool", "arguments")))
    given = numbered(results, ["content"])
    first = order_calls(asked.where("copy = 1 AND conv_id IS NOT NULL AND call_id IS NOT NULL").drop("copy"), scratch)
    unkeyed = asked.where("copy = 1 AND (conv_id IS NULL OR call_id IS NULL)").drop("copy")
    first = first.unionByName(unkeyed.withColumn("after_turn", F.col("turn")).withColumn("step", F.lit(0)))
    answers = given.where("copy = 1").select("conv_id", "call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    joined = first.withColumn("asked", F.lit(True)).join(answers, ["conv_id", "call_id"], "full")
    status = (
        F.when(F.col("asked").isNull(), "orphan").when(F.size("checked.faults") > 0, "invalid").when(F.col("answered").isNull(), "unanswered").otherwise("linked")
    )
    linked = joined.select(
        "conv_id", F.coalesce("after_turn", "result_turn").alias("after_turn"), F.when(F.col("asked").isNull(), 0).otherwise(F.col("step")).alias("step"),
        "call_id", status.alias("status"), F.coalesce("checked.faults", F.array().cast("array<string>")).alias("faults"),
        message("call_id", "tool", "checked.json", "content").alias("message"),
    )
    blank = [F.lit("repeated").alias("status"), F.array().cast("array<string>").alias("faults"), F.lit(None).cast("string").alias("message")]
    for rows in (asked, given):
        linked = linked.unionByName(rows.where("copy > 1").select("conv_id", F.col("turn").alias("after_turn"), F.lit(0).alias("step"), "call_id", *blank))
    return linked
