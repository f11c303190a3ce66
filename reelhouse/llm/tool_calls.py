"""Link tool calls with their results and format them for training.

Calls and results are joined by conversation and call id. A call may continue another one (its
parent); ``depth`` counts the calls before it in that chain, so ordering a conversation by
depth, turn and id puts every call after those it builds on. Depths are found by doubling:
each round every call looks twice as far up, so a chain of n calls takes log n rounds.

Arguments are validated against the tool's schema, and call and result are written as one
canonical JSON object: sorted keys, no spaces, no escapes beyond those JSON needs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import discard, materialize

#: Arguments may be nested so deep.
DEEPEST = 100
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def problems(value: object, schema: dict, at: str = "$") -> Iterator[str]:
    """What breaks the schema (type, enum, minimum, maximum, required, properties, additionalProperties, items)."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        yield f"{at}: not of type {kind}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not one of the allowed values"
    if isinstance(value, int | float) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        yield f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", ()) if name not in value)
        for name in sorted(value):
            if name in known:
                yield from problems(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties", True) is False:
                yield f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            yield from problems(item, schema["items"], f"{at}[{i}]")


def parsed(text: str | None) -> object:
    """The value of a JSON text; a ValueError says why it can't be written out as JSON again."""

    def refuse(name: str) -> None:
        raise ValueError("not JSON")

    try:
        value = json.loads(text or "null", parse_constant=refuse)
    except RecursionError:
        raise ValueError("nested too deeply") from None
    except ValueError:
        raise ValueError("not JSON") from None
    level, depth = [value], 0
    while level:
        if depth > DEEPEST:
            raise ValueError("nested too deeply")
        for item in level:
            if isinstance(item, float) and not math.isfinite(item):
                raise ValueError("number out of range")
        texts = [t for item in level for t in (item if isinstance(item, dict) else [item]) if isinstance(t, str)]
        if any("\ud800" <= c <= "\udfff" for t in texts if not t.isascii() for c in t):
            raise ValueError("half a surrogate pair")
        level = [part for item in level if isinstance(item, dict | list) for part in (item.values() if isinstance(item, dict) else item)]
        depth += 1
    return value


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth`` of each distinct call with a parent; NULL depth in or behind a cycle."""
    known = calls.groupBy("conv_id", "call_id").agg(F.min("parent_id").alias("parent_id"))
    parents = known.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("there"))
    # A parent that was never called ends the chain.
    climbing = materialize(
        known.where(F.col("parent_id").isNotNull()).join(parents, ["conv_id", "parent_id"]).select("conv_id", "call_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth")),
        "call-depths",
    )
    rounds = climbing.count().bit_length() + 1
    for _ in range(rounds):
        if climbing.where("up IS NOT NULL").isEmpty():
            break
        above = climbing.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        higher = climbing.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("further").alias("up"), F.least(F.col("depth") + F.coalesce("more", F.lit(0)), F.lit(1 << 60)).alias("depth")
        )
        higher = materialize(higher, "call-depths")
        discard(climbing)
        climbing = higher
    return climbing.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"), F.lit(True).alias("has_parent"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and one per result without a call.

    calls: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text), ``parent_id``;
    results: ``conv_id``, ``turn``, ``call_id``, ``content``. Returns ``conv_id``, ``call_id``,
    ``turn``, ``depth`` (NULL for calls that wait for each other), ``status`` (linked, unanswered
    or uncalled), ``problems`` of the arguments and the canonical ``json``. Of several results of
    one call the earliest counts, then the smallest; repeated calls get a row each. A NULL call id
    is never linked. Arguments that are no JSON object, and unknown tools, are problems. Arguments
    that cannot be read, or not be written as JSON, stay as text.
    """
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    linked = calls.select("conv_id", "call_id", "turn", "name", "arguments", "parent_id", F.lit(True).alias("called")).join(answers, ["conv_id", "call_id"], "left")
    asked = calls.select("conv_id", "call_id").distinct()
    uncalled = results.join(asked, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", "turn", F.struct("turn", "content").alias("answer"))
    rows = linked.join(call_depths(calls), ["conv_id", "call_id"], "left")
    rows = rows.withColumn("depth", F.when(F.col("has_parent"), F.col("depth")).otherwise(F.lit(0).cast("long"))).unionByName(uncalled, allowMissingColumns=True)
    rows = rows.select("conv_id", "call_id", "turn", "depth", "name", "arguments", "called", F.col("answer").isNotNull().alias("answered"), F.col("answer.content").alias("content"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_format(row, schemas) for row in batch.select(["call_id", "name", "arguments", "called", "answered", "content"]).to_pylist()]
            status, faults, text = zip(*found, strict=True) if found else ((), (), ())
            kept = [batch[c] for c in ("conv_id", "call_id", "turn", "depth")]
            yield pa.record_batch(
                [*kept, pa.array(status, pa.string()), pa.array(faults, pa.list_(pa.string())), pa.array(text, pa.string())],
                names=["conv_id", "call_id", "turn", "depth", "status", "problems", "json"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    shape = ", ".join(f"{c} {kinds[c]}" for c in ("conv_id", "call_id", "turn", "depth"))
    return rows.mapInArrow(formatted, f"{shape}, status string, problems array<string>, json string")


def _format(row: dict, schemas: dict[str, dict]) -> tuple[str, list[str], str]:
    whole: dict[str, object] = {"id": row["call_id"]}
    faults: list[str] = []
    if row["answered"]:
        whole["result"] = row["content"]
    if not row["called"]:
        return "uncalled", faults, canonical(whole)
    try:
        arguments = parsed(row["arguments"])
    except ValueError as reason:
        arguments, faults = row["arguments"], [f"$: {reason}"]
    schema = schemas.get(row["name"])
    if schema is None:
        faults.append("unknown tool")
    elif not faults:
        faults += problems(arguments, {"type": "object", **schema})
    whole |= {"name": row["name"], "arguments": arguments}
    return "linked" if row["answered"] else "unanswered", faults, canonical(whole)
