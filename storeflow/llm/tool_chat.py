"""Chats with tool calls, written as canonical JSON lines in a valid order.

Results are joined to their calls by identifier.  A call may use another call's result by
naming it in its arguments as "$identifier"; calls are placed after all they use.  Arguments
are checked against the tools' schemas.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import saved

# JSON schema types and the SQL types that parsed JSON values have.
_NUMBER = "(BIGINT|DOUBLE|DECIMAL.*)"
_TYPES = {
    "string": "STRING", "integer": _NUMBER, "number": _NUMBER, "boolean": "BOOLEAN", "null": "VOID",
    "array": "ARRAY.*", "object": "OBJECT.*",
}


def _fits(value: Column, about: Mapping) -> Column:
    """Whether a parsed value has one of a schema's types and, if it lists them, one of its values.

    Numbers count by their value: 2.0 is an integer and equals 2.
    """
    kind, number = F.schema_of_variant(value), F.try_variant_get(value, "$", "double")

    def has(name: str) -> Column:
        right = kind.rlike(f"^{_TYPES[name]}$")
        return right & (number % 1 == 0) if name == "integer" else right

    def equals(wanted: object) -> Column:
        if isinstance(wanted, (int, float)) and not isinstance(wanted, bool):
            return has("number") & (number == float(wanted))
        return F.to_json(value) == json.dumps(wanted, ensure_ascii=False, sort_keys=True, separators=(",", ":"))

    types = about.get("type", list(_TYPES))
    tests = [reduce(Column.__or__, map(has, [types] if isinstance(types, str) else types))]
    if "enum" in about:
        tests.append(reduce(Column.__or__, map(equals, about["enum"]), F.lit(False)))
    return F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def _valid(name: Column, arguments: Column, tools: Mapping[str, Mapping]) -> Column:
    """Whether parsed arguments are an object that fits the tool's schema.

    Looks at required fields, at type and enum of each property, and at unknown fields where
    ``additionalProperties`` is false.  Other keywords are not checked.
    """
    fields = F.coalesce(F.map_keys(F.from_json(F.to_json(arguments), "map<string,string>")),
                        F.array().cast("array<string>"))
    checked = F.lit(False)
    for tool, schema in tools.items():
        wanted, required = schema.get("properties", {}), schema.get("required", ())
        tests = F.schema_of_variant(arguments).startswith("OBJECT")
        for field in required:
            tests &= F.array_contains(fields, field)
        if schema.get("additionalProperties") is False:
            tests &= F.size(F.array_except(fields, F.array(*map(F.lit, wanted)).cast("array<string>"))) == 0
        for field, about in wanted.items():
            value = F.try_variant_get(arguments, f'$["{field}"]', "variant")
            tests &= ~F.array_contains(fields, field) | _fits(value, about)
        checked = F.when(name == tool, tests).otherwise(checked)
    return F.coalesce(checked, F.lit(False))


def _levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """(call, at, level) of every call: ``at`` is the latest turn among the call and all it
    uses, and ``level`` is above that of each call it uses.

    Calls that use nothing are placed first; each pass places those that use placed ones only.
    Calls that use each other in a circle are never placed and keep their turn and no level.
    """
    waiting = uses.select("call").distinct()
    placed = calls.join(waiting, "call", "left_anti").select(
        "call", F.col("turn").alias("at"), F.lit(0).alias("level"))
    open_uses = saved(uses, "chat_uses")
    placed = saved(placed, "chat_levels")
    turns = calls.select("call", "turn")
    while open_uses.take(1):
        found = placed.select(F.col("call").alias("used"), "at", "level")
        ready = open_uses.join(found, "used", "left").groupBy("call").agg(
            F.max("at").alias("at"), (F.max("level") + 1).alias("level"),
            F.bool_and(F.col("level").isNotNull()).alias("ready")).where("ready").drop("ready")
        new = saved(ready.join(turns, "call").select(
            "call", F.greatest("at", "turn").alias("at"), "level"), "chat_levels")
        if not new.take(1):
            break
        open_uses = saved(open_uses.join(new, "call", "left_anti"), "chat_uses")
        placed = placed.union(new)
    stuck = open_uses.select("call").distinct().join(turns, "call").select(
        "call", F.col("turn").alias("at"), F.lit(None).cast("int").alias("level"))
    return placed.union(stuck)


def format_chats(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One row for each message, tool call and tool result, with its place and JSON line.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of id, name and
    arguments, the last as JSON text) and tool_call_id (on results, whose role is "tool").
    ``tools`` maps a tool's name to the JSON schema of its arguments.

    Within a conversation, ordering by (at, step, level, id, part) puts every result behind
    its call and every call behind the results it uses.  ``status`` is "message"; for calls
    "answered", "unanswered", "invalid" (arguments do not fit the schema) or "circular"; and
    for results "linked" or "orphan".  JSON keys are sorted and without spaces.

    Every call and every result has its row.  Where calls of a conversation repeat an
    identifier, results link to the earliest call, and the others are unanswered; where results
    repeat one, those of the earliest turn link, and the others are orphans.  Calls and results
    without an identifier or a conversation link to nothing.  A NULL text is written as null.
    Other columns are not looked at, and an empty table gives an empty one.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = saved(
        messages.select("conv_id", "turn", F.inline("tool_calls").alias("id", "name", "arguments"))
        .withColumn("id", F.coalesce("id", F.lit(""))).withColumn("call", F.monotonically_increasing_id()), "chat_calls")
    results = messages.where("role = 'tool'").select(
        "conv_id", "turn", "text", F.coalesce("tool_call_id", F.lit("")).alias("id"))
    can_link = F.col("conv_id").isNotNull() & (F.col("id") != "")

    # The call that each identifier means.
    named = calls.where(can_link).groupBy("conv_id", "id").agg(
        F.min(F.struct("turn", "call")).alias("first")).select("conv_id", "id", "first.call")
    used = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), 1)))
    uses = calls.select("conv_id", "call", used.alias("id")).join(
        named.withColumnRenamed("call", "used"), ["conv_id", "id"]).select("call", "used")
    levels = saved(_levels(calls, uses), "chat_places")
    answers = results.where(can_link).groupBy("conv_id", "id").agg(F.min(F.struct("turn")).alias("answer"))
    links = saved(named.join(answers, ["conv_id", "id"]).join(levels, "call"), "chat_links")

    parsed = F.try_parse_json("arguments")
    status = (F.when(F.col("level").isNull(), "circular").when(~_valid(F.col("name"), parsed, tools), "invalid")
              .when(F.col("answered"), "answered").otherwise("unanswered"))
    call_rows = calls.join(levels, "call").join(
        links.select("call", F.lit(True).alias("answered")), "call", "left").select(
        "conv_id", "at", F.lit(1).alias("step"), F.coalesce("level", F.lit(0)).alias("level"), "id",
        F.lit(0).alias("part"), status.alias("status"), F.to_json(F.struct(
            F.coalesce(parsed, F.to_variant_object(F.struct("arguments"))).alias("arguments"),
            "id", "name"), {"ignoreNullFields": "false"}).alias("line"))
    # Results that cannot link are spread by their turns and texts instead of sharing one key.
    spread = F.when(can_link, F.lit(0)).otherwise(F.xxhash64("turn", "text"))
    linked = F.col("answer").isNotNull() & F.struct("turn").eqNullSafe(F.col("answer"))
    result_rows = results.withColumn("spread", spread).join(
        links.withColumn("spread", F.lit(0).cast("bigint")), ["conv_id", "id", "spread"], "left").select(
        "conv_id", F.when(linked, F.col("at")).otherwise(F.col("turn")).alias("at"), F.lit(1).alias("step"),
        F.when(linked, F.coalesce("level", F.lit(0))).otherwise(0).alias("level"), "id", F.lit(1).alias("part"),
        F.when(linked, "linked").otherwise("orphan").alias("status"), F.to_json(F.struct(
            F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("id").alias("tool_call_id")),
            {"ignoreNullFields": "false"}).alias("line"))
    plain = messages.where("role IS NULL OR role <> 'tool'").select(
        "conv_id", F.col("turn").alias("at"), F.lit(0).alias("step"), F.lit(0).alias("level"), F.lit("").alias("id"),
        F.lit(0).alias("part"), F.lit("message").alias("status"), F.to_json(F.struct(
            F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("line"))
    return plain.unionByName(call_rows).unionByName(result_rows)
