"""Linking the tool calls of chat conversations to their results.

An assistant message may hold ``{"tool_calls": [{"id", "name", "arguments"}]}``
and a tool message ``{"tool_call_id", "content"}``.  An argument value
``{"$result": id}`` stands for the result of an earlier call.  Everything runs
as DataFrame functions; JSON is read and written as variants, which keep
types and order keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursefit.llm.tables import settled

# Tool -> parameter -> (JSON type, whether it is required).
Tools = dict[str, dict[str, tuple[str, bool]]]

CALLS = "array<struct<id: string, name: string, arguments: variant>>"
PARAMETERS = "array<struct<name: string, type: string, required: boolean>>"
REFERENCE = r'\{"\$result":"((?:[^"\\]|\\.)*)"\}'


def json_type(value: Column) -> Column:
    """The JSON name of a variant's type; whole numbers are integers."""
    shape = F.schema_of_variant(value)
    named = F.when(shape == "BIGINT", "integer")
    for start, name in {"DECIMAL": "number", "DOUBLE": "number", "STRING": "string",
                        "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}.items():
        named = named.when(shape.startswith(start), name)
    return named.otherwise("null")


def argument_errors(tool: Column, arguments: Column, tools: Tools) -> Column:
    """What is wrong with a call's arguments under the schema of its tool; empty if nothing.

    A reference to another call's result fits any type.
    """
    declared = F.lit(None).cast(PARAMETERS)
    for name, parameters in tools.items():
        known = F.array(*[F.struct(F.lit(p), F.lit(t), F.lit(r))
                          for p, (t, r) in parameters.items()]).cast(PARAMETERS)
        declared = F.when(tool == name, known).otherwise(declared)
    given = F.try_variant_get(arguments, "$", "map<string, variant>")

    def misfit(p: Column) -> Column:
        value = F.element_at(given, p["name"])
        kind = json_type(value)
        fits = (kind == p["type"]) | ((kind == "integer") & (p["type"] == "number")) | \
            F.to_json(value).rlike(f"^{REFERENCE}$")
        return F.when(~F.map_contains_key(given, p["name"]),
                      F.when(p["required"], F.concat(F.lit("missing "), p["name"]))
                      ).when(~fits, F.concat(p["name"], F.lit(" is not of type "), p["type"]))

    unknown = F.filter(F.map_keys(given), lambda k: ~F.exists(declared, lambda p: p["name"] == k))
    found = F.concat(F.filter(F.transform(declared, misfit), lambda e: e.isNotNull()),
                     F.transform(F.array_sort(unknown), lambda k: F.concat(F.lit("unknown "), k)))
    return (F.when(declared.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are not an object")))
            .otherwise(found))


def dependency_steps(edges: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): one more than the latest step that a call needs.

    ``edges`` has ``conv_id``, ``call_id`` and ``needs``.  An edge stands for
    the larger of ``least`` and the step of ``needs`` plus ``more``.  Each
    round closes the edges to calls that wait for nothing any more, and leads
    those to a call that waits for one other on to that other.  So rounds grow
    with the logarithm of a chain; only calls that wait for several open ones
    at every link take a round for each.  Calls on or behind a circle never
    close and get a null step.
    """
    edges = settled(edges.distinct().select(
        "*", F.lit(1).cast("long").alias("more"), F.lit(0).cast("long").alias("least"),
        F.lit(None).cast("long").alias("step")))
    is_open = F.col("step").isNull()
    done, only, more = F.coalesce("done", F.lit(0)), F.col("only"), F.col("more")
    while True:
        calls = edges.groupBy("conv_id", F.col("call_id").alias("needs")).agg(
            F.count_if(is_open).alias("open"), F.max("step").alias("done"),
            F.max(F.when(is_open, F.struct("needs", "more", "least"))).alias("only"))
        closes = is_open & (F.coalesce("open", F.lit(0)) == 0)
        leads_on = is_open & (F.col("open") == 1)
        moved = settled(edges.join(calls, ["conv_id", "needs"], "left").select(
            "conv_id", "call_id", F.when(leads_on, only["needs"]).otherwise(F.col("needs"))
            .alias("needs"),
            # Around a circle the sum would double for ever.
            F.when(leads_on, F.least(more + only["more"], F.lit(1 << 31))).otherwise(more)
            .alias("more"),
            F.when(leads_on, F.greatest("least", done + more, only["least"] + more))
            .otherwise(F.col("least")).alias("least"),
            F.when(closes, F.greatest("least", done + more)).otherwise(F.col("step"))
            .alias("step"), closes.alias("closed")))
        edges = moved.drop("closed")
        if not moved.where("closed").limit(1).count():
            return edges.groupBy("conv_id", "call_id").agg(
                F.when(F.count("step") == F.count("*"), F.max("step")).cast("int").alias("step"))


def link_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """One row per tool call with its step, its errors and its canonical JSON.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Calls and results meet
    by conversation and id; of repeated results the earliest is taken.
    Sorting a conversation by ``step``, ``turn`` and ``slot`` puts every call
    after those whose results it uses.  Canonical JSON has sorted keys and no
    spaces.  Calls that repeat an id, have none, wait for a call that does not
    exist or wait in a circle are returned with that error, and so are results
    without a call, under a null ``turn``.  Messages that are not such JSON
    hold no calls.
    """
    body = F.try_parse_json("text")
    calls = (messages.where("role = 'assistant'")
             .select("conv_id", "turn", F.posexplode(F.try_variant_get(
                 body, "$.tool_calls", CALLS)).alias("slot", "call"))
             .select("conv_id", "turn", "slot", F.col("call.id").alias("call_id"),
                     F.col("call.name").alias("tool"),
                     # Arguments come as an object or as its JSON text.
                     F.to_json(F.coalesce(
                         F.try_parse_json(F.try_variant_get("call.arguments", "$", "string")),
                         F.col("call.arguments"))).alias("arguments")))
    calls = settled(calls)
    results = (messages.where("role = 'tool'")
               .select("conv_id", "turn", F.try_variant_get(body, "$.tool_call_id", "string")
                       .alias("call_id"),
                       F.to_json(F.try_variant_get(body, "$.content", "variant")).alias("result"))
               .where("call_id is not null")
               .groupBy("conv_id", "call_id")
               .agg(F.min(F.struct("turn", "result"))["result"].alias("result"),
                    F.lit(True).alias("answered")))
    first = (calls.where("call_id is not null").groupBy("conv_id", "call_id")
             .agg(F.min(F.struct("turn", "slot")).alias("first")))
    needs = (calls.select("conv_id", "call_id", F.explode(F.regexp_extract_all(
        "arguments", F.lit(REFERENCE), 1)).alias("needs")).distinct())
    known = first.select("conv_id", F.col("call_id").alias("needs"), F.lit(True).alias("known"))
    needs = settled(needs.join(known, ["conv_id", "needs"], "left"))
    steps = dependency_steps(needs.where("known").select("conv_id", "call_id", "needs"))
    lost = needs.where("known is null").groupBy("conv_id", "call_id").agg(
        F.array_sort(F.collect_set("needs")).alias("lost"))

    keys = ["conv_id", "call_id"]
    linked = (calls.join(first, keys, "left").join(lost, keys, "left")
              .join(steps.withColumn("waits", F.lit(True)), keys, "left")
              .join(results, keys, "full"))
    is_call = F.col("slot").isNotNull()
    arguments = F.try_parse_json("arguments")
    repeated = F.struct("turn", "slot") != F.col("first")
    problems = F.filter(F.array(
        F.when(~is_call, "no call"),
        F.when(is_call & F.col("call_id").isNull(), "no id"),
        F.when(is_call & repeated, "repeated id"),
        F.when(is_call & F.col("answered").isNull(), "no result"),
        F.when(F.col("lost").isNotNull(),
               F.concat(F.lit("unknown reference "), F.array_join("lost", ", "))),
        F.when(F.col("waits") & F.col("step").isNull(), "circular reference"),
    ), lambda e: e.isNotNull())
    errors = F.concat(problems, F.when(is_call, argument_errors(F.col("tool"), arguments, tools))
                      .otherwise(F.array().cast("array<string>")))
    line = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"),
                              F.col("tool").alias("name"),
                              F.try_parse_json("result").alias("result")))
    return linked.select(
        "conv_id", F.when(~F.coalesce("waits", F.lit(False)), 0).otherwise(F.col("step"))
        .alias("step"), "turn", "slot", "call_id", "tool", (F.size(errors) == 0).alias("is_valid"),
        errors.alias("errors"), line.alias("json"))
