"""Linking of tool calls; the conversations are made up for the tests."""

from __future__ import annotations

import functools
import json
import random

import pytest

from pursefit.llm import tool_calls
from pursefit.llm.tool_calls import dependency_steps, link_tool_calls

TOOLS = {"add": {"a": ("number", True), "b": ("integer", False)},
         "note": {"text": ("string", True), "tags": ("array", False)}, "ping": {}}


def call(turn, *calls, conv=1):
    return conv, turn, "assistant", json.dumps({"tool_calls": [
        {"id": i, "name": n, "arguments": a} for i, n, a in calls]})


def result(turn, call_id, content, conv=1):
    return conv, turn, "tool", json.dumps({"tool_call_id": call_id, "content": content})


def linked(spark, rows):
    df = spark.createDataFrame([(*r, 0, "x") for r in rows],
                               "conv_id long, turn long, role string, text string, "
                               "step int, errors string")
    return {(r["conv_id"], r["turn"], r["slot"], r["call_id"]): r
            for r in link_tool_calls(df, TOOLS).collect()}


def test_calls_are_ordered_after_the_results_they_use(spark):
    rows = linked(spark, [
        call(0, ("c3", "add", {"a": {"$result": "c2"}, "b": {"$result": "c1"}}),
             ("c1", "add", {"b": 2, "a": 1.5})),
        call(2, ("c2", "add", '{"a": {"$result": "c1"}}')),
        result(3, "c1", {"z": 1, "a": [True, None]}), result(4, "c2", "5"), result(5, "c3", 7),
        result(6, "c3", 8), call(0, ("c1", "ping", {}), conv=2)])
    steps = {k[3]: r["step"] for k, r in rows.items() if k[0] == 1}
    assert steps == {"c1": 0, "c2": 1, "c3": 2}
    assert all(r["is_valid"] for k, r in rows.items() if k[0] == 1)
    assert rows[1, 0, 1, "c1"]["json"] == \
        '{"arguments":{"a":1.5,"b":2},"id":"c1","name":"add","result":{"a":[true,null],"z":1}}'
    assert json.loads(rows[1, 2, 0, "c2"]["json"])["result"] == "5"
    assert json.loads(rows[1, 0, 0, "c3"]["json"])["result"] == 7
    assert rows[2, 0, 0, "c1"]["errors"] == ["no result"]


@pytest.mark.parametrize(("tool", "arguments", "errors"), [
    ("add", {}, ["missing a"]),
    ("add", {"a": "1", "b": 1.5}, ["a is not of type number", "b is not of type integer"]),
    ("add", {"a": 1, "d": 1, "c": None}, ["unknown c", "unknown d"]),
    ("note", {"text": None, "tags": []}, ["text is not of type string"]),
    ("note", "{broken", ["arguments are not an object"]),
    ("note", [1], ["arguments are not an object"]),
    ("other", {}, ["unknown tool"]), (None, {}, ["unknown tool"]), ("ping", {}, [])])
def test_arguments_are_checked(spark, tool, arguments, errors):
    rows = linked(spark, [call(0, ("c", tool, arguments)), result(1, "c", "ok")])
    assert rows[1, 0, 0, "c"]["errors"] == errors


def test_odd_messages(spark):
    rows = linked(spark, [
        call(0, ("a", "add", {"a": {"$result": "b"}}), ("b", "add", {"a": {"$result": "a"}}),
             ("d", "add", {"a": {"$result": "a"}}), ("e", "add", {"a": {"$result": "zz"}})),
        call(1, ("f", "ping", {}), ("f", "ping", {}), (None, "ping", {})),
        result(2, "lonely", 1), *[result(3, i, 0) for i in "abdef"],
        (1, 4, "assistant", None), (1, 5, "assistant", "plain words"), (1, 6, None, ""),
        (None, 7, "tool", "{}"), (1, 8, "assistant", '{"tool_calls": 5}')])
    errors = {k[1:]: r["errors"] for k, r in rows.items()}
    assert errors == {
        (0, 0, "a"): ["circular reference"], (0, 1, "b"): ["circular reference"],
        (0, 2, "d"): ["circular reference"], (0, 3, "e"): ["unknown reference zz"],
        (1, 0, "f"): [], (1, 1, "f"): ["repeated id"], (1, 2, None): ["no id", "no result"],
        (None, None, "lonely"): ["no call"]}
    assert linked(spark, []) == {}


def test_steps_of_long_chains_take_few_rounds(spark, monkeypatch):
    rng = random.Random(4)
    needs = {(1, i): {i - 1} for i in range(1, 200)}
    needs |= {(2, i): {rng.randrange(i) for _ in range(rng.choice([1, 1, 1, 2]))}
              for i in range(1, 60)}
    circle = {(3, 0): {2}, (3, 1): {0}, (3, 2): {1}, (3, 3): {2, 4}, (3, 5): {4}}

    @functools.cache
    def step(key):
        return 1 + max(step((key[0], n)) for n in needs[key]) if key in needs else 0

    expected = {key: step(key) for key in needs} | dict.fromkeys(circle) | {(3, 5): 1}
    rounds = []
    settled = tool_calls.settled
    monkeypatch.setattr(tool_calls, "settled", lambda df: rounds.append(1) or settled(df))
    edges = spark.createDataFrame(
        [(c, str(i), str(n)) for (c, i), ns in (needs | circle).items() for n in ns],
        "conv_id long, call_id string, needs string")
    got = {(r["conv_id"], int(r["call_id"])): r["step"] for r in dependency_steps(edges).collect()}
    assert got == expected
    assert len(rounds) < 20
