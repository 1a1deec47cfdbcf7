"""Tool chats: linking, order, validation and canonical JSON, on made-up turns."""

from __future__ import annotations

import json

import pytest

from storeflow.llm.tool_chat import format_chats

TOOLS = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
SCHEMA = ("conv_id bigint, turn bigint, role string, text string, "
          "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")


def test_chats_are_linked_and_ordered(spark):
    rows = [
        (1, 0, "user", "hi", None, None),
        # "b" uses the result of "a", which is only called later.
        (1, 1, "assistant", None, [("b", "find", '{"q": "$a", "n": 2}')], None),
        (1, 2, "assistant", "x", [("a", "find", '{ "q":"é"}'), ("c", "find", '{"n":"2"}'), ("d", "find", "no json")], None),
        (1, 3, "tool", "found a", None, "a"), (1, 3, "tool", "found a", None, "a"),
        (1, 4, "tool", "found b", None, "b"), (1, 5, "tool", "lost", None, "zz"), (1, 6, "tool", None, None, None),
        (2, 0, "assistant", "", [("p", "find", '{"q":"$r"}'), ("r", "find", '{"q":"$p"}')], None),
        (None, None, None, None, None, None),
    ]
    found = format_chats(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()
    own = sorted((r for r in found if r.conv_id == 1), key=lambda r: (r.at, r.step, r.level, r.id, r.part))
    places = [(r.id, r.part) for r in own if r.step]
    assert places.index(("a", 0)) < places.index(("a", 1)) < places.index(("b", 0)) < places.index(("b", 1))
    status = {(r.id, r.part): r.status for r in own if r.step}
    assert status == {("a", 0): "answered", ("a", 1): "linked", ("b", 0): "answered", ("b", 1): "linked",
                      ("c", 0): "invalid", ("d", 0): "invalid", ("zz", 1): "orphan", ("", 1): "orphan"}
    assert {r.status for r in found if r.conv_id == 2 and r.step} == {"circular"}
    for r in found:
        assert r.line == json.dumps(json.loads(r.line), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_missing_and_repeated_identifiers_lose_no_rows(spark):
    def find(i, q):
        return (i, "find", json.dumps({"q": q}))

    # Made-up turns.
    rows = [
        (1, 0, "assistant", None, [find(None, "p"), find(None, "q"), find("a", "r")], None),
        (1, 1, "tool", "one", None, "a"), (1, 1, "tool", "lost 1", None, None), (1, 1, "tool", "lost 2", None, None),
        (1, 2, "assistant", None, [find("a", "s"), find(None, "$a")], None), (1, 3, "tool", "two", None, "a"),
        (None, 0, "assistant", None, [find("a", "t")], None), (None, 1, "tool", "three", None, "a"),
        (2, None, "assistant", None, [find("a", "u")], None), (2, None, "tool", "four", None, "a"),
    ]
    found = format_chats(spark.createDataFrame(rows, SCHEMA), TOOLS).where("step = 1").collect()
    lines = [(r, json.loads(r.line)) for r in found]
    assert sorted((x["arguments"]["q"], r.status) for r, x in lines if r.part == 0) == [
        ("$a", "unanswered"), ("p", "unanswered"), ("q", "unanswered"), ("r", "answered"), ("s", "unanswered"),
        ("t", "unanswered"), ("u", "answered")]
    assert sorted((x["content"], r.status) for r, x in lines if r.part == 1) == [
        ("four", "linked"), ("lost 1", "orphan"), ("lost 2", "orphan"), ("one", "linked"), ("three", "orphan"),
        ("two", "orphan")]


@pytest.mark.parametrize("about, fits, fails", [
    ({"type": "integer"}, ["2", "2.0", "-3e2"], ["2.5", '"2"', "null", "true"]),
    ({"type": "number"}, ["2", "2.5", "0"], ['"2"', "[]"]),
    ({"type": ["integer", "null"]}, ["null", "7"], ['"x"', "0.1"]),
    ({"enum": ["a", 2, None, [1]]}, ['"a"', "2", "2.0", "null", "[1]"], ['"b"', "3", '"2"']),
    ({"type": "string", "enum": ["é"]}, ['"é"'], ['"e"', "1"]),
    ({}, ["1", '"x"', "null", "{}", "[]", "false"], []),
    ({"type": ["object", "array", "boolean"]}, ["{}", '[{"a":1}]', "true"], ["1"]),
])
def test_arguments_are_checked_against_schemas(spark, about, fits, fails):
    tools = {"strict": {"properties": {"v": about}, "required": ["v"], "additionalProperties": False},
             "open": {"properties": {"v": about}}}
    calls = [("strict", f'{{"v":{v}}}', v in fits) for v in fits + fails]
    calls += [("strict", "{}", False), ("open", "{}", True), ("open", '{"w":1}', True), ("open", "[]", False),
              ("strict", f'{{"v":{fits[0]},"w":1}}', False), ("unknown", "{}", False)]
    rows = [(1, i, "assistant", None, [(str(i), name, text)], None) for i, (name, text, _) in enumerate(calls)]
    found = {int(r.id): r.status for r in format_chats(spark.createDataFrame(rows, SCHEMA), tools).where(
        "step = 1").collect()}
    assert [found[i] == "unanswered" for i in range(len(calls))] == [ok for *_, ok in calls]


def test_no_messages(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA), TOOLS).collect() == []
