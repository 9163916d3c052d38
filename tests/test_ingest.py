"""Raw envelope classification and typing."""

from __future__ import annotations

import json

import pytest

from clicklake.operators import quality


def _line(message, **envelope):
    # Made-up envelope for the test, in the shape of the raw logs.
    env = {"type": 3, "request_id": "r1", "message": message}
    env.update(envelope)
    return json.dumps(env)


GOOD = {"event_type": "exposure", "logger": {"request_id": "r1"}, "duration": 1500,
        "completion": {"page_attr": {"CategoryID": 7}}, "page": {"extra": {"n": 1}}}

CASES = [
    ("", "empty"),
    ("   \t", "empty"),
    ("{not json", "bad_envelope"),
    ("[1, 2]", "bad_envelope"),
    (json.dumps({"type": 3}), "no_message"),
    (_line(None), "no_message"),
    (_line(7), "bad_payload"),
    (_line("{truncated"), "bad_payload"),
    (_line("[1]"), "bad_payload"),
    (_line(json.dumps(dict(GOOD, duration="7"))), "bad_type"),
    (_line(json.dumps(dict(GOOD, event_type={"x": 1}))), "bad_type"),
    (_line(json.dumps(dict(GOOD, page={"extra": {"ctx": {"ab": [1]}}}))), "bad_type"),
    (_line(json.dumps(dict(GOOD, completion={"login_status": "yes"}))), "bad_type"),
    (_line(json.dumps(GOOD)), "ok"),
    (_line(GOOD), "ok"),
    (_line(json.dumps(dict(GOOD, Event_Type="x", debug_flags={"a": 1}))), "ok"),
]


def test_unwrap_keeps_text_and_compacts_objects(spark):
    df = spark.createDataFrame(
        [(1, '{"message": "{\\"b\\": 1, \\"a\\": 2}"}'), (2, '{"message": {"b": 1, "a": [1, 2]}}'),
         (3, '{"message": 7}'), (4, "nope")],
        "line_no int, line string",
    )
    got = {r.line_no: r.payload for r in quality.unwrap_envelope(df, ["line_no"]).collect()}
    assert got == {1: '{"b": 1, "a": 2}', 2: '{"b":1,"a":[1,2]}', 3: None, 4: None}


def test_field_profile_counts_lines(spark):
    df = spark.createDataFrame(
        [(_line({"a": 1, "b": [{"c": "x"}, {"c": None}]}),), (_line('{"a": 1.5}'),), (_line("[1]"),), (None,)], "line string"
    )
    got = {(r.path, r.json_type): r.lines for r in quality.field_profile(df).collect()}
    assert got == {("a", "integer"): 1, ("a", "decimal"): 1, ("b", "array"): 1, ("b[]", "object"): 1,
                   ("b[].c", "string"): 1, ("b[].c", "null"): 1}


def test_field_profile_follows_any_depth_and_empty_names(spark):
    deep = "x"
    for _ in range(200):
        deep = {"n": deep}
    df = spark.createDataFrame([(_line({"": {"x": True}, "a": [[{"": 2}]], "deep": deep}),)], "line string")
    got = {(r.path, r.json_type) for r in quality.field_profile(df).collect()}
    assert {("", "object"), (".x", "boolean"), ("a", "array"), ("a[]", "array"), ("a[][]", "object"), ("a[][].", "integer")} <= got
    assert (".".join(["deep"] + ["n"] * 200), "string") in got and len(got) == 6 + 201
