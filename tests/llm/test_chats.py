"""Canonical JSON, JSON Schema, tool calls of chats and long chains of calls. The chats are made up."""

import json
import os
import tracemalloc

import pyarrow as pa
import pytest

from vellum.llm import tool_calls
from vellum.llm.json_schema import canonical, parsed, read_schema
from vellum.session import materialize


@pytest.mark.parametrize("text, form", [
    ("[0, -0.0, 1.0, 1e21, 123456789012345678901, 1e20, 1e-6, 1e-7, -1.5e-9, 5e-324, 0.1, 1e23, 100, 333333333.33333329]",
     "[0,0,1,1e+21,123456789012345680000,100000000000000000000,0.000001,1e-7,-1.5e-9,5e-324,0.1,1e+23,100,333333333.3333333]"),
    (' {"b": "\\u00e9\\u001F\\/\\n", "a": {"2": null, "10": true}} ', '{"a":{"10":true,"2":null},"b":"é\\u001f/\\n"}'),
    ('{"\\ud83d\\ude00": 1, "\\ufb33": 2}', '{"\U0001f600":1,"\ufb33":2}'),
])
def test_canonical_json(text, form):
    assert canonical(parsed(text)) == form


@pytest.mark.parametrize("text", [None, "", "{", "{} x", '{"a":1,"a":1}', "[NaN]", "1e999", '"\\ud800"', "9" * 400, "'a'"])
def test_texts_without_canonical_form(text):
    with pytest.raises(ValueError):
        parsed(text)


@pytest.mark.parametrize("schema, good, bad", [
    ({"type": ["integer", "null"]}, [1, 2.0, None], [1.5, True, "1"]),
    ({"enum": [1, {"a": [1]}]}, [1.0, {"a": [1.0]}], [True, {"a": [True]}, "1"]),
    ({"const": "x"}, ["x"], ["y"]),
    ({"exclusiveMinimum": 1, "maximum": 3, "multipleOf": 0.1}, [1.1, 3, "text"], [1, 3.1, 1.25]),
    ({"minLength": 1, "maxLength": 2, "pattern": "b"}, ["ab", 5], ["", "abc", "aa"]),
    ({"prefixItems": [{"type": "string"}], "items": {"type": "integer"}, "minItems": 1, "uniqueItems": True},
     [["a"], ["a", 1, 2]], [[], [1], ["a", "b"], ["a", 1, 1.0]]),
    ({"contains": {"type": "null"}, "maxContains": 1}, [[None, 1]], [[], [1], [None, None]]),
    ({"properties": {"a": {"type": "integer"}}, "patternProperties": {"^x": False}, "additionalProperties": {"type": "string"},
      "required": ["a"], "propertyNames": {"maxLength": 2}, "maxProperties": 2},
     [{"a": 1}, {"a": 1, "b": "s"}], [{}, {"a": "s"}, {"a": 1, "b": 1}, {"a": 1, "xy": "s"}, {"a": 1, "abc": "s"}, {"a": 1, "b": "", "c": ""}]),
    ({"dependentRequired": {"a": ["b"]}, "dependentSchemas": {"c": {"minProperties": 2}}}, [{"a": 1, "b": 1}, {}], [{"a": 1}, {"c": 1}]),
    ({"allOf": [{"minimum": 1}], "anyOf": [{"maximum": 2}, {"minimum": 5}], "oneOf": [{"multipleOf": 2}, {"multipleOf": 3}], "not": {"const": 8}},
     [2, 9, 10], [0, 4, 6, 7, 8]),
    ({"if": {"type": "string"}, "then": {"minLength": 2}, "else": {"type": "null"}}, ["ab", None], ["a", 1]),
    ({"$defs": {"a/b": {"items": {"$ref": "#"}, "type": "array"}}, "$ref": "#/$defs/a~1b"}, [[], [[[]]]], [1, [[1]]]),
])
def test_schemas(schema, good, bad):
    known = read_schema(json.dumps(schema))
    assert [known.fault(v) for v in good] == [None] * len(good)
    assert all(known.fault(v) for v in bad)


@pytest.mark.parametrize("text", [None, "", "5", '{"type":"text"}', '{"type":5}', '{"required":"a"}', '{"minimum":"1"}', '{"pattern":"("}',
                                  '{"properties":{"a":3}}', '{"anyOf":[]}', '{"maxLength":-1}', '{"unevaluatedItems":false}'])
def test_texts_that_are_no_schema(text):
    assert read_schema(text) is None


def test_steps_of_a_long_chain_take_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(tool_calls, "materialize", lambda df, name: (passes.append(name), materialize(df, name))[1])
    uses = lambda *ids: json.dumps([{"$result": i} for i in ids])
    calls = [(1, str(i), uses(str(i - 1)) if i else "{}") for i in range(300)]
    calls += [(1, "fork", uses("7", "250", "299")), (1, "after", uses("fork")), (2, "a", uses("c")), (2, "b", uses("a")), (2, "c", uses("b")),
              (2, "d", uses("a", "e")), (2, "e", uses("gone"))]
    steps = tool_calls.call_steps(spark.createDataFrame(calls, "conv_id long, call_id string, arguments string")).collect()
    assert {(r["conv_id"], r["call_id"]): r["step"] for r in steps} == {(1, str(i)): i for i in range(300)} | {
        (1, "fork"): 300, (1, "after"): 301, (2, "e"): 0}
    assert passes.count("ready") <= 13
