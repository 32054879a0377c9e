"""Values checked against JSON Schema 2020-12, and canonical JSON (RFC 8785)."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

Json = dict | list | str | int | float | bool | None


def _is_number(v: Json) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _is_count(v: Json) -> bool:
    return _is_number(v) and v >= 0 and v == int(v)


def _names(v: Json) -> bool:
    return isinstance(v, list) and all(isinstance(x, str) for x in v) and len(set(v)) == len(v)


#: What JSON Schema calls the types of parsed JSON. True and False are no numbers, and 2.0 is an integer.
TYPES = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "integer": lambda v: _is_number(v) and v == int(v),
    "number": _is_number,
}
#: Keywords by the form that their values must have.
COUNTS = ("maxLength", "minLength", "maxItems", "minItems", "maxContains", "minContains", "maxProperties", "minProperties")
NUMBERS = ("maximum", "exclusiveMaximum", "minimum", "exclusiveMinimum", "multipleOf")
SCHEMAS = ("additionalProperties", "items", "contains", "propertyNames", "not", "if", "then", "else")
LISTS = ("prefixItems", "allOf", "anyOf", "oneOf")
MAPS = ("properties", "patternProperties", "dependentSchemas", "$defs")
#: Keywords that need more than one place of a value; schemas with them are refused.
UNSUPPORTED = ("unevaluatedItems", "unevaluatedProperties", "$dynamicRef", "$anchor", "$dynamicAnchor")


def check_schema(schema: Json) -> None:
    """ValueError if ``schema`` is none, or has a keyword that is not supported."""
    if isinstance(schema, bool):
        return
    if not isinstance(schema, dict):
        raise ValueError("a schema is an object, true or false")
    kinds = schema.get("type", [])
    ok = {"type": (isinstance(kinds, str) or _names(kinds)) and set([kinds] if isinstance(kinds, str) else kinds) <= set(TYPES),
          "enum": isinstance(schema.get("enum"), list), "required": _names(schema.get("required")),
          "uniqueItems": isinstance(schema.get("uniqueItems"), bool), "pattern": isinstance(schema.get("pattern"), str),
          "$ref": isinstance(schema.get("$ref"), str) and schema.get("$ref", "").startswith("#"),
          "dependentRequired": isinstance(schema.get("dependentRequired"), dict) and all(map(_names, schema["dependentRequired"].values())),
          } | {k: _is_count(schema.get(k)) for k in COUNTS} | {k: _is_number(schema.get(k)) for k in NUMBERS}
    ok |= {k: isinstance(schema.get(k), list) and len(schema[k]) > 0 for k in LISTS} | {k: isinstance(schema.get(k), dict) for k in MAPS}
    ok |= {"multipleOf": ok["multipleOf"] and schema.get("multipleOf", 0) > 0} | dict.fromkeys(UNSUPPORTED, False)
    for keyword in schema:
        if not ok.get(keyword, True):
            raise ValueError(f"{keyword} is not as JSON Schema wants it, or not supported")
    try:
        for pattern in [schema.get("pattern", ""), *schema.get("patternProperties", {})]:
            re.compile(pattern)
    except re.error as error:
        raise ValueError(f"pattern: {error}") from error
    for part in [schema[k] for k in SCHEMAS if k in schema] + [s for k in LISTS for s in schema.get(k, [])] + [
            s for k in MAPS for s in schema.get(k, {}).values()]:
        check_schema(part)


def equal(a: Json, b: Json) -> bool:
    """Equality of JSON values: numbers by value, true is not 1."""
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(equal, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(equal(a[k], b[k]) for k in a)
    return type(a) is type(b) and a == b or _is_number(a) and _is_number(b) and a == b


class Schema:
    """A checked schema. ``free`` says which values are valid everywhere."""

    def __init__(self, root: Json, free: Callable[[Json], bool] = lambda v: False):
        check_schema(root)
        self.root, self.free = root, free

    def fault(self, value: Json) -> str | None:
        """The first place where ``value`` breaks the schema, and how; None if it is valid."""
        return next(self._faults(value, self.root, "$"), None)

    def _valid(self, value: Json, schema: Json) -> bool:
        return next(self._faults(value, schema, "$"), None) is None

    def _target(self, reference: str) -> Json:
        found = self.root
        for piece in reference[1:].split("/")[1:]:
            piece = piece.replace("~1", "/").replace("~0", "~")
            found = found[int(piece)] if isinstance(found, list) else found[piece]
        return found

    def _faults(self, value: Json, schema: Json, path: str) -> Iterator[str]:
        if schema is True or self.free(value):
            return
        if schema is False:
            yield f"{path}: not expected"
            return
        kinds = schema.get("type", [])
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(TYPES[k](value) for k in kinds):
            yield f"{path}: not of type {' or '.join(kinds)}"
        if "enum" in schema and not any(equal(value, x) for x in schema["enum"]) or "const" in schema and not equal(value, schema["const"]):
            yield f"{path}: not an allowed value"
        if "$ref" in schema:
            try:
                target = self._target(schema["$ref"])
            except (KeyError, IndexError, ValueError, TypeError) as error:
                raise ValueError(f"no schema at {schema['$ref']}") from error
            yield from self._faults(value, target, path)
        if _is_number(value):
            yield from self._number_faults(value, schema, path)
        elif isinstance(value, str):
            if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", math.inf):
                yield f"{path}: too short or too long"
            if "pattern" in schema and not re.search(schema["pattern"], value):
                yield f"{path}: does not match the pattern"
        elif isinstance(value, list):
            yield from self._list_faults(value, schema, path)
        elif isinstance(value, dict):
            yield from self._object_faults(value, schema, path)
        for part in schema.get("allOf", []):
            yield from self._faults(value, part, path)
        if "anyOf" in schema and not any(self._valid(value, s) for s in schema["anyOf"]):
            yield f"{path}: fits none of anyOf"
        if "oneOf" in schema and sum(self._valid(value, s) for s in schema["oneOf"]) != 1:
            yield f"{path}: fits none or several of oneOf"
        if "not" in schema and self._valid(value, schema["not"]):
            yield f"{path}: fits what it must not"
        if "if" in schema:
            yield from self._faults(value, schema.get("then" if self._valid(value, schema["if"]) else "else", True), path)

    def _number_faults(self, value: int | float, schema: dict, path: str) -> Iterator[str]:
        if not (schema.get("minimum", value) <= value <= schema.get("maximum", value)
                and schema.get("exclusiveMinimum", -math.inf) < value < schema.get("exclusiveMaximum", math.inf)):
            yield f"{path}: out of range"
        if "multipleOf" in schema:
            times = value / schema["multipleOf"]
            if math.isinf(times) or abs(times - round(times)) > 1e-9 * max(1, abs(times)):
                yield f"{path}: no multiple of {schema['multipleOf']}"

    def _list_faults(self, value: list, schema: dict, path: str) -> Iterator[str]:
        first = schema.get("prefixItems", [])
        for i, item in enumerate(value):
            yield from self._faults(item, first[i] if i < len(first) else schema.get("items", True), f"{path}[{i}]")
        if not schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", math.inf):
            yield f"{path}: too few or too many items"
        if schema.get("uniqueItems") and len({canonical(v) for v in value}) < len(value):
            yield f"{path}: repeated items"
        if "contains" in schema:
            found = sum(self._valid(v, schema["contains"]) for v in value)
            if not schema.get("minContains", 1) <= found <= schema.get("maxContains", math.inf):
                yield f"{path}: too few or too many items of a kind"

    def _object_faults(self, value: dict, schema: dict, path: str) -> Iterator[str]:
        needed = [*schema.get("required", []), *(n for k, names in schema.get("dependentRequired", {}).items() if k in value for n in names)]
        for name in needed:
            if name not in value:
                yield f"{path}.{name}: missing"
        if not schema.get("minProperties", 0) <= len(value) <= schema.get("maxProperties", math.inf):
            yield f"{path}: too few or too many fields"
        for name, item in value.items():
            own = [schema["properties"][name]] if name in schema.get("properties", {}) else []
            own += [s for p, s in schema.get("patternProperties", {}).items() if re.search(p, name)]
            for part in own or [schema.get("additionalProperties", True)]:
                yield from self._faults(item, part, f"{path}.{name}")
            yield from self._faults(name, schema.get("propertyNames", True), f"{path}.{name}")
            if name in schema.get("dependentSchemas", {}):
                yield from self._faults(value, schema["dependentSchemas"][name], path)


@lru_cache(maxsize=10_000)
def read_schema(text: str | None) -> Schema | None:
    """A schema from its text; None if the text is no schema or has unsupported keywords."""
    try:
        return Schema(parsed(text))
    except (ValueError, RecursionError):
        return None


def _number(value: int | float) -> str:
    """A number as JavaScript writes it."""
    try:
        value = float(value)
    except OverflowError:
        value = math.inf
    if math.isinf(value) or math.isnan(value):
        raise ValueError("a number that JSON cannot hold")
    if value == 0:
        return "0"
    mantissa, _, exponent = repr(abs(value)).partition("e")
    whole, _, part = mantissa.partition(".")
    part = "" if part == "0" else part
    point = len(whole) + int(exponent or 0)
    digits = (whole + part).lstrip("0")
    point -= len(whole + part) - len(digits)
    digits = digits.rstrip("0")
    if len(digits) <= point <= 21:
        text = digits.ljust(point, "0")
    elif 0 < point <= 21:
        text = f"{digits[:point]}.{digits[point:]}"
    elif -6 < point <= 0:
        text = "0." + "0" * -point + digits
    else:
        text = digits[0] + ("." + digits[1:] if len(digits) > 1 else "") + f"e{point - 1:+d}"
    return "-" * (value < 0) + text


def canonical(value: Json) -> str:
    """The one text that stands for a JSON value: sorted names, no blanks, fewest escapes.

    ValueError if there is none: a number beyond doubles, or half a character.
    """
    if isinstance(value, dict):
        names = sorted(value, key=lambda k: k.encode("utf-16-be"))
        return "{" + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in names) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if _is_number(value):
        return _number(value)
    text = json.dumps(value, ensure_ascii=False)
    text.encode()
    return text


def _once(pairs: list[tuple[str, Json]]) -> dict[str, Json]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a name is repeated")
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parsed(text: str | None) -> Json:
    """Parsed JSON; ValueError if ``text`` is none, repeats a name in an object, or has no canonical form."""
    if text is None:
        raise ValueError("no JSON")
    value = json.loads(text, object_pairs_hook=_once, parse_constant=_no_constant)
    canonical(value)
    return value
