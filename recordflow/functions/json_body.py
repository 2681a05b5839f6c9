"""Strict parsing of JSON message bodies as sent to ``POST /messages``, each body once.

A body is accepted as an object only when it is exactly one JSON object in
strict syntax: double-quoted names and strings, no comments, no trailing
content.  Of a repeated name the last value counts.

Each message field is of one kind:

- absent: the name is not in the object
- null: JSON null
- string (including ``""`` and ``"null"``)
- scalar: a number or boolean, whose JSON text as written becomes the value
- nested: an object or array, which never yields a value

Half of a surrogate pair in an escaped string becomes U+FFFD.  A body nested
deeper than Python's parser goes, about a thousand levels, counts as no object.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.session import ship_by_value

MESSAGE_FIELDS = ("id", "from", "to", "text")

ABSENT = "absent"
JSON_NULL = "null"
STRING = "string"
SCALAR = "scalar"
NESTED = "nested"


class _Number(str):
    """A number as it was written."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parsed(decoder: json.JSONDecoder, body: str | None) -> dict | None:
    try:
        found = decoder.decode(body) if body else None
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _field(found: dict, name: str) -> tuple[str, str | None]:
    """(kind, value) of a field."""
    if name not in found:
        return ABSENT, None
    value = found[name]
    if value is None:
        return JSON_NULL, None
    if isinstance(value, (dict, list)):
        return NESTED, None
    if isinstance(value, bool):
        return SCALAR, "true" if value else "false"
    if isinstance(value, _Number):
        return SCALAR, str(value)
    try:
        value.encode()
    except UnicodeEncodeError:
        value = value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return STRING, value


def parse_bodies(bodies: pa.Array) -> pa.Array:
    """Struct(is_object, id, from, to, text, error_field, kinds) of every body; kinds are in the order of the fields."""
    decoder = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    columns: list[list] = [[] for _ in range(len(MESSAGE_FIELDS) + 3)]
    for body in bodies.to_pylist():
        found = _parsed(decoder, body)
        fields = [_field(found, name) for name in MESSAGE_FIELDS] if found is not None else [(None, None)] * len(MESSAGE_FIELDS)
        error = "body" if found is None else next((name for name, (_, value) in zip(MESSAGE_FIELDS, fields) if value is None), None)
        for column, value in zip(columns, [found is not None, *(value for _, value in fields), error, [kind for kind, _ in fields]]):
            column.append(value)
    types = [pa.bool_(), *[pa.string()] * (len(MESSAGE_FIELDS) + 1), pa.list_(pa.string())]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["is_object", *MESSAGE_FIELDS, "error_field", "kinds"])


def parse_message(body: Column) -> Column:
    """Struct(is_object, id, from, to, text, error_field, kinds) of a message body.

    Fields that are absent, JSON null, objects or arrays are null.  error_field
    is 'body' when the body is not one strict JSON object, otherwise the first
    of id, from, to, text that is null; null when the message is valid.
    """
    ship_by_value()

    def parse(bodies: pa.Array) -> pa.Array:
        return parse_bodies(bodies)

    fields = ", ".join(f"`{name}`: string" for name in MESSAGE_FIELDS)
    return F.arrow_udf(parse, f"struct<is_object: boolean, {fields}, error_field: string, kinds: array<string>>")(body)
