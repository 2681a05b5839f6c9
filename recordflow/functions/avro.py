"""Framed Avro values as Spark column expressions.

A framed value is byte ``0x00``, a 4-byte big-endian schema id, then the Avro
binary body of a flat record.  The body holds the writer schema's fields in
order: a string is a zigzag-varint byte length followed by UTF-8 bytes, an int
or long is a zigzag varint, a boolean is one byte 0 or 1.

Values are decoded in Arrow batches, all rows of a schema at once; the plan has
one step however many schemas are registered.  Encoding is built from built-in
expressions.  Schemas come from the registry table.

Status of a decoded value, in the order the checks apply:

``bad_magic``       shorter than 5 bytes or first byte not 0
``unknown_schema``  the id is not registered under the subject
``bad_body``        a field does not decode (truncated, negative length,
                    invalid UTF-8, boolean byte other than 0/1, int overflow)
                    or bytes are left over
``missing_field``   the writer schema lacks a reader field
``ok``              every reader field is set, matched by name
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.frames import decode_column
from recordflow.session import ship_by_value

SUPPORTED_TYPES = ("string", "int", "long", "boolean")

# Spark types of the supported Avro primitive types.
SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "boolean": T.BooleanType()}


@dataclass(frozen=True)
class RecordSchema:
    """A flat Avro record schema as registered under a subject."""

    schema_id: int
    subject: str
    name: str
    fields: tuple[tuple[str, str], ...]

    @staticmethod
    def parse(schema_id: int, subject: str, schema_json: str) -> RecordSchema:
        doc = json.loads(schema_json)
        if not isinstance(doc, dict) or doc.get("type") != "record":
            raise ValueError(f"schema {schema_id} is not a record schema")
        fields = []
        for f in doc.get("fields", []):
            t = f.get("type")
            if t not in SUPPORTED_TYPES:
                raise ValueError(f"schema {schema_id}: field {f.get('name')!r} has unsupported type {t!r}")
            fields.append((f["name"], t))
        return RecordSchema(int(schema_id), subject, doc.get("name", ""), tuple(fields))


def _byte_at(value: Column, pos: Column) -> Column:
    """Unsigned byte at 1-based position ``pos``; null past the end."""
    return F.conv(F.hex(value.substr(pos, F.lit(1))), 16, 10).cast("bigint")


def _zigzag_encode(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _signed_int32(unsigned: Column) -> Column:
    return F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")


def header_ok(value: Column) -> Column:
    """The value is at least 5 bytes long and starts with byte 0."""
    return (F.length(value) >= 5) & (_byte_at(value, F.lit(1)) == 0)


def header_schema_id(value: Column) -> Column:
    """The 4-byte big-endian schema id after the magic byte, as a signed INT; null for a bad header."""
    unsigned = F.conv(F.hex(value.substr(2, 4)), 16, 10).cast("bigint")
    return F.when(header_ok(value), _signed_int32(unsigned))


def decode_frames(
    df: DataFrame,
    schemas: list[RecordSchema],
    reader_fields: list[tuple[str, str]],
    value_col: str = "value",
    status_col: str = "status",
    schema_id_col: str = "schema_id",
) -> DataFrame:
    """Decode framed Avro values written under any of ``schemas`` into ``reader_fields``.

    Adds ``schema_id`` (INT, null for a bad header), ``status`` (null for a null
    value) and one column per reader field, set only when status is ``ok``.
    Writer fields are matched to reader fields by name; extra writer fields are
    skipped, and an int writer field may fill a long reader field.  Existing
    columns of these names are replaced.
    """
    if not schemas:
        raise ValueError("no writer schemas registered for this subject")
    writers = {s.schema_id: s.fields for s in schemas}
    added = [status_col, schema_id_col, *[name for name, _ in reader_fields]]
    kept = [f for f in df.schema if f.name == value_col or f.name not in added]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, ids, fields = decode_column(batch[value_col], writers, reader_fields)
            yield pa.RecordBatch.from_arrays([*batch.columns, status, ids, *fields], names=[*[f.name for f in kept], *added])

    out = T.StructType([T.StructField(f.name, f.dataType) for f in kept]).add(status_col, T.StringType()).add(schema_id_col, T.IntegerType())
    for name, kind in reader_fields:
        out = out.add(name, SPARK_TYPES[kind])
    ship_by_value()
    return df.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(decode, out)


def varint(n: Column) -> Column:
    """Unsigned varint bytes of a BIGINT bit pattern (7 bits per byte, low group first)."""
    n = n.cast("bigint")
    parts = []
    for k in range(10):
        group = F.shiftrightunsigned(n, 7 * k).bitwiseAND(F.lit(127))
        more = F.shiftrightunsigned(n, 7 * (k + 1)) != 0 if k < 9 else F.lit(False)
        byte = F.when(more, group.bitwiseOR(F.lit(128))).otherwise(group)
        present = F.lit(True) if k == 0 else F.shiftrightunsigned(n, 7 * k) != 0
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")))
    return F.unhex(F.concat_ws("", *parts))


def encode_field(col: Column, avro_type: str) -> Column:
    """Avro binary encoding of one value of ``avro_type``."""
    if avro_type == "string":
        data = F.encode(col, "UTF-8")
        return F.concat(varint(_zigzag_encode(F.octet_length(data))), data)
    if avro_type in ("int", "long"):
        return varint(_zigzag_encode(col))
    if avro_type == "boolean":
        return F.when(col, F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))
    raise ValueError(f"unsupported Avro type {avro_type!r}")


def frame_header(schema_id: int) -> Column:
    """Magic byte 0 and the 4-byte big-endian schema id."""
    return F.unhex(F.lit("00" + format(schema_id & 0xFFFFFFFF, "08X")))


def encode_frame(schema: RecordSchema, columns: dict[str, Column]) -> Column:
    """A framed Avro value of ``schema`` built from one column per field.

    Null when any field is null, since every field of the record is required.
    """
    parts = [frame_header(schema.schema_id)]
    for name, avro_type in schema.fields:
        if name not in columns:
            raise ValueError(f"no column for field {name!r} of schema {schema.schema_id}")
        parts.append(encode_field(columns[name], avro_type))
    return F.concat(*parts)


def long_be(col: Column) -> Column:
    """A BIGINT as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(col.cast("bigint")), 16, "0"))


def from_long_be(col: Column) -> Column:
    """8 big-endian bytes back to a BIGINT."""
    return F.conv(F.hex(col), 16, -10).cast("bigint")
