"""Vectorised decoding of framed Avro records, one Arrow batch at a time.

All rows of a batch that share a writer schema are read together, field by
field: varints of every row at once, then the bytes of every string.  Nothing
here depends on how many schemas a subject has, except a dictionary from id to
schema.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

OK = "ok"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
MISSING_FIELD = "missing_field"
STATUSES = [OK, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY, MISSING_FIELD]

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_()}

# Longest varint of each type, in bytes.
_VARINT_BYTES = {"int": 5, "long": 10, "string": 10}


def _varints(data: np.ndarray, at: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(unsigned value, position after it, whether it is whole) of the varint at each position."""
    value, after, whole = np.zeros(len(at), np.uint64), at.copy(), np.zeros(len(at), bool)
    rows = np.arange(len(at))
    for k in range(most):
        rows = rows[after[rows] < ends[rows]]
        byte = data[after[rows]]
        value[rows] |= (byte & 127).astype(np.uint64) << np.uint64(7 * k)
        after[rows] += 1
        whole[rows[byte < 128]] = True
        rows = rows[byte >= 128]
    return value, after, whole


def _signed(value: np.ndarray) -> np.ndarray:
    """Zigzag values as signed numbers."""
    return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)


def _strings(data: bytes, starts: np.ndarray, ends: np.ndarray, good: np.ndarray) -> tuple[list, np.ndarray]:
    """Texts between positions, and which rows are good and valid UTF-8."""
    out, good = [None] * len(starts), good.copy()
    for row in np.flatnonzero(good).tolist():
        try:
            out[row] = data[starts[row] : ends[row]].decode()
        except UnicodeDecodeError:
            good[row] = False
    return out, good


def decode_column(column: pa.Array, schemas: dict[int, tuple], reader_fields: list[tuple[str, str]]) -> tuple[pa.Array, pa.Array, list[pa.Array]]:
    """(status, schema id, reader fields) of a binary column of framed values.

    `schemas` maps an id to the writer's (name, type) pairs.  Fields are set
    only where the status is ok; a null value has no status.
    """
    size, missing = len(column), column.is_null().to_numpy(zero_copy_only=False)
    if not size:
        return pa.array([], pa.string()), pa.array([], pa.int32()), [pa.array([], ARROW_TYPES[kind]) for _, kind in reader_fields]
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + size + 1]
    raw = column.buffers()[2].to_pybytes() if column.buffers()[2] else b""
    data, begin, ends = np.frombuffer(raw, np.uint8), offsets[:-1], offsets[1:]

    ids = np.zeros(size, np.int64)
    framed = np.flatnonzero(ends - begin >= 5)
    framed = framed[data[begin[framed]] == 0]
    for k in range(1, 5):
        ids[framed] = ids[framed] << 8 | data[begin[framed] + k]
    ids = ids.astype(np.uint32).view(np.int32)
    has_id = np.zeros(size, bool)
    has_id[framed] = True

    status = np.full(size, STATUSES.index(BAD_MAGIC))
    status[framed] = STATUSES.index(UNKNOWN_SCHEMA)
    found = {name: np.full(size, None, object) for name, _ in reader_fields}
    for schema_id in np.unique(ids[framed]).tolist():
        if schema_id not in schemas:
            continue
        rows = framed[ids[framed] == schema_id]
        good, at, end = np.ones(len(rows), bool), begin[rows] + 5, ends[rows]
        fields = {}
        for name, kind in schemas[schema_id]:
            if kind == "boolean":
                there = at < end
                byte = np.full(len(rows), 2, np.uint8)
                byte[there] = data[at[there]]
                good &= byte < 2
                fields[name] = kind, byte == 1
                at = at + 1
                continue
            value, after, whole = _varints(data, at, end, _VARINT_BYTES[kind])
            number = _signed(value)
            good &= whole
            if kind == "string":
                good &= (number >= 0) & (number <= end - after)
                stop = np.where(good, after + number, after)
                texts, good = _strings(raw, after, stop, good)
                fields[name], at = (kind, texts), stop
            else:
                if kind == "int":
                    good &= value < np.uint64(1 << 32)
                fields[name], at = (kind, number), after
        good &= at == end
        complete = all(name in fields and can_read(fields[name][0], kind) for name, kind in reader_fields)
        status[rows] = np.where(good, STATUSES.index(OK if complete else MISSING_FIELD), STATUSES.index(BAD_BODY))
        if complete:
            for name, _ in reader_fields:
                values = np.empty(len(rows), object)
                values[:] = fields[name][1] if isinstance(fields[name][1], list) else fields[name][1].tolist()
                found[name][rows[good]] = values[good]
    return (
        pa.array(STATUSES).take(pa.array(status, mask=missing)),
        pa.array(ids, pa.int32(), mask=~has_id),
        [pa.array(found[name], ARROW_TYPES[kind]) for name, kind in reader_fields],
    )


def can_read(writer: str, reader: str) -> bool:
    """Whether a field written as one type can be read as another."""
    return writer == reader or (writer == "int" and reader == "long")
