"""Typed views of the landed topics.

Each view decodes on the map side, keeps the columns a job asks for, and only
then removes redelivered copies, so the de-duplicating shuffle moves narrow
rows instead of whole Avro frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.avro import decode_frames
from recordflow.functions.frames import OK
from recordflow.functions.utf8 import decode_utf8
from recordflow.sources.registry import read_registry, subject_schemas
from recordflow.sources.topics import TOPIC_TABLES, distinct_positions, read_topic, subject_of

# Reader schemas of the record types, fields in declaration order.
PERSON_FIELDS = [("id", "string"), ("name", "string"), ("lastname", "string")]
SUBSCRIBER_FIELDS = [("id", "string"), ("name", "string"), ("age", "int"), ("is_qa_automation", "boolean")]
MESSAGE_FIELDS = [("id", "string"), ("from", "string"), ("to", "string"), ("text", "string")]

READER_FIELDS = {
    "person_topic": PERSON_FIELDS,
    "subscriber_topic": SUBSCRIBER_FIELDS,
    "message_topic": MESSAGE_FIELDS,
}


def text_records(spark: SparkSession, tables_dir: str, columns: list[str], keep_tombstones: bool = False) -> DataFrame:
    """The words topic with ``key_text`` and ``value_text`` decoded from UTF-8, one row per position.

    ``columns`` picks the output among the envelope columns and
    ``key_text``/``value_text``; position columns are always kept.
    """
    raw = read_topic(spark, tables_dir, "text_topic")
    if not keep_tombstones:
        raw = raw.where(F.col("value").isNotNull())
    typed = raw.withColumns({"key_text": decode_utf8("key"), "value_text": decode_utf8("value")})
    return distinct_positions(typed.select(*_with_position(columns, with_status=False)))


def avro_records(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    columns: list[str | Column],
    only_ok: bool = True,
    registry: DataFrame | None = None,
    where: Column | None = None,
    once: bool = True,
) -> DataFrame:
    """An Avro topic decoded into its reader fields, one row per non-tombstone position.

    Adds ``status`` and ``schema_id`` (see ``recordflow.functions.avro``) and
    ``key_text``, the record key decoded from UTF-8.  ``columns`` may also hold
    expressions over those columns.  With ``only_ok`` the view holds decodable
    records only; ``where`` filters further.

    Rows are filtered before copies are removed.  Jobs whose result copies
    cannot change, such as the first record of a key, pass ``once=False`` and
    save that shuffle.
    """
    registry = registry if registry is not None else read_registry(spark, tables_dir)
    schemas = subject_schemas(registry, subject_of(TOPIC_TABLES[table]))
    raw = read_topic(spark, tables_dir, table).where(F.col("value").isNotNull())
    out = decode_frames(raw, schemas, READER_FIELDS[table]).withColumn("key_text", decode_utf8("key"))
    if only_ok:
        out = out.where(F.col("status") == OK)
    out = out.select(*_with_position(columns))
    if where is not None:
        out = out.where(where)
    if once:
        out = distinct_positions(out)
    return out.drop(*[c for c in ("status",) if c not in _names(columns)])


def _names(columns) -> set[str]:
    return {c for c in columns if isinstance(c, str)}


def _with_position(columns, with_status: bool = True) -> list:
    out = ["topic", "partition", "offset"]
    extra = [c for c in columns if not (isinstance(c, str) and c in out)]
    if with_status and "status" not in _names(extra):
        extra.append("status")
    return out + extra
