"""The schema registry table: (schema_id, subject, version, schema_json).

Writer schemas are plan metadata, like the schema string passed to an Avro
reader: the few schemas of one subject are read on the driver and go to every
task that decodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.avro import RecordSchema
from recordflow.sources.tables import read_table

def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "avro_schemas")


def subject_schemas(registry: DataFrame, subject: str) -> list[RecordSchema]:
    """The record schemas registered under ``subject``, parsed on the driver."""
    rows = registry.where(F.col("subject") == subject).select("schema_id", "subject", "schema_json").collect()
    schemas = [RecordSchema.parse(r["schema_id"], r["subject"], r["schema_json"]) for r in rows]
    return sorted(schemas, key=lambda s: s.schema_id)


def registered_ids(registry: DataFrame) -> DataFrame:
    """(schema_id, subject) pairs of the registry, for joins against header ids."""
    return registry.select("schema_id", "subject").distinct()
