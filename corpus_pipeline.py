"""Prepare documents as training data: clean, deduplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, tables_dir) and works on all documents that the
one before has kept.  All but the last return the columns of `docs`, whatever
their names.  Stages read `doc_id`, `text` and `source`.

A null or empty text is clean, like nothing and of size 0.  Rows without an id,
or with the id of another row, are judged by their own texts.  An empty table
stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.contamination import contamination
from recordflow.llm.copies import near_duplicates
from recordflow.llm.mixing import mix
from recordflow.llm.sharding import assign_shards
from recordflow.llm.tables import read
from recordflow.llm.toxicity import learn, score_toxicity
from recordflow.session import written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "source")


def keeping_columns(stage: Stage) -> Stage:
    """The stage with all columns it doesn't read out of the way of those it adds."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = [(name, name if name in READ else f"_column_{n}") for n, name in enumerate(docs.columns)]
        out = stage(spark, docs.select([F.col(f"`{name}`").alias(own) for name, own in names]), tables_dir)
        return out.select([F.col(own).alias(name) for name, own in names])

    return run_stage


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    model = learn(docs, read(spark, tables_dir, "labels"), F.lit(True))
    return score_toxicity(docs, model).where("predicted = 0")


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group at least 80 per cent alike, the one with the smallest id; of equal rows, one."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", F.lit(0), "text"))
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), similar=80)
    found, _ = written(found.select(F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")).distinct())
    members = found.join(keyed.select("_key", "doc_id").distinct(), "_key")
    first = members.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"].alias("_key"))
    copies, _ = written(found.join(first, "_key", "left_anti").select("_key"))
    repeated, _ = written(keyed.groupBy("_key").count().where("count > 1").select("_key"))
    # Few rows share a key, so only those are brought together.
    kept = keyed.join(copies, "_key", "left_anti")
    return kept.join(repeated, "_key", "left_anti").unionByName(kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))


@keeping_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    found = contamination(docs, read(spark, tables_dir, "benchmark")).where("contaminated")
    found, _ = written(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left_anti")


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, up to twice."""
    taken = mix(docs, ["doc_id"]).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def shard_evenly(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their `shard` of 16 and their `slot` in it; columns of these names are replaced."""
    return assign_shards(docs, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_evenly),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next stage reads it."""
    docs, delete = read(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        docs, delete_next = written(stage(spark, docs, tables_dir))
        if delete:
            delete()
        delete = delete_next
    return docs
