"""Sinks for streaming jobs: topics, append-only tables and an HTTP store.

Offline, a topic is a directory of Parquet files with the envelope columns of
Spark's Kafka source; with ``bootstrap_servers`` the same rows go to Kafka
with ``acks=all`` (the Kafka connector must be on the classpath).

Table sinks write each micro-batch under its query's id and ``batch_id=<n>`` and overwrite it on
a replay, so a batch retried after a failure is written once.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter

from recordflow.session import ship_by_value

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def topic_writer(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> DataStreamWriter:
    """A stream writer appending envelope rows to a topic directory, or to Kafka."""
    if bootstrap_servers:
        return (
            df.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
    return df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)


def write_batch_table(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to a folder of its own, replacing an earlier attempt of the same batch.

    The folder is named after the streaming query, whose id stays the same
    across restarts, so two jobs that write to one table keep apart.
    """
    query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    df.write.mode("overwrite").parquet(os.path.join(path, f"query_id={query}", f"batch_id={batch_id}"))


def attempts(spark: SparkSession, log: str, batch_id: int | None = None) -> DataFrame | None:
    """Logged outcomes of one micro-batch, or of all, with their ``batch_id`` and ``attempt`` from 1; None if there are none."""
    folder = os.path.join(log, "batch_id=*" if batch_id is None else f"batch_id={batch_id}", "attempt=*")
    try:
        logged = spark.read.schema(OUTCOME_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    number = lambda name: F.regexp_extract(F.col("_metadata.file_path"), f"{name}=([0-9]+)", 1).cast("long").alias(name)
    return logged.select("*", number("batch_id"), number("attempt"))


def http_post_transport(url: str, timeout: float = 30.0) -> Callable[[str], int]:
    """POST a JSON body to ``url`` and return the status; the store answers 201 when it stores a message."""

    def post(body: str) -> int:
        req = urllib.request.Request(
            url,
            data=body.encode("utf-8"),
            method="POST",
            headers={"Content-Type": "application/json", "Accept": "application/json; charset=utf-8"},
        )
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status
        except urllib.error.HTTPError as err:
            return err.code

    return post


OUTCOME_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
])


def deliver_in_order(df: DataFrame, transport_factory: Callable[[], Callable[[str], int]]) -> DataFrame:
    """POST each message as JSON in offset order per topic partition, stopping a partition at its first failure.

    Each topic partition has a transport of its own.

    ``df`` holds partition, offset, id, from, to, text.  Only status 201 is a
    success; any other status fails the record, with no retry, and the rest
    of that partition is not attempted.  Returns one outcome row per record:
    delivered, failed or not_attempted.
    """
    bodies = df.select(
        "partition", "offset", "id",
        F.to_json(F.struct("id", "from", "to", "text"), {"ignoreNullFields": "false"}).alias("body"),
    )
    ordered = bodies.repartition("partition").sortWithinPartitions("partition", "offset")

    def post_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, send, stopped = None, None, False
        for pdf in batches:
            statuses, outcomes = [], []
            for part, body in zip(pdf["partition"], pdf["body"]):
                if send is None or part != current:
                    current, send, stopped = part, transport_factory(), False
                if stopped:
                    statuses.append(None)
                    outcomes.append("not_attempted")
                    continue
                status = send(body)
                statuses.append(status)
                if status == 201:
                    outcomes.append("delivered")
                else:
                    outcomes.append("failed")
                    stopped = True
            yield pd.DataFrame({
                "partition": pdf["partition"], "offset": pdf["offset"], "id": pdf["id"],
                "status": pd.array(statuses, dtype="Int32"), "outcome": outcomes,
            })

    ship_by_value()
    return ordered.mapInPandas(post_partition, OUTCOME_SCHEMA)


def http_sink(
    transport_factory: Callable[[], Callable[[str], int]], outcome_log: str
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function delivering decoded messages to an HTTP store.

    Every attempt at a micro-batch is logged in a folder of its own: the tasks
    that send messages write their outcomes, and everything after reads the
    log, so losing an executor later repeats no request.  When a record failed,
    the stream fails once the log is written.  The next attempt resumes each
    topic partition after its last delivered record, with the refused one first.

    Delivery is at least once: a task that dies between a request and the log
    is run again and repeats its requests.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tried = attempts(spark, outcome_log, batch_id)
        attempt = 1
        if tried is not None:
            attempt += tried.agg(F.max("attempt")).first()[0] or 0
            # One row per topic partition.
            reached = tried.where(F.col("outcome") == "delivered").groupBy("partition").agg(F.max("offset").alias("reached"))
            batch = batch.join(F.broadcast(reached), "partition", "left").where("reached is null or offset > reached")
        folder = os.path.join(outcome_log, f"batch_id={batch_id}", f"attempt={attempt}")
        deliver_in_order(batch, transport_factory).write.mode("errorifexists").parquet(folder)
        failed = spark.read.schema(OUTCOME_SCHEMA).parquet(folder).where(F.col("outcome") == "failed")
        first = failed.orderBy("partition", "offset").first()
        if first:
            raise DeliveryError(
                f"store refused message {first['id']!r} at partition {first['partition']} offset {first['offset']} "
                f"with status {first['status']}"
            )

    return sink


class DeliveryError(RuntimeError):
    """The store refused a message; the outcome log tells which ones it took."""
