"""Keyed steps of a stream that run a caller's function and keep typed state.

``keyed_transform`` gives every record of a key to a function, in order, with
what the function returned for the record before.  Spark sorts each
micro-batch by key and position, on disk where memory is short, so a key that
holds most of a topic is read record by record.  Only what it puts out in one
micro-batch is held in memory; `max_files_per_trigger` bounds that.

``running_counts`` numbers every key's records.  It reads and puts them out a
chunk at a time, so a key may hold any share of a micro-batch.

``new_positions`` drops redelivered copies.  It remembers positions as bits, one
map for each range of offsets, so state grows by a bit per record, and copies
are found however late and in whatever order files land.

Streams that sort need ``start_ordered``: Spark refuses sorted streams by
default, as most sinks would not keep the order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from recordflow.session import ship_by_value
from recordflow.sources.topics import ORDER

STATE = "state"
SEEN = "seen"
RANGE = 1 << 13  # offsets that share a map of 1 KB

ORDERED = {
    "spark.sql.streaming.unsupportedOperationCheck": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

Step = Callable[[tuple | None, Row], tuple[tuple | None, tuple | None]]


class _Steps(StatefulProcessor):
    """Runs a step over a key's records, which arrive in order."""

    def __init__(self, step: Step, state: T.StructType, output: T.StructType, order: tuple[str, ...]):
        self.step, self.schema, self.order = step, state, order
        self.row = Row(*output.names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(STATE, self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = state = tuple(self.state.get()) if self.state.exists() else None
        last = None
        for row in rows:
            at = tuple(row[name] for name in self.order)
            if last is not None and at < last:
                raise RuntimeError(f"records of key {key} came out of order: start the stream with start_ordered")
            last = at
            state, out = self.step(state, row)
            if out is not None:
                yield self.row(*out)
        if state is None and before is not None:
            self.state.clear()
        elif state != before:
            self.state.update(state)

    def close(self) -> None:
        pass


def keyed_transform(
    records: DataFrame, key: str, step: Step, state: str, output: str, order: tuple[str, ...] = ORDER
) -> DataFrame:
    """Run ``step(state, record) -> (new state, output or None)`` over every key's records in order.

    ``state`` and ``output`` are schemas; their values are tuples.  A key's first
    record comes with state None, and returning None forgets the key.  Records
    without a key are skipped.  The state outlives restarts; read it with
    ``state_table``.  Order holds within a micro-batch, and batches follow the source.
    """
    ship_by_value(step)
    state_type, output_type = T.StructType.fromDDL(state), T.StructType.fromDDL(output)
    ordered = records.where(F.col(key).isNotNull()).repartition(key).sortWithinPartitions(key, *order)
    return ordered.groupBy(key).transformWithState(_Steps(step, state_type, output_type, order), output_type, "Append", "None")


class _Counts(StatefulProcessor):
    """Numbers a key's records, which arrive in order and in chunks."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState(STATE, "count long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        count = self.count.get()[0] if self.count.exists() else 0
        for chunk in rows:
            yield chunk.assign(count=range(count + 1, count + len(chunk) + 1))
            count += len(chunk)
        self.count.update((count,))

    def close(self) -> None:
        pass


def running_counts(records: DataFrame) -> DataFrame:
    """(partition, offset, key, count) after every record with a ``key``, in order; the state holds each key's count."""
    ship_by_value()
    records = records.where("key is not null").select("partition", "offset", "key")
    ordered = records.repartition("key").sortWithinPartitions("key", *ORDER)
    output = "partition int, offset long, key string, count long"
    return ordered.groupBy("key").transformWithStateInPandas(_Counts(), output, "Append", "None")


class _Unseen(StatefulProcessor):
    """Passes on the records of a range of offsets whose bit is not set yet."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState(SEEN, "bits binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        bits = bytearray(self.seen.get()[0]) if self.seen.exists() else bytearray(RANGE // 8)
        added = False
        for row in rows:
            byte, bit = divmod(row["offset"] % RANGE, 8)
            if not bits[byte] >> bit & 1:
                bits[byte] |= 1 << bit
                added = True
                yield Row(**row["record"])
        if added:
            self.seen.update((bytes(bits),))

    def close(self) -> None:
        pass


def new_positions(records: DataFrame) -> DataFrame:
    """``records`` whose (topic, partition, offset) the stream has not read before; one of equal positions stays."""
    ship_by_value()
    keyed = records.select(
        "topic", "partition", F.floor(F.col("offset") / RANGE).alias("range"), "offset", F.struct("*").alias("record")
    )
    return keyed.groupBy("topic", "partition", "range").transformWithState(_Unseen(), records.schema, "Append", "None")


def start_ordered(writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that sorts records within its micro-batches, with the state store that keyed steps need."""
    spark = writer._spark
    before = {name: spark.conf.get(name, None) for name in ORDERED}
    for name, value in ORDERED.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def state_table(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The state of a ``keyed_transform``: its key and the state's own columns, one row per key.

    ``batch_id`` gives the state as it was after that micro-batch, as long as Spark keeps it.
    """
    for operator in spark.read.format("state-metadata").load(checkpoint).select("operatorId", "operatorProperties").distinct().collect():
        variables = json.loads(operator["operatorProperties"] or "{}").get("stateVariables", [])
        if any(v["stateName"] == STATE for v in variables):
            reader = spark.read.format("statestore").option("operatorId", operator["operatorId"]).option("stateVarName", STATE)
            if batch_id is not None:
                reader = reader.option("batchId", batch_id)
            return reader.load(checkpoint).select("key.*", "value.*")
    raise ValueError(f"no keyed state in {checkpoint}")
