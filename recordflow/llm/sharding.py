"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns several virtual nodes on a ring, and a row belongs to the
first node clockwise of its key's hash.  A shard takes no more than its even
share of all rows; what it cannot hold continues clockwise to the next node
whose shard has room.  Changing the number of shards or rows moves only the
rows near the borders that shift.

The ring is cut into a fixed number of cells.  Only the row count of each cell
reaches the driver, which walks the ring once and answers with ranges of rows
per cell, so its work depends on the number of cells and not on the data.
"""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.tables import read

CELLS = 1 << 14


def ring_nodes(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes, clockwise."""
    return sorted((crc32(f"{shard}/{node}".encode()) % cells, shard) for shard in range(shards) for node in range(virtual_nodes))


def walk_ring(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place each cell's rows clockwise: (cell, first row, end row, shard, slot of the first row)."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    cells = [cell for cell, _ in nodes]
    ranges = []
    for cell in sorted(counts):
        at, done = bisect_left(cells, cell), 0
        while done < counts[cell]:
            shard = nodes[at % len(nodes)][1]
            take = min(counts[cell] - done, room[shard] - filled[shard])
            if take:
                ranges.append((cell, done, done + take, shard, filled[shard]))
                filled[shard] += take
                done += take
            at += 1
    return ranges


def assign_shards(rows: DataFrame, key: str, shards: int = 16, virtual_nodes: int = 64, cells: int = CELLS) -> DataFrame:
    """`rows` with `shard` and `slot`, a gapless number from 0 within the shard.

    Shard sizes differ by one row at most.  Null keys share one place on the
    ring, rows with equal keys get neighbouring slots, and an empty table stays
    empty.  Existing columns named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    rows = rows.drop("shard", "slot")
    spark, cell = rows.sparkSession, F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    ranges = walk_ring(counts, ring_nodes(shards, virtual_nodes, cells), shards)
    plan = spark.createDataFrame(ranges, "_cell int, _first long, _end long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy(F.xxhash64(key, F.lit(1)), *[F.col(c) for c, kind in rows.dtypes if not kind.startswith("map")])
    ranked = rows.withColumn("_cell", cell).withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    # The plan has one range per cell and at most one more for each shard that fills up.
    return (
        ranked.join(F.broadcast(plan), "_cell")
        .where("_rank >= _first and _rank < _end")
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .drop("_cell", "_rank", "_first", "_end", "_slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, with the size and checksum of each text.

    A null text has size 1 and the checksum of an empty text.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    documents = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(documents, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
