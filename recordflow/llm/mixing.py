"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words.  Where the target exceeds the source, all
of its documents are first taken as whole copies.  The rest is a sample without
replacement: documents are ranked by their random odds over their inclusion
odds, and taken from the top until the words are reached.

Ranks are never sorted as a whole.  The ranking values of a source fall into
equal bins; only the bin in which the target is reached is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.tables import read
from recordflow.session import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BINS = 1024
SOURCE = ["_named", "_source"]


def _uniform(keys: list[str], seed: int) -> Column:
    """A fixed pseudo-random number in (0, 1) per key."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12).cast("double") + 0.5) / float(1 << 52)


def _pareto(uniform: str, chance: str) -> Column:
    """Random odds over inclusion odds, r, as r / (1 + r), which lies in (0, 1)."""
    u, p = F.col(uniform), F.col(chance)
    return u * (1 - p) / (u * (1 - p) + (1 - u) * p)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """Add `target` to one row per source with its `source_size`.

    Sources in code-point order, null last, take the weights in turn and share
    `share` times the size of all.  No target exceeds `most_copies` times its
    source; the excess goes to the others by weight.  `share` must not exceed
    `most_copies`.
    """
    turn = (F.row_number().over(Window.orderBy(F.desc("_named"), "_source")) - 1) % len(weights)
    capped = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    capped = capped.withColumn("_most", most_copies * F.col("source_size")).withColumn("_level", F.col("_most") / F.col("_weight"))
    by_level = Window.orderBy("_level", F.desc("_named"), "_source")
    every = Window.partitionBy()
    # Sources before a row are at their limit; the rest would share what is left at this level.
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shared = capped.withColumn("_shared", left / F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    level = F.min(F.when(F.col("_shared") <= F.col("_level"), F.struct("_level", "_shared"))).over(every)["_shared"]
    return shared.withColumn("target", F.least("_most", F.coalesce(level, F.col("_level")) * F.col("_weight"))).select(*SOURCE, "source_size", "target")


def mix(documents: DataFrame, keys: list[str], text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """`documents` with `size` in words, `source_size`, `target` and `copies`, the times each is taken.

    Texts that are null or without words have size 0.  Rows equal in all `keys`
    are taken equally often.  Results depend on the rows alone, not on their
    order or partitions.
    """
    sized = (
        documents.drop("size", "source_size", "target", "copies")
        .withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_named", F.col(source).isNotNull())
        .withColumn("_source", F.coalesce(source, F.lit("")))
        .withColumn("_uniform", _uniform(keys, seed))
    )
    units, _ = written(sized.select(*SOURCE, "size", "_uniform"))
    targets = source_targets(units.groupBy(*SOURCE).agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("_whole", F.floor(rate + 1e-12)).withColumn("_chance", F.greatest(rate - F.col("_whole"), F.lit(0.0)))
    targets, _ = written(targets.withColumn("_words", F.col("target") - F.col("_whole") * F.col("source_size")))

    ranked = units.join(targets.where("_chance > 0"), SOURCE).withColumn("_rank", _pareto("_uniform", "_chance")).withColumn("_bin", F.floor(F.col("_rank") * BINS))
    along = Window.partitionBy(*SOURCE).orderBy("_bin")
    bins = ranked.groupBy(*SOURCE, "_bin", "_words").agg(F.sum("size").alias("_sum")).withColumn("_before", F.sum("_sum").over(along) - F.col("_sum"))
    last = bins.where("_before <= _words and _before + _sum > _words").select(*SOURCE, "_bin", "_before")
    within = Window.partitionBy(*SOURCE).orderBy("_rank")  # the default frame keeps equal ranks together
    ordered = ranked.join(last, [*SOURCE, "_bin"]).withColumn("_taken", F.col("_before") + F.sum("size").over(within))
    full = F.col("_taken") <= F.col("_words")
    cuts = ordered.groupBy(*SOURCE, "_bin", "_before", "_words").agg(F.max(F.when(full, F.col("_rank"))).alias("_in"), F.max(F.when(full, F.col("_taken"))).alias("_taken"))
    cuts = cuts.select(*SOURCE, F.coalesce("_in", F.col("_bin") / BINS).alias("_cut"), (F.col("_words") - F.coalesce("_taken", "_before")).alias("_gap"))
    # One more document closes the gap that the first refused one leaves.
    close = F.abs(F.col("size") - F.col("_gap"))
    fillers = ranked.join(cuts, SOURCE).where((F.col("_rank") > F.col("_cut")) & (close < F.col("_gap"))).groupBy(*SOURCE).agg(F.min(F.struct(close.alias("off"), "_rank"))["_rank"].alias("_filler"))
    plan, _ = written(targets.join(cuts, SOURCE, "left").join(fillers, SOURCE, "left"))

    rank = _pareto("_uniform", "_chance")
    sampled = (F.col("_chance") > 0) & (F.col("_cut").isNull() | (rank <= F.col("_cut")) | (rank == F.coalesce("_filler", F.lit(-1.0))))
    return sized.join(plan, SOURCE).withColumn("copies", F.col("_whole") + sampled.cast("long")).drop(*SOURCE, "_uniform", "_whole", "_chance", "_words", "_cut", "_gap", "_filler")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mixed = mix(read(spark, tables_dir, "documents").select("doc_id", "text", "source"), ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
