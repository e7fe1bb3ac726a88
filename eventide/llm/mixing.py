"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order. A document's virtual time is the
number of words its source has served by then, divided by the source's target. Sorting all
documents by virtual time interleaves the sources in proportion to their targets. At time
1 every source has served its target, so cutting there cuts the mix at its total budget.
A source whose target exceeds its size goes round its queue again, three times at most.

All of it is Spark SQL. A source's running sum is taken in blocks of its shuffled order, so
a source with most of the rows is spread over many tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
BLOCK_BITS = 12
#: Columns are carried under these names, which no input column should have.
ROW, ID, NAMELESS, SOURCE, SIZE, PLACE, BLOCK = "_row", "_id", "_nameless", "_source", "_size", "_place", "_block"
KEYS = [SOURCE, NAMELESS, BLOCK]


def word_count(text: Column | str) -> Column:
    """Words of a text; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame) -> DataFrame:
    """Adds each source's ``target`` to one row per source with its total ``size``.

    Sources in code-point order (the nameless last) weigh 1, 2, 3, 1, ... and share the
    total size by weight. A target stops at three times its source's size, and the others
    share the excess. Those that stop come first by size per weight: with all before it
    stopped, such a source would still get more than its limit.
    """
    everything = W.partitionBy()
    limit = MOST_COPIES * F.col("size")
    by_need = W.orderBy(limit / F.col("weight"), NAMELESS, SOURCE).rowsBetween(W.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(by_need), F.lit(0))
    stopped = F.col("stopped")
    return (
        sources.withColumn("weight", (F.row_number().over(W.orderBy(NAMELESS, SOURCE)) - 1) % 3 + 1)
        .withColumn("left", F.sum("size").over(everything) - earlier(limit))
        .withColumn("left_weight", F.sum("weight").over(everything) - earlier("weight"))
        .withColumn("stopped", F.col("left") * F.col("weight") >= limit * F.col("left_weight"))
        .withColumn(
            "level",
            (F.sum("size").over(everything) - F.sum(F.when(stopped, limit).otherwise(0)).over(everything))
            / F.nullif(F.sum(F.when(stopped, 0).otherwise(F.col("weight"))).over(everything), F.lit(0)),
        )
        .withColumn("target", F.when(stopped, limit.cast("double")).otherwise(F.col("level") * F.col("weight")))
        .select(SOURCE, NAMELESS, F.col("size").alias("source_size"), "target")
    )


def schedule(docs: DataFrame, seed: int = 0, carried: str = "*") -> DataFrame:
    """Every document (its ``carried`` columns as struct ``row``) with its size, source total, target and copies.

    ``first_time`` is the virtual time of its first copy, and ``times`` lists the virtual times of the copies that the mix takes: none for a document
    behind the cut. A copy counts as served once half of it is, so each source ends within
    half a document of its target. Documents without words are never taken. The order
    depends only on ids, sizes and the seed; rows that agree in all of these are
    interchangeable.
    """
    queued = docs.select(
        F.struct(carried).alias(ROW),
        F.coalesce("source", F.lit("")).alias(SOURCE),
        F.col("source").isNull().alias(NAMELESS),
        word_count("text").alias(SIZE),
        F.xxhash64(F.lit(seed), "doc_id").alias(PLACE),
        F.col("doc_id").alias(ID),
    ).withColumn(BLOCK, F.shiftright(PLACE, 64 - BLOCK_BITS))
    blocks = queued.groupBy(*KEYS).agg(F.sum(SIZE).alias("block_size"))
    before = W.partitionBy(SOURCE, NAMELESS).orderBy(BLOCK).rowsBetween(W.unboundedPreceding, -1)
    blocks = blocks.withColumn("served", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
    plan = targets(blocks.groupBy(SOURCE, NAMELESS).agg(F.sum("block_size").alias("size")))
    blocks = blocks.join(plan, [SOURCE, NAMELESS]).select(*KEYS, "served", "source_size", "target")
    within = W.partitionBy(*KEYS).orderBy(PLACE, ID, SIZE).rowsBetween(W.unboundedPreceding, 0)
    middle = F.col("served") + F.sum(SIZE).over(within) - F.col(SIZE) / 2
    rounds = F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))
    times = F.transform(rounds, lambda n: (F.col("middle") + n * F.col("source_size")) / F.nullif("target", F.lit(0.0)))
    return (
        queued.join(blocks, KEYS)
        .withColumn("middle", middle)
        .select(
            F.col(ROW).alias("row"),
            F.col(SIZE).alias("size"),
            "source_size",
            "target",
            F.get(times, F.lit(0)).alias("first_time"),
            F.filter(times, lambda t: (t <= 1) & (F.col(SIZE) > 0)).alias("times"),
        )
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents, repeats included, sorted by virtual time; columns as given."""
    taken = schedule(docs, seed).select("row", F.explode("times").alias("time"))
    return taken.orderBy("time").select("row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix takes, in the order in which it takes them."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    return (
        schedule(docs, carried="doc_id")
        .select(
            "row.doc_id", "size", "source_size", "target",
            (F.col("size") * F.size("times")).alias("taken"),
            F.col("first_time").alias("virtual_time"),
        )
        .orderBy("virtual_time")
    )
