"""Mixing sources to target weights, in fixed-length blocks.

The documents of a source, in pseudorandom order, form one stream of words that is
cut into blocks of fixed length.  The mix is a set of slots, each of which takes one
block.  Every source has as many slots as its target asks for; each slot falls into
a random output shard, so the counts of a source over the shards are multinomial.
The slots of a source go through its blocks in passes, each a pseudorandom
permutation of the block numbers, and blocks are joined to slots by number.

Everything is DataFrame expressions.  Positions in a stream come from two levels of
running sums (within groups of about the square root of all rows, then over the
groups), so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftally.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SHARDS = 1024
_ROUNDS = 24


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, another for each key.

    Each round pairs every number with another one and swaps some of the pairs.
    """

    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(step, *key), size) + size - x, size)
        return F.when(F.pmod(F.xxhash64(step, F.greatest(x, partner), *key), F.lit(2)) == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Share the words of all sources by weight: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``.  Weights go to the sources by code
    point, null last, and repeat.  A target stops at ``most`` times its source's
    size; what is above is shared among the others by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources fill up in the order of their room per weight. The level is the share per weight of those that never do.
    fill = Window.orderBy("room", F.col("source").asc_nulls_last())
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = (
        sizes.withColumn("weight", weight).withColumn("full", full).withColumn("room", F.col("full") / F.col("weight")).withColumn("level", level)
    )
    final = F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "level"))).over(everything)["level"]
    target = F.least("full", F.coalesce(final, F.lit(0.0)) * F.col("weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def draw_blocks(groups: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Fill the slots of the mix: ``source``, ``shard``, ``block`` (its number in the source's stream).

    ``groups`` has stretches of the streams: ``source``, ``group_start``, ``group_words``.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round((F.col("target") - passes * F.col("source_size")) / block_words)
    blocks = F.ceil(F.col("source_size") / block_words)
    plans = targets.select("source", blocks.alias("blocks"), (passes * blocks + F.least(rest, blocks)).cast("long").alias("slots"))
    first = F.ceil(F.col("group_start") / block_words)
    last = F.ceil((F.col("group_start") + F.col("group_words")) / block_words) - 1
    # The groups are few rows that make many slots; a fixed number of partitions keeps them apart.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = groups.where(last >= first).repartition(tasks, "source", "group_start")
    numbers = dealt.select("source", F.explode(F.sequence(first, last)).alias("number"))
    rounds = F.sequence(F.lit(0), F.ceil(F.col("slots") / F.col("blocks")).cast("int"))
    slots = (
        numbers.join(plans, numbers["source"].eqNullSafe(plans["source"]))
        .select(numbers["source"], "number", "blocks", "slots", F.explode(rounds).alias("pass"))
        .withColumn("slot", F.col("pass") * F.col("blocks") + F.col("number"))
        .where("slot < slots")
    )
    key = F.coalesce("source", F.lit(""))
    return slots.select(
        "source",
        F.pmod(F.xxhash64("slot", key, F.lit("shard")), F.lit(SHARDS)).alias("shard"),
        permuted(F.col("number"), F.col("blocks"), key, F.col("pass")).alias("block"),
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Decide how much of every document (``doc_id``, ``text``, ``source``) the mix takes.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (words wanted of its source) and ``taken`` (words the
    mix takes of it, repeats counted; at most ``most``, a whole number, times ``size``).

    Documents without words take part with size 0.  A null ``source`` is a source of
    its own.  The same rows give the same mix however they are partitioned.  Other
    columns are ignored; an empty table gives an empty result.
    """
    sized = materialize(documents.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size")))
    groups = isqrt(sized.count()) + 1
    mixed = F.xxhash64("doc_id", "size")
    in_group = Window.partitionBy("source", "group").orderBy(mixed, "doc_id", "size")
    local = (
        sized.withColumn("group", F.pmod(mixed, F.lit(groups)))
        .withColumn("row", F.row_number().over(in_group))
        .withColumn("start", F.sum("size").over(in_group.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    totals = sized.groupBy("source", F.pmod(mixed, F.lit(groups)).alias("group")).agg(F.sum("size").alias("group_words"))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    offsets = materialize(totals.withColumn("group_start", F.sum("group_words").over(before) - F.col("group_words")))
    targets = materialize(source_targets(offsets.groupBy("source").agg(F.sum("group_words").alias("source_size")), weights, most))
    drawn = draw_blocks(offsets, targets, block_words).groupBy("source", "block").agg(F.count("*").alias("times"))

    same_group = local["source"].eqNullSafe(offsets["source"]) & (local["group"] == offsets["group"])
    start = F.col("start") + F.col("group_start")
    placed = local.join(offsets, same_group).select(
        "doc_id", local["source"], "size", local["group"], "row", start.alias("start"), (start + F.col("size")).alias("end")
    )
    covered = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    parts = placed.withColumn("block", F.explode_outer(covered))
    overlap = F.least("end", (parts["block"] + 1) * block_words) - F.greatest("start", parts["block"] * block_words)
    taken = (
        parts.join(drawn, parts["source"].eqNullSafe(drawn["source"]) & (parts["block"] == drawn["block"]), "left")
        .groupBy(parts["source"], "group", "row", "doc_id", "size")
        .agg(F.coalesce(F.sum(overlap * F.col("times")), F.lit(0)).cast("long").alias("taken"))
    )
    return taken.join(targets, taken["source"].eqNullSafe(targets["source"])).select(
        "doc_id", taken["source"], "size", "source_size", "target", "taken"
    )
