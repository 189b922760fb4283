"""Reusable relational building blocks.

``latest_per_key`` keeps one row per key with a window and ``row_number() == 1``,
which Spark plans as a group limit applied before and after the shuffle.  It is
meant for keys that are close to unique (offer ids, request keys).  Groups that
can be huge (tokens, issuers, accounts) are reduced with aggregates instead, which
combine map-side, or numbered with :func:`ordered_positions`, which splits a hot
group across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftally.session import cut_lineage


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (give descending columns for "latest")."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def ordered_positions(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      name: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order`` without putting a group in one task.

    The rows are range partitioned on the group and order columns together, so a
    group that holds a large share of all rows is spread over several partitions.
    Each partition numbers its own slice of a group, and the slice offsets come from
    a small aggregate of slice sizes per (group, partition).  The sliced rows are
    checkpointed once, so both uses see the same slices even if an executor is lost.
    ``order`` must make the order total for the numbering to be deterministic.
    """
    order = _cols(order)
    # Slice ids come from a sampled range partitioning; materialize them once so the
    # numbering and the slice sizes below read the same slices.
    ranged = cut_lineage(df.repartitionByRange(*_cols(group), *order).withColumn("_slice", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order)))
    sizes = local.groupBy(*group, "_slice").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)),
    ).drop("_size")
    return (local.join(offsets, [*group, "_slice"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_slice", "_local", "_offset"))


def page_of(position: Column | str, page_size: int) -> Column:
    """Page number, starting at 1, of a 1-based position."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.floor((p - 1) / page_size) + 1).cast("int")


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str], set_cols: Sequence[str],
           source_col: str | None = None) -> DataFrame:
    """Insert keys new in ``updates``; for keys in both, replace only ``set_cols`` with
    the update's values, NULLs included; rows only in ``target`` stay as they are."""
    key = list(key)
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in key],
                      F.lit(True).alias("_in_t"))
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in set_cols], F.lit(True).alias("_in_u"))
    joined = t.join(u, key, "full_outer")
    in_u = F.col("_in_u").isNotNull()
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in set_cols:
            out.append(F.when(in_u, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    if source_col:
        out.append(F.when(in_u, F.lit("update")).otherwise(F.lit("previous")).alias(source_col))
    return joined.select(*out)
