"""Exact top-k search by inner product, with columnar branch and bound.

Vectors are dealt into blocks in vertical layout: all values of one dimension lie
together.  A query adds up its products a few dimensions at a time.  After each
step the Cauchy-Schwarz inequality bounds what the remaining dimensions can still
add, and vectors that can no longer reach the k-th best are dropped from the block.

Queries are dealt into blocks of bounded size too; each block of vectors meets each
block of queries in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftally.llm.storage import materialize

BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
STEP = 8
_PACKED = "number int, ids binary, vectors binary, width int"


def quantize(vector: Column, steps: int = 256) -> Column:
    """Every component x as floor(steps * x); null if the vector or a component is null, not finite or beyond 2**31 steps."""
    levels = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * steps < 2.0**31, F.lit(False)))
    return F.when(usable, levels)


def _pack(rows: DataFrame, blocks: int) -> DataFrame:
    """Blocks of vectors, each a matrix with one row per dimension; shorter vectors are filled up with zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for number, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids, vectors = members.values.field(0).to_numpy(), members.values.field(1)
                lengths = vectors.value_lengths().to_numpy()
                width = max(int(lengths.max()), 1)
                matrix = np.zeros((len(ids), width))
                matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
                made.append((number, ids.astype(np.int64).tobytes(), np.ascontiguousarray(matrix.T).tobytes(), width))
            yield pa.RecordBatch.from_pylist([dict(zip(("number", "ids", "vectors", "width"), x, strict=True)) for x in made], schema=_SCHEMA)

    dealt = rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("number"))
    return dealt.agg(F.collect_list(F.struct("vec_id", "vector")).alias("members")).mapInArrow(pack, _PACKED)


_SCHEMA = pa.schema([("number", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32())])


def best_of_block(query: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``vectors`` that may be among the k best for a query, ties included, and their exact products."""
    order = np.argsort(-np.abs(query), kind="stable")
    alive, sums = np.arange(vectors.shape[1]), np.zeros(vectors.shape[1])
    left_query = np.append(np.cumsum((query[order] ** 2)[::-1])[::-1], 0)
    left_vectors = np.einsum("ij,ij->j", vectors, vectors)
    for at in range(0, len(order), STEP):
        rows = order[at : at + STEP]
        part = vectors[rows][:, alive] if len(alive) < vectors.shape[1] else vectors[rows]
        sums = sums + query[rows] @ part
        left_vectors = left_vectors - np.einsum("ij,ij->j", part, part)
        if len(alive) > k:
            reach = np.sqrt(left_query[min(at + STEP, len(order))] * np.maximum(left_vectors, 0))
            least = np.partition(sums - reach, len(alive) - k)[len(alive) - k]
            keep = sums + reach >= least - 0.5
            alive, sums, left_vectors = alive[keep], sums[keep], left_vectors[keep]
    return alive, sums


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the highest integer inner products.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of whole numbers whose
    products sum to less than 2**53).  A vector with the query's own ``vec_id`` is no
    candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; equal
    scores go to the smaller ``vec_id``.

    Rows with a null id or vector take no part, repeated rows count once, and with
    fewer than ``k`` candidates all are returned.  Missing components of shorter
    vectors count as 0.
    """
    usable = "vec_id is not null and vector is not null"
    vectors = materialize(vectors.where(usable).select("vec_id", "vector").distinct())
    queries = materialize(queries.where(usable).select("vec_id", "vector").distinct())
    groups = queries.count() // BLOCK_QUERIES + 1
    asked = _pack(queries, groups).select("number", *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "width")])
    blocks = materialize(_pack(vectors, vectors.count() // BLOCK_VECTORS + 1).drop("number"))
    dealt = blocks.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                width = max(row["width"], row["q_width"])
                matrix, asked = np.zeros((width, len(ids))), np.zeros((width, len(query_ids)))
                matrix[: row["width"]] = np.frombuffer(row["vectors"]).reshape(row["width"], -1)
                asked[: row["q_width"]] = np.frombuffer(row["q_vectors"]).reshape(row["q_width"], -1)
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for query_id, query in zip(query_ids, asked.T, strict=True):
                    own = int((ids == query_id).sum())
                    alive, scores = best_of_block(query, matrix, k + own)
                    other = ids[alive] != query_id
                    alive, scores = ids[alive[other]], scores[other]
                    best = np.lexsort((alive, -scores))[:k]
                    found.append((np.full(len(best), query_id), alive[best], scores[best].astype(np.int64)))
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    pairs = dealt.join(asked, "number").drop("number").repartition(F.xxhash64("ids", "q_ids"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
