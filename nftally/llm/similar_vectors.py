"""Links between near-duplicate vectors, by descent in a graph of nearest neighbours.

1. Equal vectors become one *node*, so a vector copied a million times is compared once.
2. Every node gets a list of near neighbours.  The first lists come from several orders
   by the signs of random projections, in which near nodes often lie side by side.
3. Lists are refined by descent: a node's neighbours, and those that have it in their
   lists, are compared with each other.
4. Lists have a fixed length, and in crowded places nodes have more links than that.  So
   linked nodes form *regions*, and regions whose members came within reach of each other
   are compared whole, in blocks of bounded size that any task can take.  This gives the
   exact links of every node, however many, without a row for each pair.
5. An audit compares a sample of nodes with all others.  If links are missing, lists are
   doubled in length and refined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.llm.components import connected_components
from nftally.llm.storage import materialize
from nftally.llm.words import mix

COSINE = 0.95
#: Regions with a pair of nodes as near as this are compared.
REACH = 0.9
NEIGHBOURS = 8
ORDERS, SIGNS = 8, 32
#: Nodes that are compared with each other at once, in lists and in regions.
SLICE, BLOCK = 256, 512
#: Nodes of the audit, and the share of their links that must be found.
AUDITED, RECALL = 512, 0.999

_FOUND = "node long, other long, cosine float"


def _matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Binary vectors as rows; shorter ones are filled up with zeros."""
    values = [np.frombuffer(x, kind) for x in vectors.to_pylist()]
    matrix = np.zeros((len(values), max(map(len, values), default=0)), kind)
    for row, x in zip(matrix, values, strict=True):
        row[: len(x)] = x
    return matrix


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for vector in batch.column(1).to_pylist():
            x = np.array([np.nan] if not vector else vector, np.float64)
            # Divided by the largest component first, squares neither overflow nor vanish.
            x = x / most if np.isfinite(most := np.abs(x).max()) and most > 0 else None
            units.append(None if x is None else (x / np.sqrt(x @ x)).tobytes())
        yield pa.record_batch([batch.column(0), pa.array(units, pa.binary())], names=["vec_id", "unit"])


def _nearest(nodes: np.ndarray, vectors: np.ndarray, length: int, worst: np.ndarray | None = None) -> pa.RecordBatch:
    """For each node its nearest others of a slice, better than ``worst``, and as many others within reach in a random order."""
    cosines = vectors @ vectors.T
    cosines[nodes[:, None] == nodes] = -2
    length = min(length, len(nodes))
    near = np.argpartition(-cosines, length - 1, axis=1)[:, :length]
    chance = mix(nodes.astype(np.uint64)[:, None] * np.uint64(31) + nodes.astype(np.uint64)).astype(np.float64)
    other = np.argpartition(np.where(cosines >= REACH, chance, np.inf), length - 1, axis=1)[:, :length]
    row = np.repeat(np.arange(len(nodes)), length)
    found, reached = cosines[row, near.ravel()], cosines[row, other.ravel()]
    better = found > (-1.5 if worst is None else worst[row])
    rows, columns = np.append(row[better], row[reached >= REACH]), np.append(near.ravel()[better], other.ravel()[reached >= REACH])
    values = np.append(found[better], reached[reached >= REACH])
    return pa.record_batch([pa.array(nodes[rows]), pa.array(nodes[columns]), pa.array(values.astype(np.float32))], names=["node", "other", "cosine"])


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A place for each node in every order."""
    for batch in batches:
        vectors = _matrix(batch.column(1), np.float32)
        # One row of factors for each component: vectors of any length meet the same ones.
        factors = np.random.Generator(np.random.PCG64(7)).standard_normal((vectors.shape[1], ORDERS * SIGNS), np.float32)
        places = np.packbits(vectors @ factors > 0, axis=1).reshape(-1, ORDERS, SIGNS // 8)
        for order in range(ORDERS):
            place = pa.array([bytes([order]) + x.tobytes() for x in places[:, order]], pa.binary())
            yield pa.record_batch([place, *batch.columns], names=["place", "node", "short"])


def _first_lists(nodes: DataFrame, length: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                yield _nearest(np.asarray(part.column(1)), _matrix(part.column(2), np.float32), length)

    placed = nodes.select("node", "short").mapInArrow(_orders, "place binary, node long, short binary")
    return placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node").mapInArrow(search, _FOUND)


def _lists(found: DataFrame, length: int) -> DataFrame:
    """The nearest others of each node, and as many others within reach in a random order."""
    every = F.collect_set(F.struct("cosine", "other", F.xxhash64("node", "other").alias("chance")))
    near = F.slice(F.sort_array("every", asc=False), 1, length)
    reached = F.transform(F.filter("every", lambda x: x["cosine"] >= REACH), lambda x: F.struct(x["chance"], x["cosine"], x["other"]))
    reached = F.transform(F.slice(F.sort_array(reached), 1, length), lambda x: F.struct(x["cosine"], x["other"], x["chance"]))
    lists = found.groupBy("node").agg(every.alias("every")).select("node", near.alias("near"), reached.alias("reached"))
    worst = F.when(F.size("near") == length, F.element_at("near", -1)["cosine"]).otherwise(-2.0).cast("float")
    return materialize(lists.select("node", worst.alias("worst"), F.array_union("near", "reached").alias("list")))


def _descend(nodes: DataFrame, lists: DataFrame, length: int) -> DataFrame:
    """Compare the neighbours of each node with each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                ids, first = np.unique(np.asarray(members.values.field("node")), return_index=True)
                chosen = members.values.take(pa.array(first))
                vectors, worst = _matrix(chosen.field("short"), np.float32), np.asarray(chosen.field("worst"))
                # Long lists of a popular node are dealt into slices.
                order = np.argsort(mix(ids.astype(np.uint64)), kind="stable")
                for at in range(0, len(ids), SLICE):
                    part = order[at : at + SLICE]
                    if len(part) > 1:
                        yield _nearest(ids[part], vectors[part], length, worst[part])

    pairs = lists.select("node", F.explode("list.other").alias("other"))
    meetings = pairs.select(F.col("node").alias("at"), F.col("other").alias("node")).union(pairs.select(F.col("other").alias("at"), "node"))
    members = meetings.join(nodes.select("node", "short").join(lists.select("node", "worst"), "node"), "node")
    return members.groupBy("at").agg(F.collect_list(F.struct("node", "short", "worst")).alias("members")).select("members").mapInArrow(search, _FOUND)


def _first_reached(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a table of links the first row that links reach, over any number of steps."""
    rows, none = np.arange(len(linked)), len(linked)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0, initial=none)
        nearer = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        nearer = nearer[nearer]
        if (nearer == rows).all():
            return rows, columns
        rows = nearer


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of two blocks how many vectors of the other block it links with, and a partner.

    All nodes that links between the blocks connect, directly or not, have the same partner.
    """
    for batch in batches:
        for row in batch.to_struct_array():
            same = row["same"].as_py()
            (a, a_copies, a_units), (b, b_copies, b_units) = [
                (np.asarray(row[x].values.field("node")), np.asarray(row[x].values.field("copies")), row[x].values.field("unit")) for x in ("a", "b")
            ]
            a_units, b_units = _matrix(a_units), _matrix(b_units)
            width = min(a_units.shape[1], b_units.shape[1])
            linked = a_units[:, :width] @ b_units[:, :width].T >= COSINE
            if same:
                # A node's row and column belong together.
                np.fill_diagonal(linked, True)
            rows, columns = _first_reached(linked)
            if same:
                np.fill_diagonal(linked, False)
            counts, nodes, partner = linked @ b_copies, a, a[rows]
            if not same:
                counts, nodes = np.append(counts, linked.T @ a_copies), np.append(a, b)
                partner = np.append(partner, np.append(a, -1)[columns])
            some = counts > 0
            yield pa.record_batch([pa.array(x[some]) for x in (nodes, partner, counts)], names=["node", "partner", "links"])


def _count_links(nodes: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of every node that has any, and its component."""
    near = materialize(lists.select("node", F.explode("list").alias("x")).select("node", "x.other", "x.cosine").where(F.col("cosine") >= REACH))
    # Searches use single precision; regions may lie a little closer than their links.
    groups = connected_components(near.where(F.col("cosine") >= COSINE + 1e-5).select(F.col("node").alias("a"), F.col("other").alias("b")))
    region = F.coalesce("component", "node")
    near_nodes = near.select("node").union(near.select(F.col("other").alias("node"))).distinct()
    placed = materialize(near_nodes.join(groups, "node", "left").select("node", region.alias("region")))
    sizes = placed.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    members = nodes.join(placed, "node").join(sizes, "region").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    blocks = materialize(members.groupBy("region", "part").agg(F.collect_list(F.struct("node", "copies", "unit")).alias("members")))
    ends = near.join(placed, "node").select(F.col("region").alias("x"), F.col("other").alias("node")).join(placed, "node").select("x", F.col("region").alias("y"))
    pairs = ends.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    a, b = (blocks.select(F.col("region").alias(x), F.col("part").alias(f"{x}_part"), F.col("members").alias(m)) for x, m in (("x", "a"), ("y", "b")))
    met = pairs.join(a, "x").join(b, "y").where("x <> y or x_part <= y_part")
    compared = met.select((F.expr("x = y and x_part = y_part")).alias("same"), "a", "b").repartition(F.xxhash64("a.node", "b.node"))
    found = materialize(compared.mapInArrow(_compare_blocks, "node long, partner long, links long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    return materialize(found.groupBy("node").agg(F.sum("links").alias("links"))), components


def _audit(nodes: DataFrame, links: DataFrame) -> float:
    """Share of the links of a sample of nodes that have been counted."""
    total = nodes.count()
    chosen = nodes.where(F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(max(total, 1))) < AUDITED)
    sample = chosen.join(links, "node", "left").select("node", "unit", F.coalesce("links", F.lit(0)).alias("links")).collect()
    if not sample:
        return 1.0
    ids, asked = np.array([x["node"] for x in sample]), _matrix(pa.array([bytes(x["unit"]) for x in sample]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others, copies, vectors = np.asarray(batch.column(0)), np.asarray(batch.column(1)), _matrix(batch.column(2))
            width = min(asked.shape[1], vectors.shape[1])
            linked = asked[:, :width] @ vectors[:, :width].T >= COSINE
            linked[ids[:, None] == others] = False
            yield pa.record_batch([pa.array([int((linked @ copies).sum())])], names=["links"])

    there = nodes.select("node", "copies", "unit").mapInArrow(count, "links long").agg(F.sum("links")).first()[0] or 0
    return sum(x["links"] for x in sample) / there if there else 1.0


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors whose cosine is at least 0.95, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers).  Returns for each
    ``vec_id``: ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    that links reach, its own included) and ``kept`` (whether its id is that one).

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing.  Missing components of shorter vectors count as 0.  Rows that repeat an id count
    as one vector (that with the smallest bytes), and rows without an id are left out.  Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null")
    units = materialize(rows.mapInArrow(_unit_vectors, "vec_id long, unit binary").groupBy("vec_id").agg(F.min("unit").alias("unit")))
    equal = units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = materialize(equal.mapInArrow(_shorten, "unit binary, node long, copies long, short binary"))
    length = NEIGHBOURS
    lists = _lists(_first_lists(nodes, length), length)
    while True:
        known = lists.select("node", F.explode("list").alias("x")).select("node", "x.other", "x.cosine")
        lists = _lists(known.union(_descend(nodes, lists, length)), length)
        links, components = _count_links(nodes, lists)
        if length >= nodes.count() or _audit(nodes, links) >= RECALL:
            break
        length *= 2
    found = nodes.join(links, "node", "left").join(components, "node", "left")
    found = found.select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = units.join(found, "unit", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add vectors in single precision, which searches use."""
    for batch in batches:
        short = [np.frombuffer(x, np.float64).astype(np.float32).tobytes() for x in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(short, pa.binary())], names=["unit", "node", "copies", "short"])
