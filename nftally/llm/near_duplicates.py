"""Groups of near-duplicate documents, found with an LSH forest over MinHash signatures.

Two documents are linked when their sets of 5-word shingles have a Jaccard
similarity of at least 0.75; a group is everything that links connect.

1. Each text gets a MinHash signature.  Documents with equal shingle sets are one
   *class* from here on, so a text copied a million times is compared once.
2. Every class enters the forest once per *order*: a path made of hashes of ever
   longer runs of its signature.  All paths are sorted together with a range
   partitioning, which cuts through crowded regions wherever it has to, so no
   region is bound to one task.
3. Neighbours in sorted order share the longest path prefixes.  Each class is
   compared with the ones that follow it in its region: in a sparse region that
   is everybody who shares the shortest prefix, in a crowded one those who share
   deeper prefixes.  Likely links between neighbours are thinned to a few
   spanning forests, so a crowd yields links in proportion to its size.
4. Links are confirmed on the full shingle sets and connected to components.
5. Where step 3 left out a comparison or a likely link, the classes concerned are
   *open*.  All links between open classes of different components are found with
   an exact prefix-filter join: shingles are ordered from rare to frequent, and
   two similar sets must share one of their first few.
6. Components are labelled with the smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftally.llm.components import connected_components
from nftally.llm.storage import materialize
from nftally.llm.words import chunks, mix, shingle_sets

SIMILARITY = 0.75
#: Signature values; order ``o`` of the forest starts at value ``o * VALUES / ORDERS``.
VALUES, ORDERS = 96, 16
#: Signature values that each level of a path covers.
LEVELS = (3, 6, 12, 24)
#: How many followers in sorted order a class is compared with.
REACH = 32
#: Estimated similarity from which a pair is worth confirming: over four standard
#: deviations of the estimate below the wanted similarity.
LIKELY = 0.56
FORESTS = 4
#: Rows of a table of 64 bits each, by which rows are filtered before a shuffle.
FILTER_WORDS = 1 << 20
#: At most so many shingles are known by their frequency; the others count as rare.
FREQUENT = 100_000

_RANDOM = np.random.Generator(np.random.PCG64(1997))
_FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SIGNED = "doc_id long, n_shingles long, set_key binary, signature binary"
_PATHS = "path binary, doc_id long, sketch binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column(1)):
            sets = shingle_sets(texts)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            full = np.flatnonzero(sizes)
            keys, signatures = np.zeros((len(sets), 2), np.uint64), np.zeros((len(sets), VALUES), np.uint32)
            if len(full):
                every = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                for k in range(VALUES):
                    signatures[full, k] = np.minimum.reduceat(every * _FACTORS[k], starts) >> np.uint64(32)
                for k in range(2):
                    keys[full, k] = np.add.reduceat(mix(every + np.uint64(k + 1)), starts)
            yield pa.record_batch(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array(sizes),
                    pa.array([x.tobytes() for x in keys], pa.binary()),
                    pa.array([x.tobytes() for x in signatures], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One path per class and order."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            values = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint32).reshape(-1, VALUES)
            sketches = pa.array([x.tobytes() for x in mix(values.astype(np.uint64)).astype(np.uint8)], pa.binary())
            for order in range(ORDERS):
                turned = np.roll(values, -order * (VALUES // ORDERS), axis=1).astype(np.uint64)
                level = np.full(len(values), order + 1, np.uint64)
                path, done = np.zeros((len(values), 5), ">u4"), 0
                for k, depth in enumerate(LEVELS):
                    for v in range(done, depth):
                        level = mix(level * np.uint64(0x9E3779B97F4A7C15) + turned[:, v])
                    done = depth
                    path[:, k + 1] = level >> np.uint64(32)
                    if k == 0:
                        path[:, 0] = level & np.uint64(0xFFFFFFFF)
                yield pa.record_batch(
                    [pa.array([x.tobytes() for x in path], pa.binary()), part.column(0), sketches], names=["path", "doc_id", "sketch"]
                )


def _spanning(left: np.ndarray, right: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Positions of the links of a few successive spanning forests, heaviest links first."""
    order = np.argsort(-weight, kind="stable")
    taken: list[int] = []
    for _ in range(FORESTS):
        root, rest = list(range(n)), []
        for i, a, b in zip(order.tolist(), left[order].tolist(), right[order].tolist(), strict=True):
            while root[a] != a:
                root[a] = a = root[root[a]]
            while root[b] != b:
                root[b] = b = root[root[b]]
            if a == b:
                rest.append(i)
            else:
                root[b] = a
                taken.append(i)
        order = np.array(rest, np.int64)
        if not rest:
            break
    return np.array(taken, np.int64)


def likely_links(region: np.ndarray, ids: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids of sorted forest rows that are near each other and look alike.

    An id is paired with itself if it has likely links that are left out.
    """
    left, right, alike = [], [], []
    for step in range(1, REACH + 1):
        at = np.flatnonzero(region[:-step] == region[step:])
        if not len(at):
            break
        share = (sketches[at] == sketches[at + step]).mean(axis=1)
        good = (share >= LIKELY) & (ids[at] != ids[at + step])
        left.append(at[good])
        right.append(at[good] + step)
        alike.append(share[good])
    if not left or not sum(map(len, left)):
        return ids[:0], ids[:0]
    a, b, weight = np.concatenate(left), np.concatenate(right), np.concatenate(alike)
    low, high = np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])
    # Estimates are a few hundredths off: each order breaks near-ties its own way, so orders try different links.
    chance = mix(low.astype(np.uint64) * np.uint64(31) + high.astype(np.uint64) + region[a].astype(np.uint64))
    keep = _spanning(a, b, weight + (chance >> np.uint64(40)) * (0.08 / 2**24), len(ids))
    left_out = np.ones(len(a), bool)
    left_out[keep] = False
    open_ids = np.unique(np.concatenate([low[left_out], high[left_out]]))
    return np.concatenate([low[keep], open_ids]), np.concatenate([high[keep], open_ids])


def _crowded(region: np.ndarray) -> np.ndarray:
    """Which sorted rows are in a region that has more of them than are compared with each other."""
    edges = np.zeros(len(region) + 1, np.int64)
    at = np.flatnonzero(region[:-REACH] == region[REACH:])
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REACH + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely links, and open ids paired with themselves."""
    tail: tuple[np.ndarray, ...] = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, VALUES), np.uint8))
    first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        region = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, 20)[:, :8].copy().view(np.uint64)[:, 0]
        sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, VALUES)
        rows = [np.concatenate(x) for x in zip(tail, (region, np.asarray(batch.column(1)), sketches), strict=True)]
        low, high = likely_links(*rows)
        tail = tuple(x[-REACH:] for x in rows)
        first = region[0] if first is None else first
        # The partition before may hold more of the first region.
        alone = np.unique(rows[1][_crowded(rows[0]) | (rows[0] == first)])
        yield pa.record_batch([pa.array(np.concatenate([low, alone])), pa.array(np.concatenate([high, alone]))], names=["a", "b"])
    if len(tail[0]):
        # The partition after may hold more of the last region.
        alone = np.unique(tail[1][tail[0] == tail[0][-1]])
        yield pa.record_batch([pa.array(alone), pa.array(alone)], names=["a", "b"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column(1)):
            sets = [x.tobytes() for x in shingle_sets(texts)]
            yield pa.record_batch([batch.column(0).slice(first, len(texts)), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = len(x) + len(y) - len(np.union1d(x, y))
            good.append(100 * both >= 75 * (len(x) + len(y) - both))
        yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets in chunks(batch.column(0)):
            yield pa.record_batch([pa.array(np.frombuffer(b"".join(sets), np.int64))], names=["shingle"])


def _frequencies(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how many sets have each."""
    total = sets.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    counted = sets.select("shingles").mapInArrow(_single_shingles, "shingle long").groupBy("shingle").count()
    rows = counted.where(F.col("count") > max(REACH, total / FREQUENT)).collect()
    found = np.array([(x[0], x[1]) for x in rows], np.int64).reshape(-1, 2)
    found = found[np.argsort(found[:, 0])]
    return found[:, 0], found[:, 1]


def _links_between(sets: DataFrame) -> DataFrame:
    """All pairs that may be similar enough and are in different components, from ``doc_id``, ``component`` and ``shingles``.

    Sets of sizes m and n with the wanted similarity share at least 3/7 (m + n)
    shingles.  So in any common order of shingles, the first they share has that
    many left from its place on, in both sets.
    """
    shared = sets.sparkSession.sparkContext.broadcast(_frequencies(sets))

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for batch in batches:
            for first, found in chunks(batch.column(2)):
                parts, rests = [], []
                for one in found:
                    one = np.frombuffer(one, np.int64)
                    often = np.zeros(len(one), np.int64)
                    if len(known):
                        place = np.minimum(np.searchsorted(known, one), len(known) - 1)
                        often = np.where(known[place] == one, counts[place], 0)
                    # The larger of two similar sets is at most 4/3 of the smaller.
                    short = len(one) - -(-3 * len(one) // 4) + 1
                    parts.append(one[np.lexsort((one, often))[:short]])
                    rests.append(len(one) - np.arange(short))
                owner = np.repeat(np.arange(len(found)), [len(x) for x in parts])
                rows = batch.select([0, 1]).slice(first, len(found)).take(pa.array(owner))
                sizes = np.array([len(x) // 8 for x in found])[owner]
                columns = [rows.column(0), rows.column(1), pa.array(np.concatenate(parts)), pa.array(sizes), pa.array(np.concatenate(rests))]
                yield pa.record_batch(columns, names=["doc_id", "component", "shingle", "size", "rest"])

    rows = sets.select("doc_id", "component", "shingles").mapInArrow(
        beginnings, "doc_id long, component long, shingle long, size long, rest long"
    )
    rows = materialize(rows)
    across = materialize(rows.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("shingle"))
    rows = materialize(rows.join(across, "shingle", "left_semi"))
    # Of the smaller set, the shared shingle is even nearer to the beginning.
    small, large = rows.where("7 * rest >= 6 * size").alias("s"), rows.alias("l")
    similar = "s.shingle = l.shingle and s.component <> l.component and (s.size < l.size or s.size = l.size and s.doc_id < l.doc_id)"
    enough = "7 * s.rest >= 3 * (s.size + l.size) and 7 * l.rest >= 3 * (s.size + l.size)"
    return small.join(large, F.expr(f"{similar} and {enough}")).select(F.col("s.doc_id").alias("a"), F.col("l.doc_id").alias("b")).distinct()


def _of_similar_size(links: DataFrame, signed: DataFrame) -> DataFrame:
    """Links between sets of which the smaller has at least 0.75 times the size of the larger, as similar sets do."""
    sizes = signed.groupBy("doc_id").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    a, b = (sizes.select(F.col("doc_id").alias(x), F.col("least").alias(f"{x}_least"), F.col("most").alias(f"{x}_most")) for x in ("a", "b"))
    return links.join(a, "a").join(b, "b").where("4 * a_most >= 3 * b_least and 4 * b_most >= 3 * a_least").select("a", "b")


def _confirmed(links: DataFrame, sets: DataFrame) -> DataFrame:
    """The links whose full shingle sets are similar enough."""
    pairs = (
        links.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_shingles")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_shingles")), "b")
        .select("a", "b", "a_shingles", "b_shingles")
    )
    return pairs.mapInArrow(_confirm, "a long, b long")


def _probably_among(rows: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """Leave out most rows whose ``key`` is not in the only column of ``keys``, and none whose key is, without a shuffle of rows.

    A bit is set for the hash of every wanted key.  The table of bits has at most
    ``FILTER_WORDS`` rows however many keys there are, so all executors can have it.
    """
    hashed = keys.select(F.xxhash64(keys.columns[0]).alias("hash"))
    bits = hashed.select(F.expr(f"pmod(hash, {FILTER_WORDS})").alias("_word"), F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 58) as int))").alias("bit"))
    table = F.broadcast(bits.groupBy("_word").agg(F.bit_or("bit").alias("_bits")))
    place = F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")
    joined = rows.join(table, F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)) == table["_word"])
    return joined.where(F.getbit("_bits", place) == 1).select(rows.columns)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group ``documents`` (``doc_id`` long, ``text`` string) by near-duplicate text.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest document id that links reach, the document's own
    included) and ``kept`` (whether the document is that one).

    Null and word-free texts have no shingles and stay alone.  Texts of one to
    four words link only with the same word sequence.  Rows that repeat a
    ``doc_id`` count as one document; a row without ``doc_id`` is compared with
    nothing and returned with a null ``component_id`` and ``kept`` true.  Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(_sign, _SIGNED))
    comparable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(comparable.groupBy("set_key", "signature").agg(F.min("doc_id").alias("class_id")))

    paths = classes.select("class_id", "signature").mapInArrow(_plant, _PATHS)
    # A class that is alone in its region of an order has no neighbours there.
    region = F.substring("path", 1, 8)
    shared = materialize(paths.groupBy(region.alias("region")).count().where("count > 1").select("region"))
    paths = _probably_among(paths, shared, region)
    forest = paths.repartitionByRange("path", "doc_id").sortWithinPartitions("path", "doc_id")
    links = materialize(forest.mapInArrow(_neighbours, "a long, b long").distinct())

    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Repeated rows go before texts become sets, as sets are several times larger in a shuffle.
    # An inner join, as Spark would move a semi join in front of the filter and shuffle all texts.
    linked = _probably_among(texts, ends, F.col("doc_id")).join(ends, "doc_id").distinct()
    sets = materialize(linked.mapInArrow(_shingle_rows, "doc_id long, shingles binary"))
    groups = connected_components(_confirmed(_of_similar_size(links.where("a <> b"), comparable), sets))

    open_sets = sets.join(links.where("a = b").select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    open_sets = open_sets.join(groups, open_sets["doc_id"] == groups["node"], "left")
    open_sets = materialize(open_sets.select("doc_id", F.coalesce("component", "doc_id").alias("component"), "shingles"))
    more = materialize(_confirmed(_links_between(open_sets), open_sets))
    if not more.isEmpty():
        groups = connected_components(more.union(groups.select("node", "component")))

    labelled = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("set_key"))
    found = signed.select("doc_id", "n_shingles", own.alias("set_key")).join(labelled, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
