"""Draw documents that resemble a target corpus, by importance weights over hashed word runs.

Every run of one to three words falls into one of 10,000 buckets.  A bucket that the
target uses more often than all documents do has a positive gain, and a document's
weight is the sum of the gains of its runs.

Weights are added up bit by bit.  A document's bucket counts are cut into bit planes:
plane j has one bit for each bucket, and tells whether 2**j is part of its count.
The gains are cut alike, in two's complement.  The bits that a plane of counts and a
plane of gains share, counted and multiplied by both powers of two, sum up to the
exact weight.

Documents are drawn without replacement by the Gumbel-top-k rule: a random number
that depends on the document's id alone is added to its weight, and the highest
sums win.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.llm.storage import materialize
from nftally.llm.texts import map_texts
from nftally.llm.words import Runs, chunks

BUCKETS = 10_000
RUN_WORDS = 3
LEAST_WORDS = 20

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
#: Texts whose bit planes are made at once, and bits of a plane, filled up to whole 64-bit integers.
_TEXTS, _WIDTH = 128, -(-BUCKETS // 64) * 64
#: Zero bytes that a checksum register can pass at once.
_STRIDE = 64


def _register_tables() -> tuple[np.ndarray, np.ndarray]:
    """How one byte changes a checksum register, and how each of its four bytes changes over 0 to ``_STRIDE`` zero bytes."""
    step = np.array([zlib.crc32(bytes([i]), 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], np.uint32)
    passed = np.zeros((_STRIDE + 1, 4, 256), np.uint32)
    passed[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(_STRIDE):
        passed[n + 1] = step[passed[n] & 255] ^ passed[n] >> 8
    return step, passed


_STEP, _PASSED = _register_tables()


def _pass_zeros(register: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Checksum registers after ``n`` more zero bytes each."""
    now = np.minimum(n, _STRIDE)
    register = _PASSED[now, 0, register & 255] ^ _PASSED[now, 1, register >> 8 & 255] ^ _PASSED[now, 2, register >> 16 & 255] ^ _PASSED[now, 3, register >> 24]
    far = np.flatnonzero(n > _STRIDE)
    rest = n[far] - _STRIDE
    while len(far):
        register[far] = _pass_zeros(register[far], np.minimum(rest, _STRIDE))
        far, rest = far[rest > _STRIDE], rest[rest > _STRIDE] - _STRIDE
    return register


def _word_registers(runs: Runs, lengths: np.ndarray) -> np.ndarray:
    """The checksum register after each word, from an empty register."""
    register = np.zeros(len(lengths), np.uint32)
    order = np.argsort(-lengths, kind="stable")
    far = int((lengths > _STRIDE).sum())
    for i in order[:far]:
        register[i] = zlib.crc32(runs.data[runs.starts[i] : runs.ends[i]].tobytes(), 0xFFFFFFFF) ^ 0xFFFFFFFF
    order = order[far:]
    ends = np.searchsorted(-lengths[order], -np.arange(_STRIDE), side="left")
    for i, n in enumerate(ends.tolist()):
        if not n:
            break
        at = order[:n]
        register[at] = _STEP[(register[at] ^ runs.data[runs.starts[at] + i]) & 255] ^ register[at] >> 8
    return register


def run_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every run of one to three words, and the number of words of each text.

    A bucket is the CRC-32 of the run's words, joined by one space, modulo 10,000.
    """
    runs = Runs(texts, _WORD)
    lengths, text = runs.ends - runs.starts, runs.text
    words = _word_registers(runs, lengths)
    # A space and the word, from an empty register.
    spaced = _pass_zeros(np.full(len(words), _STEP[ord(" ")]), lengths) ^ words
    register = _pass_zeros(np.full(len(words), 0xFFFFFFFF, np.uint32), lengths) ^ words
    owners, buckets = [text], [(register ^ 0xFFFFFFFF) % BUCKETS]
    for n in range(1, RUN_WORDS):
        register = _pass_zeros(register[:-1], lengths[n:] + 1) ^ spaced[n:]
        inside = text[n:] == text[:-n]
        owners.append(text[n:][inside])
        buckets.append((register[inside] ^ 0xFFFFFFFF) % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                total += np.bincount(run_buckets(part)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every bucket counted once more."""
    here, there = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * here / ((documents + 1.0) * there)
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _planes(bits: np.ndarray) -> np.ndarray:
    """Rows of ``_WIDTH`` truth values as rows of 64-bit integers."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bit planes of signed gains, and what a bit of each plane is worth."""
    n = int(np.abs(gains).max()).bit_length() + 1
    bits = np.zeros((n, _WIDTH), bool)
    bits[:, :BUCKETS] = gains >> np.arange(n)[:, None] & 1
    return _planes(bits), [1 << k for k in range(n - 1)] + [-(1 << n - 1)]


def sum_gains(owners: np.ndarray, buckets: np.ndarray, n_texts: int, planes: np.ndarray, worth: list[int]) -> np.ndarray:
    """Sum of the gains of each text's runs, from bit planes of its bucket counts."""
    places, counts = np.unique(owners * _WIDTH + buckets, return_counts=True)
    sums = np.zeros(n_texts, np.int64)
    for first in range(0, n_texts, _TEXTS):
        n = min(_TEXTS, n_texts - first)
        here = slice(*np.searchsorted(places, [first * _WIDTH, (first + n) * _WIDTH]))
        for j in range(int(counts[here].max(initial=0)).bit_length()):
            bits = np.zeros(n * _WIDTH, bool)
            bits[places[here][counts[here] >> j & 1 == 1] - first * _WIDTH] = True
            plane = _planes(bits.reshape(n, _WIDTH))
            used = np.flatnonzero(plane.any(axis=1))
            for gain, value in zip(planes, worth, strict=True):
                sums[first + used] += (value << j) * np.bitwise_count(plane[used] & gain).sum(axis=1, dtype=np.int64)
    return sums


def weigh_documents(documents: DataFrame, target: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``n_features`` (word runs) and ``weight`` to documents.

    Both inputs have a column ``text``; other columns of ``documents`` are kept, and
    replaced where they have an output's name.  Words are runs of ASCII letters (in lower
    case), digits and characters beyond ASCII.  Null texts and texts without words have
    weight 0; an empty table on either side counts as a corpus without words.
    """
    planes, worth = gain_planes(bucket_gains(bucket_counts(documents), bucket_counts(target)))

    def weigh(texts: list[str]) -> list[pa.Array]:
        owners, buckets, words = run_buckets([x.encode() for x in texts])
        return [pa.array(x) for x in (words, np.bincount(owners, minlength=len(texts)), sum_gains(owners, buckets, len(texts), planes, worth))]

    return map_texts(documents, "n_words long, n_features long, weight long", weigh, keep_text=keep_text)


def draw_by_weight(weighted: DataFrame, percent: int = 5, seed: int = 42, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``score`` and the ``rank`` of the drawn documents, from 1; it is null for the others.

    ``weighted`` has ``doc_id``, ``n_words`` and ``weight``.  Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn (rounded down): those with the
    highest scores, ties going to the smaller ``doc_id``.  Rows that repeat an id each take
    part; a null id counts as an empty one and comes last among ties.

    Rows are ranked in ranges of the order, numbered each for itself and then moved up by
    the sizes of the ranges before, so no task sorts them all.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance))))
    order = [F.col("n_words") < least_words, F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = materialize(scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= least_words).alias("eligible")).orderBy("_range").collect()
    drawn = sum(x["eligible"] for x in sizes) * percent // 100
    before, at = [], 0
    for x in sizes:
        before.append((x["_range"], at))
        at += x["n"]
    # One row for each range, so the table is no longer than the list of partitions.
    offsets = F.broadcast(weighted.sparkSession.createDataFrame(before, "_range int, _before long"))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return ranges.join(offsets, "_range").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_range", "_before")
