"""Token ids in training order, as shards of fixed-stride binary records.

Texts are encoded and packed into sequences of equal length.  A keyed Feistel
network permutes the numbers 0 .. N - 1 of all sequences: this is a shuffle that
needs no sort, and any slot's sequence can be computed without a table.  Sequences
go to their slots by range, so that each shard is a run of slots written in order.
Sequence s of the whole order is at a known offset of a known shard, and training
resumes by seeking there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.llm.storage import materialize
from nftally.llm.words import mix

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 512
KEY = 20240131
#: Words that each Python worker remembers.
REMEMBERED = 600_000

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permuted(numbers: np.ndarray, size: int, key: int = KEY, rounds: int = 8) -> np.ndarray:
    """Slots of sequence numbers: a permutation of 0 .. size - 1.

    The network permutes the next power of four; numbers that leave the range walk
    on along their cycle until they are back in it.
    """
    half = np.uint64(max((max(size - 1, 1).bit_length() + 1) // 2, 1))
    low = np.uint64((1 << int(half)) - 1)
    slots, out = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(out):
        left, right = slots[out] >> half, slots[out] & low
        for i in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * rounds + i) & 0xFFFFFFFFFFFF)) & low)
        slots[out] = left << half | right
        out = out[slots[out] >= size]
    return slots.astype(np.int64)


class _Words(dict):
    """Ids of words after a space, encoded when first asked for."""

    def __init__(self, coding: tiktoken.Encoding):
        super().__init__()
        self._encode = coding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self._encode(" " + word)
        packed = self[word] = pack(f"<{len(ids)}H", *ids)
        return packed


class _Encoder:
    """Byte-level token ids below 2**16; remembers recent words."""

    def __init__(self, ranks: str):
        table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.end = len(table)
        if self.end >= 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        self._coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._words = _Words(self._coding)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 16-bit integers."""
        if "  " in text:
            return np.array(self._coding.encode_ordinary(text), "<u2").tobytes()
        # Tokens begin at single spaces, so words can be encoded one by one.
        first, *words = text.split(" ")
        start = np.array(self._coding.encode_ordinary(first), "<u2").tobytes()
        return start + b"".join(map(self._words.__getitem__, words))


def vocabulary_ranks(path: str | None = None) -> str:
    """Read a rank file on the driver; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def pack_sequences(documents: DataFrame, ranks: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every ``text`` and cut the stream of tokens into sequences.

    Texts of a partition follow each other, each closed by the end token (the id
    after the last of the vocabulary).  The last sequence of a partition is filled up with end
    tokens.  Returns ``part``, ``row``, ``n_tokens`` (without the filling) and ``tokens``
    (binary, little-endian unsigned 16-bit).  Null and empty texts leave no trace.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _Encoder(shared.value), TaskContext.get().partitionId()
        end, stride = np.array([encoder.end], "<u2").tobytes(), 2 * length
        rest, row = bytearray(), 0

        def rows(tokens: list[bytes], last: int) -> pa.RecordBatch:
            sizes = [length] * (len(tokens) - 1) + [last]
            columns = [pa.array([part] * len(tokens), pa.int32()), pa.array(range(row, row + len(tokens)), pa.int64()), pa.array(sizes, pa.int32())]
            return pa.record_batch([*columns, pa.array(tokens, pa.binary())], names=["part", "row", "n_tokens", "tokens"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    rest += encoder.encode(text) + end
                if len(rest) >= 256 * stride:
                    full = len(rest) // stride
                    yield rows([bytes(rest[i * stride : (i + 1) * stride]) for i in range(full)], length)
                    row += full
                    del rest[: full * stride]
        tokens = [bytes(rest[i : i + stride]) for i in range(0, len(rest), stride)]
        if tokens:
            last = len(tokens[-1]) // 2
            tokens[-1] += end * (length - last)
            yield rows(tokens, last)

    return documents.select(F.col("text").cast("string")).mapInArrow(pack_part, "part int, row long, n_tokens int, tokens binary")


def shards_in_order(sequences: DataFrame, key: int = KEY, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Give every sequence its slot and join the slots of each shard.

    ``sequences`` is what :func:`pack_sequences` returns.  Returns one row per shard:
    ``shard``, ``first_slot``, ``n_sequences``, ``stride`` (bytes of a sequence),
    ``n_tokens`` and ``payload``, whose bytes ``i * stride`` to ``(i + 1) * stride``
    are the sequence of slot ``first_slot + i``.  All shards but the last are full.
    """
    sequences = materialize(sequences)
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    firsts = {x["part"]: x["first"] for x in parts.select("part", (F.sum("n").over(before) - F.col("n")).alias("first")).collect()}
    total = sequences.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([firsts[x] for x in batch.column(0).to_pylist()], np.int64)
            slots = permuted(first + np.asarray(batch.column(1)), total, key)
            yield pa.record_batch([pa.array(slots), batch.column(2), batch.column(3)], names=["slot", "n_tokens", "tokens"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: list[int] = []
        sizes: list[int] = []
        tokens: list[bytes] = []

        def shard(n: int) -> pa.RecordBatch:
            row = (slots[0] // shard_sequences, slots[0], n, len(tokens[0]), sum(sizes[:n]), b"".join(tokens[:n]))
            del slots[:n], sizes[:n], tokens[:n]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["shard", "first_slot", "n_sequences", "stride", "n_tokens", "payload"])

        for batch in batches:
            for slot, size, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if slots and slot // shard_sequences != slots[0] // shard_sequences:
                    yield shard(len(slots))
                slots.append(slot)
                sizes.append(size)
                tokens.append(ids)
        if slots:
            yield shard(len(slots))

    shards = -(-total // shard_sequences)
    tasks = max(1, min(shards, int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    placed = sequences.mapInArrow(place, "slot long, n_tokens int, tokens binary")
    shard_of = F.floor(F.col("slot") / shard_sequences)
    ranged = placed.repartitionById(tasks, F.floor(shard_of * tasks / max(shards, 1)).cast("int")).sortWithinPartitions("slot")
    return ranged.mapInArrow(join, "shard long, first_slot long, n_sequences long, stride long, n_tokens long, payload binary")


def write_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Write each shard's payload to ``shard-<number>.bin`` in a new folder that all executors reach.

    Returns the other columns and ``file``.  A task that is run again writes the same
    bytes, and a file appears under its name only when it is complete.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            files = [f"{root}/shard-{x:08d}.bin" for x in batch.column(0).to_pylist()]
            for file, payload in zip(files, batch.column(5), strict=True):
                with store.open_output_stream(f"{file}.{attempt}") as out:
                    out.write(payload.as_buffer())
                store.move(f"{file}.{attempt}", file)
            yield pa.record_batch([*batch.columns[:5], pa.array(files)], names=[*batch.schema.names[:5], "file"])

    return shards.mapInArrow(write, "shard long, first_slot long, n_sequences long, stride long, n_tokens long, file string")
