"""Align the tokens of two tokenizers, and find which ids of both usually stand for the same text.

No token of either reaches over a space between two words, so texts are cut there into
windows that have the same tokens alone as in their text.  Each worker remembers the
tokens and links of frequent windows: it tokenises and aligns only new ones, all those of
a block at once, and looks up most words.

Documents are kept in blocks of bounded size, with one list of linked id pairs for each
block.  Corpus-wide counts are joined to these lists and not to the documents, so
frequent pairs travel once per block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from nftally.llm.storage import materialize
from nftally.llm.words import chunks

BLOCK_BYTES = 1 << 20
#: Characters of all windows that each worker remembers before it forgets the rare ones.
REMEMBERED = 2_000_000
#: Split pattern of the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, groups_sha256 string"
_BLOCK = f"documents array<struct<{_DOCUMENT.replace(' ', ': ').replace(',:', ',')}>>, a array<int>, b array<int>, held array<int>, text array<int>, pair array<int>, links array<int>"


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """Read both vocabularies on the driver: a byte-level one of ``tokenizers`` and one of ``sentencepiece``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _byte_of_character() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in own]
    return {chr(x): x for x in own} | {chr(0x100 + i): x for i, x in enumerate(others)}


class ByteTokens:
    """Ids and bytes of a byte-level vocabulary; special tokens inside texts are plain text."""

    def __init__(self, definition: str):
        values, made = _byte_of_character(), json.loads(definition)
        special = {x["id"] for x in made["added_tokens"]}
        self.bytes = {i: bytes(values[c] for c in token) for token, i in made["model"]["vocab"].items() if i not in special}
        self._library = Tokenizer.from_str(definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self._fast = tiktoken.Encoding("a", pat_str=_PATTERN, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens={})
        self._same: dict[str, bool] = {}

    def _agree(self, character: str) -> bool:
        """Whether both libraries class a character beyond ASCII alike."""
        if character not in self._same:
            probes = [f" {a}{character}{b}" for a in ("a", "1", "!") for b in ("a", "1", "!", " ")]
            self._same[character] = all(self._fast.encode_ordinary(x) == self._slow(x) for x in probes)
        return self._same[character]

    def _slow(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[list[int]]:
        """What ``tokenizers`` gives for each text, mostly computed by the faster ``tiktoken``."""
        return [self._fast.encode_ordinary(x) if x.isascii() or all(map(self._agree, set(x))) else self._slow(x) for x in texts]


class PieceTokens:
    """Ids and bytes of a sentencepiece model, which puts a space before the text."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        self.bytes = {i: bytes([int(x[3:5], 16)]) if self._model.is_byte(i) else x.replace("▁", " ").encode() for i, x in pieces}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class _Side:
    """Tokens of many windows in a row: ids, how many each window has, and where their bytes end."""

    def __init__(self, ids: list[list[int]], lengths: np.ndarray):
        self.counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.counts.sum())
        self.ends = np.cumsum(lengths[self.ids])


class Aligner:
    """Cuts texts into windows, aligns each different window once and sums up documents."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteTokens(byte_level), PieceTokens(pieces)
        self._lengths = [self._sizes(x.bytes) for x in (self.a, self.b)]
        # A piece with a space after other characters could reach over a cut: texts then stay whole.
        crossing = any(b" " in x.lstrip(b" ") for x in self.b.bytes.values())
        self._between = re.compile("(?!)" if crossing else r" (?<=\S.)(?=\S)")
        #: Ids as text: of A inside and at the end of a group, then the same of B.
        self._names = [f"{i}{end}" for ends, x in zip((",|", ",;"), self._lengths, strict=True) for end in ends for i in range(len(x))]
        self._known: dict[str, int] = {}
        self._size = 0
        #: For each window: its groups as text, how often it came, and its number of A tokens, B tokens, groups and pairs.
        self._text: list[str] = []
        self._came, self._counts = np.zeros(0, np.int64), np.zeros((0, 4), np.int64)
        #: The pairs of all windows, as A's id times the size of B's vocabulary plus B's id.
        self._pairs = np.zeros(0, np.int64)

    @staticmethod
    def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
        lengths = np.zeros(max(tokens) + 1, np.int64)
        lengths[list(tokens)] = list(map(len, tokens.values()))
        return lengths

    def _forget(self) -> None:
        """Keep only windows that came more than once since the last time, the most frequent first, up to half of the limit."""
        keys, often = list(self._known), np.flatnonzero(self._came > 1)
        often = often[np.argsort(-self._came[often], kind="stable")]
        sizes = np.cumsum([len(keys[i]) + 1 for i in often.tolist()])
        kept = often[: np.searchsorted(sizes, REMEMBERED // 2, side="right")]
        self._known = {keys[i]: n for n, i in enumerate(kept.tolist())}
        self._size = int(sizes[len(kept) - 1]) if len(kept) else 0
        self._text = [self._text[i] for i in kept.tolist()]
        self._pairs = self._pairs_of(kept)
        self._came, self._counts = np.zeros(len(kept), np.int64), self._counts[kept]

    def _pairs_of(self, windows: np.ndarray) -> np.ndarray:
        """The pairs of the given windows, one after another."""
        sizes, first = self._counts[windows, 3], (np.cumsum(self._counts[:, 3]) - self._counts[:, 3])[windows]
        return self._pairs[np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)]

    def _window(self, new: list[str]) -> None:
        """Tokenise, align and remember new windows; one that either tokenizer changes gets no tokens."""
        spaced = [" " + x for x in new]
        ids = [self.a.encode(spaced), self.b.encode(new)]
        bytes_a, bytes_b = self.a.bytes.__getitem__, self.b.bytes.__getitem__
        for i, (text, in_a, in_b) in enumerate(zip(spaced, *ids, strict=True)):
            whole = text.encode()
            if b"".join(map(bytes_a, in_a)) != whole or b"".join(map(bytes_b, in_b)) != whole:
                ids[0][i], ids[1][i] = [], []
        a, b = (_Side(*x) for x in zip(ids, self._lengths, strict=True))
        # Between two neighbouring ends, of whichever side, lies what one pair shares.
        ends = np.union1d(a.ends, b.ends)
        at_a, at_b = np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)
        shared = ends[(a.ends[at_a] == ends) & (b.ends[at_b] == ends)]
        group_a, group_b = np.searchsorted(shared, a.ends), np.searchsorted(shared, b.ends)
        names = np.empty(len(a.ids) + len(b.ids), np.int64)
        n, m = map(len, self._lengths)
        names[np.arange(len(a.ids)) + np.searchsorted(group_b, group_a)] = a.ids + n * (a.ends == shared[group_a])
        names[np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, side="right")] = 2 * n + b.ids + m * (b.ends == shared[group_b])
        written = list(map(self._names.__getitem__, names.tolist()))
        bounds = np.append(0, np.cumsum(a.counts + b.counts)).tolist()
        self._text.extend("".join(written[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True))
        stops = np.append(0, a.ends)[np.cumsum(a.counts)]
        found = [np.diff(np.searchsorted(x, stops, side="right"), prepend=0) for x in (shared, ends)]
        self._counts = np.concatenate([self._counts, np.stack([a.counts, b.counts, *found], axis=1)])
        self._pairs = np.concatenate([self._pairs, a.ids[at_a] * m + b.ids[at_b]])
        self._came = np.append(self._came, np.zeros(len(new), np.int64))
        self._known.update(zip(new, range(len(self._known), len(self._text)), strict=True))
        self._size += sum(map(len, spaced))

    def align(self, texts: list[str]) -> tuple[dict[str, list], dict[str, np.ndarray]]:
        """Columns with a value for each text, and the links of all texts.

        Links are the different pairs ``a`` and ``b`` with the number of texts that have
        them (``held``), and for every ``text`` and ``pair`` (by position) how many ``links`` it has.
        """
        if self._size > REMEMBERED:
            self._forget()
        cut = [self._between.split(x) if x else [] for x in texts]
        words = list(chain.from_iterable(cut))
        if new := set(words).difference(self._known):
            self._window(list(new))
        windows = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        self._came += np.bincount(windows, minlength=len(self._came))
        owners = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        # A text with a changed window is changed as a whole.
        changed = np.bincount(owners[self._counts[windows, 0] == 0], minlength=len(texts)) > 0
        windows, owners = windows[~changed[owners]], owners[~changed[owners]]
        bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
        sums = np.append(np.zeros((1, 4), np.int64), np.cumsum(self._counts[windows], axis=0), axis=0)[bounds]
        groups, bounds = list(map(self._text.__getitem__, windows.tolist())), bounds.tolist()
        columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), np.diff(sums, axis=0).T.tolist(), strict=True))
        columns["groups"] = ["".join(groups[i:j])[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        n, m = map(len, self._lengths)
        held, links = np.unique(np.repeat(owners, self._counts[windows, 3]) * (n * m) + self._pairs_of(windows), return_counts=True)
        text, pair = np.divmod(held, n * m)
        different, pair = np.unique(pair, return_inverse=True)
        found = {"a": different // m, "b": different % m, "held": np.bincount(pair, minlength=len(different)), "text": text, "pair": pair, "links": links}
        return columns, found


def align_in_blocks(documents: DataFrame, files: tuple[str, bytes], keep_groups: bool = True) -> DataFrame:
    """Tokenise and align all texts: one row for each block of documents, with the links that :meth:`Aligner.align` finds."""
    shared = documents.sparkSession.sparkContext.broadcast(files)
    names = StructType.fromDDL(_DOCUMENT).names
    types = to_arrow_schema(StructType.fromDDL(_BLOCK))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for first, texts in chunks(batch.column(1), BLOCK_BYTES):
                columns, links = aligner.align([x.decode("utf-8", "replace") for x in texts])
                columns["doc_id"] = batch.column(0).slice(first, len(texts)).to_pylist()
                columns["groups_sha256"] = [sha256(x.encode()).hexdigest() if x else "" for x in columns["groups"]]
                if not keep_groups:
                    columns["groups"] = [None] * len(texts)
                rows = [dict(zip(names, row, strict=True)) for row in zip(*(columns[x] for x in names), strict=True)]
                yield pa.record_batch([pa.array([x], t.type) for x, t in zip([rows, *links.values()], types, strict=True)], schema=types)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(align, _BLOCK).withColumn("block", F.monotonically_increasing_id())


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up over each document's links how many documents hold their pairs, and which pairs are the best of their A id."""
    for batch in batches:
        for row in batch.to_struct_array():
            documents = row["documents"].values
            text, pair, links = (np.asarray(row[x].values) for x in ("text", "pair", "links"))
            counts = np.zeros((2, len(text)), np.int64)
            if len(text):
                found = row["counts"].values
                order = np.argsort(np.asarray(found.field("place")))
                counts[0] = links * np.asarray(found.field("best"))[order][pair]
                counts[1] = links * np.asarray(found.field("n"))[order][pair]
            sums = np.append(np.zeros((2, 1), np.int64), counts.cumsum(axis=1), axis=1)[:, np.searchsorted(text, np.arange(len(documents) + 1))]
            yield pa.record_batch([*documents.flatten(), *map(pa.array, np.diff(sums))], names=[*documents.type.names, "n_best", "count_sum"])


def align_tokens(documents: DataFrame, files: tuple[str, bytes], keep_groups: bool = True) -> DataFrame:
    """Align every ``text`` of ``documents`` (with ``doc_id``) between two tokenizers.

    ``files`` is what :func:`tokenizer_files` reads: A is the byte-level vocabulary, which
    gets a space before the text, and B the sentencepiece model, which adds one itself.
    Returns for each row ``doc_id`` and

    - ``n_a``, ``n_b``: tokens of both,
    - ``groups``: ids between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``
      (null without ``keep_groups``), with their number ``n_groups`` and ``groups_sha256``,
    - ``n_links``: pairs of an A and a B token that share bytes,
    - ``n_best``: links whose id pair is held linked by as many documents as any pair of its A id,
    - ``count_sum``: over all links, how many documents hold their id pair linked.

    Null and empty texts, and texts that either tokenizer changes, have no tokens: their
    counts are 0 and their digest is empty.  Rows that repeat a ``doc_id`` count as documents
    of their own; other columns are ignored; an empty table gives an empty result.
    """
    blocks = materialize(align_in_blocks(documents, files, keep_groups))
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "held")).alias("place", "p")).select("block", "place", "p.*")
    # An A id has at most as many partners as B has ids.
    highest = F.max("n").over(Window.partitionBy("a"))
    counts = materialize(pairs.groupBy("a", "b").agg(F.sum("held").alias("n")).withColumn("best", (F.col("n") == highest).cast("int")))
    found = pairs.join(counts, ["a", "b"]).groupBy("block").agg(F.collect_list(F.struct("place", "n", "best")).alias("counts"))
    joined = blocks.join(found, "block", "left").select("documents", "text", "pair", "links", "counts")
    return joined.mapInArrow(_count_links, f"{_DOCUMENT}, n_best long, count_sum long")
