"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a word's prefix always ends in one particular token, and that
token is the only vocabulary match at this place whose predecessor, the last token
of the shorter prefix, would not have merged with it.  So it is enough to store
the last token of every prefix, shortest prefix first, and to follow these tokens
back from the end of the word: this gives exactly the tokens that merging pairs by
rank gives.

All distinct words of a chunk advance together, one prefix length at a time.
Vocabulary matches are found by the hashes of all suffixes of a prefix.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from hashlib import sha256
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from nftally.llm.texts import map_texts
from nftally.llm.words import Runs, running_sums

WORD_END = "</w>"
#: Words up to this many bytes advance together; longer ones go in a group of their own.
SHORT = 40

_NEVER = 1 << 40
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_TAG = np.uint64(0xD6E8FEB86659FD93)


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write visible bytes as themselves and the others as characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point, as the version of Unicode in ``tokenizers`` has it."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        split = Split(Regex(pattern), "removed", invert=True)
        for block in range(0, len(classes), 0x800):
            if block != 0xD800:  # surrogates
                for _, (start, end) in split.pre_tokenize_str("".join(map(chr, range(block, block + 0x800)))):
                    classes[block + start : block + end] = kind
    return classes


class WordEncoder:
    """Encodes texts with a ``tokenizers`` JSON file of a lower-casing BPE vocabulary with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splits = spec["model"], [x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END or splits != [_PATTERN]:
            raise ValueError("a BPE vocabulary with word ends, split at letters, numbers and contractions, is needed")
        vocabulary = model["vocab"]
        self._special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self._split_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        named = {i: t.encode() for t, i in [*vocabulary.items(), *self._special.items()]}
        self.tokens = [named.get(i, b"") for i in range(max(named) + 1)]
        self._merges: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, tuple[int, int]]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            pair = vocabulary[a], vocabulary[b]
            self._merges[pair] = rank
            self._made.setdefault(vocabulary[a + b], (rank, pair))
        self._edges: tuple[dict, dict] = ({}, {})
        self._classes = _character_classes()
        self._index(vocabulary)
        #: Answers of pair tests: each slot keeps the last pair it was asked for.
        self._pairs, self._answers = np.full(1 << 21, -1, np.int64), np.zeros(1 << 21, bool)

    def _index(self, vocabulary: dict[str, int]) -> None:
        """Hash the tokens that merging can produce, by the bytes they stand for."""
        codes = _byte_characters()
        usable = [(t, i) for t, i in vocabulary.items() if self._forms(i)]
        plain = [bytes(codes[c] for c in t.removesuffix(WORD_END)) for t, _ in usable]
        runs = Runs([b"\0".join(plain)], np.ones(256, bool), fold=False)
        ends = np.cumsum([len(x) + 1 for x in plain])
        lengths = np.array([len(x) for x in plain])
        hashes = runs.between(ends - lengths, ends)
        final = np.array([t.endswith(WORD_END) for t, _ in usable])
        hashes[final] ^= _TAG
        order = np.argsort(hashes)
        self._hashes, self._ids = hashes[order], np.array([i for _, i in usable])[order]
        self._lengths = np.unique(lengths)[::-1].tolist()
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[hashes >> np.uint64(44)] = True

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Parts at the left (0) or right (1) edge of a token while it forms, each with the rank of the merge that absorbs it."""
        known = self._edges[side].get(token)
        if known is None:
            known = [(token, _NEVER)]
            if token in self._made:
                rank, parts = self._made[token]
                known = [*self._edge(parts[side], side)[:-1], (parts[side], rank), (token, _NEVER)]
            self._edges[side][token] = known
        return known

    def _forms(self, token: int) -> bool:
        """Whether merging the token's own characters by rank gives the token."""
        made = self._made.get(token)
        return not made or self._forms(made[1][0]) and self._forms(made[1][1]) and self._apart(*made[1], below=made[0])

    def _apart(self, before: int, token: int, below: int = _NEVER) -> bool:
        """Whether no merge of a rank under ``below`` joins parts of two neighbouring tokens while they form.

        Ranks only rise while a text is merged, and of equal pairs the left one goes first.
        """
        left, right, merges = self._edge(before, 1), self._edge(token, 0), self._merges
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = merges.get((a, b), below)
            if rank < below and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _compatible(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pairs = before << 20 | tokens
        slots = ((pairs.astype(np.uint64) * _TAG) >> np.uint64(43)).astype(np.int64)
        new = np.flatnonzero(self._pairs[slots] != pairs)
        good = self._answers[slots]
        if len(new):
            asked, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            answers = np.array([self._apart(p >> 20, p & 0xFFFFF) for p in asked.tolist()])
            good[new] = answers[back]
            self._pairs[slots[new[first]]], self._answers[slots[new[first]]] = asked, answers
        return good

    def _pieces(self, texts: list[str]) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray]:
        """Cut lower-case texts into words: letters, single numbers, contractions, and runs of anything else."""
        points = np.frombuffer(("\n" + "\n".join([*texts, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self._classes[points]
        starts = (kinds != np.roll(kinds, 1)) | (kinds == _NUMBER)
        marks = np.flatnonzero((points == 0x27) & starts)
        if len(marks):
            padded = np.append(points, [0, 0])
            for contraction in _CONTRACTIONS:
                codes = [ord(c) for c in contraction[1:]]
                at = marks[np.all([padded[marks + k + 1] == c for k, c in enumerate(codes)], axis=0)]
                starts[at + 1] = False
                after = at + len(contraction)
                starts[after[kinds[after] != _SPACE]] = True
        begins = np.flatnonzero(starts)
        offsets = np.cumsum(1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF))
        first = np.append(0, offsets)[begins]
        last = np.append(first[1:], offsets[-1])
        word = kinds[begins] != _SPACE
        data = [x.encode("utf-8", "surrogatepass") for x in texts]
        runs = Runs([b"\n".join([*data, b""])], np.ones(256, bool), fold=False)
        bounds = np.cumsum([len(x) + 1 for x in data])
        first, last = first[word], last[word]
        return runs, first, last, np.searchsorted(bounds, first - 1, side="right")

    def _encode_words(self, runs: Runs, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and how many each word has."""
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        places = np.append(0, np.cumsum(sizes))
        # Prefix k of word w is at places[w] + k - 1; what is stored there is its last token and that token's length.
        last, back = np.full(places[-1], -1, np.int64), np.zeros(places[-1], np.int64)
        shift = np.repeat(starts - places[:-1], sizes)
        sums, down = running_sums(runs.data[np.arange(places[-1]) + shift])
        depth = np.arange(places[-1]) - np.repeat(places[:-1], sizes) + 1
        tag = np.zeros(places[-1], np.uint64)
        tag[places[1:] - 1] = _TAG
        matches = []
        for length in self._lengths:
            stop = places[np.searchsorted(-sizes, -length, side="right")]
            if stop:
                hashes = (sums[length : stop + 1] - sums[: stop + 1 - length]) * down[: stop + 1 - length] ^ tag[length - 1 : stop]
                maybe = np.flatnonzero(self._maybe[hashes >> np.uint64(44)])
                maybe = maybe[depth[maybe + length - 1] >= length]
                where = np.minimum(np.searchsorted(self._hashes, hashes[maybe]), len(self._hashes) - 1)
                same = self._hashes[where] == hashes[maybe]
                matches.append((np.full(same.sum(), length), maybe[same] + length - 1, self._ids[where[same]]))
        lengths, at, ids = (np.concatenate(x) for x in zip(*matches, strict=True))
        # By prefix length, longest match first.
        by_depth = np.lexsort((-lengths, depth[at]))
        lengths, at, ids = lengths[by_depth], at[by_depth], ids[by_depth]
        bounds = np.flatnonzero(np.diff(depth[at] * 4096 + np.minimum(lengths, 4095), prepend=-1, append=-1))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            place, token, length = at[low:high], ids[low:high], lengths[low]
            free = last[place] < 0
            if depth[place[0]] > length:
                before = last[place - length]
                free &= before >= 0
                place, token, before = place[free], token[free], before[free]
                good = self._compatible(before, token)
                place, token = place[good], token[good]
            last[place], back[place] = token, length
        counts, found, owner = np.zeros(len(sizes), np.int64), [], []
        alive, at = np.arange(len(sizes)), places[1:] - 1
        while len(alive):
            found.append(last[at])
            owner.append(alive)
            counts[alive] += 1
            at = at - back[at]
            more = at >= places[alive]
            alive, at = alive[more], at[more]
        owners = order[np.concatenate(owner)]
        steps = np.repeat(np.arange(len(owner)), [len(x) for x in owner])
        result = np.empty(len(sizes), np.int64)
        result[order] = counts
        return np.concatenate(found)[np.lexsort((-steps, owners))], result

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        runs, starts, ends, text = self._pieces([self._normalize(x) for x in texts])
        if not len(starts):
            return [np.zeros(0, "<u4")] * len(texts)
        _, first, word = np.unique(runs.between(starts, ends), return_index=True, return_inverse=True)
        ids, counts = np.zeros(0, np.int64), np.zeros(len(first), np.int64)
        sizes = (ends - starts)[first]
        parts = []
        for group in (np.flatnonzero(sizes <= SHORT), np.flatnonzero(sizes > SHORT)):
            if len(group):
                made, counts[group] = self._encode_words(runs, starts[first[group]], ends[first[group]])
                parts.append((group, made))
        offsets = np.zeros(len(first), np.int64)
        for group, made in parts:
            offsets[group] = len(ids) + np.cumsum(counts[group]) - counts[group]
            ids = np.concatenate([ids, made])
        size = counts[word]
        gather = np.arange(size.sum()) + np.repeat(offsets[word] - (np.cumsum(size) - size), size)
        per_text = np.bincount(text, size, len(texts)).astype(np.int64)
        return np.split(ids[gather].astype("<u4"), np.cumsum(per_text)[:-1])

    @staticmethod
    def _normalize(text: str) -> str:
        # A sigma in lower case is written the same at the end of a word here.
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as little-endian unsigned 32-bit integers; strings of special tokens become those tokens."""
        parts, owner, special = [], [], {}
        for i, text in enumerate(texts):
            pieces = self._split_special.split(text) if self._split_special and "<|" in text else [text]
            for k, piece in enumerate(pieces):
                if k % 2:
                    special[len(parts)] = self._special[piece]
                parts.append("" if k % 2 else piece)
                owner.append(i)
        ids = self._encode_plain(parts)
        if len(parts) == len(texts):
            return ids
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for k, i in enumerate(owner):
            found[i].append(np.array([special[k]], "<u4") if k in special else ids[k])
        return [np.concatenate(x) for x in found]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the tokens, joined by spaces, with word ends as the vocabulary writes them."""
        return b" ".join(itemgetter(*ids.tolist())(self.tokens)) if len(ids) > 1 else b"".join([self.tokens[i] for i in ids])


def vocabulary_definition(path: str | None = None) -> str:
    """Read a vocabulary file on the driver; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a vocabulary; one is kept."""
    key = sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def encode_texts(documents: DataFrame, definition: str, keep_text: bool = True) -> DataFrame:
    """Encode the whole ``text`` of every row and decode it again.

    Adds ``token_ids`` (binary, little-endian unsigned 32-bit integers), ``n_tokens``
    and ``decoded`` (the tokens' text joined by spaces).  Null and empty texts have
    no tokens.  The vocabulary, a file of fixed size, is broadcast.  Other columns
    pass through; those named like the results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(texts: list[str]) -> list[pa.Array]:
        encoder = _encoder(shared.value)
        ids = encoder.encode(texts)
        decoded = pa.array([encoder.decode(x) for x in ids], pa.binary()).cast(pa.string())
        return [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64()), decoded]

    return map_texts(documents, "token_ids binary, n_tokens long, decoded string", run, keep_text=keep_text)
