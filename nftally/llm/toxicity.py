"""Toxicity scores that see through disguised spelling.

Writers hide insults with look-alike characters (``1d10t``), stretched letters
(``stuuupid``) and spacing (``m o r o n``).  A disguised token is read as a noisy
channel's output: every character may stand for several letters or for nothing,
which makes a lattice of spellings, and the Viterbi path under a character trigram
model of the whole corpus restores the likeliest one.  Characters of an ordinary
token stand only for themselves, so such tokens need no decoding.  A row of single
characters may hold several words; its likeliest division weighs known words by
their frequency and others by their spelling.

Restored text is scored by its terms: whole words and word beginnings.  Each has
the share of toxic documents among the labelled ones that hold it, taken at the
lower end of its confidence interval.  A logistic model weighs a text's worst word,
the sum over its words and how dense such words are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.llm.storage import materialize
from nftally.llm.texts import map_texts
from nftally.llm.words import Runs, chunks, mix

#: Lengths in bytes of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Width of the confidence interval in standard deviations, and the lowest share worth keeping.
DEVIATIONS, LEAST_SHARE = 2.5, 0.2
#: Toxic documents that must hold a term.
LEAST_TOXIC = 4

#: What look-alike characters may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
#: Costs, as negative log probabilities: a look-alike, a dropped repetition, a dropped filler inside a word.
LOOKALIKE_COST, REPEAT_COST, FILLER_COST = 1.5, 0.7, 0.2
#: Cost of a word that is not among the known ones, and how many words are known.
UNKNOWN_COST, KNOWN_WORDS = 5.0, 30_000
#: Characters of the longest word looked for in a row of single characters.
LONGEST_SPACED = 40

_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[128:] = True
_WORD = _LETTERS.copy()
_WORD[48:58] = True
_VISIBLE = np.ones(256, bool)
_VISIBLE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_ALIKE = np.zeros(256, bool)
_ALIKE[[ord(x) for x in LOOKALIKES]] = True
#: Symbols of the character model: 0 word edge, 1-26 letters, 27 anything else.
_SYMBOLS, _OTHER = 28, 27
_SYMBOL = np.full(256, _OTHER, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0


class ToxicityModel(NamedTuple):
    """Character trigram costs, costs of known words, and the toxic share of each term by its hash."""

    costs: np.ndarray
    words: dict[str, float]
    terms: np.ndarray
    shares: np.ndarray
    weights: np.ndarray


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SYMBOLS**3, np.int64)
    for batch in batches:
        for _, texts in chunks(batch.column(0)):
            s = _SYMBOL[np.frombuffer(b"  ".join([b"", *texts, b""]).lower(), np.uint8)]
            total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["trigram", "n"])


def character_costs(documents: DataFrame) -> np.ndarray:
    """Negative log probability of a symbol after two others, counted over every text."""
    rows = documents.select(F.col("text").cast("string")).mapInArrow(_count_trigrams, "trigram long, n long")
    counts = np.full(_SYMBOLS**3, 0.1)
    for row in rows.groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] += row["n"]
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def word_costs(labelled: DataFrame) -> dict[str, float]:
    """Negative log probability of the most frequent words of all labelled texts."""
    words = labelled.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    rows = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).collect()
    total = sum(x["count"] for x in rows)
    return {x["word"]: float(np.log(total / x["count"])) for x in rows}


def _spellings(token: str, costs: list[list[list[float]]], text: Any = "", spell: Callable = add) -> Iterator[dict[tuple[int, int], tuple[float, Any]]]:
    """After each character of a token, the likeliest spelling so far by its last two symbols.

    ``spell`` adds a letter to a spelling, which begins as ``text``.
    """
    best: dict[tuple[int, int], tuple[float, Any]] = {(0, 0): (0.0, text)}
    before = ""
    for i, char in enumerate(token):
        code = ord(char) - 96
        readings = [(char, code if 1 <= code <= 26 else _OTHER, 0.0)]
        readings += [(x, ord(x) - 96, LOOKALIKE_COST) for x in LOOKALIKES.get(char, "")]
        drop = None
        if char == before:
            drop = REPEAT_COST
        elif not char.isalnum() and char not in LOOKALIKES and 0 < i < len(token) - 1:
            drop = FILLER_COST
        ahead: dict[tuple[int, int], tuple[float, Any]] = {}
        for (a, b), (cost, text) in best.items():
            if drop is not None and ((a, b) not in ahead or cost + drop < ahead[a, b][0]):
                ahead[a, b] = (cost + drop, text)
            for letter, symbol, extra in readings:
                total = cost + extra + costs[a][b][symbol]
                if (b, symbol) not in ahead or total < ahead[b, symbol][0]:
                    ahead[b, symbol] = (total, spell(text, letter))
        best, before = ahead, char
        yield best


def restore_token(token: str, costs: list[list[list[float]]]) -> str:
    """The likeliest spelling behind a lower-case token."""
    best: dict[tuple[int, int], tuple[float, Any]] = {}
    # Spellings of long tokens are chains of letters that share their beginnings, not copies.
    for best in _spellings(token, costs, None, lambda before, letter: (before, letter)):
        pass
    cost = {key: cost + costs[key[0]][key[1]][0] for key, (cost, _) in best.items()}
    least, texts = min(cost.values()), []
    for key in (k for k, x in cost.items() if x == least):
        letters, link = [], best[key][1]
        while link:
            link, letter = link
            letters.append(letter)
        texts.append("".join(reversed(letters)))
    return min(texts)


def restore_spaced(row: str, costs: list[list[list[float]]], words: dict[str, float]) -> str:
    """The likeliest words behind a row of single lower-case characters."""
    row = re.sub(r"(.)\1{2,}", r"\1\1", "".join(row.split()))
    least: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(np.inf, 0, "")] * len(row)
    for start in range(len(row)):
        so_far, alike = least[start][0], 0.0
        for end, best in enumerate(_spellings(row[start : start + LONGEST_SPACED], costs), start + 1):
            alike += 0.0 if row[end - 1].isalpha() else LOOKALIKE_COST
            for (a, b), (cost, text) in best.items():
                total = so_far + min(cost + costs[a][b][0] + UNKNOWN_COST, words.get(text, np.inf) + alike)
                if total < least[end][0]:
                    least[end] = (total, start, text)
    found, end = [], len(row)
    while end:
        _, end, text = least[end]
        found.append(text)
    return " ".join(reversed(found))


def disguised_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends, in the texts joined with a space before each, of tokens worth decoding; the joined bytes.

    These are tokens with a look-alike, with a letter three times in a row or with
    single letters between other characters, and rows of at least three tokens of
    one character, whatever white space is between them.
    """
    runs = Runs(texts, _VISIBLE)
    data, starts, ends = runs.data, runs.starts, runs.ends
    letter = _LETTERS[data]
    odd = _ALIKE[data]
    odd[:-2] |= letter[:-2] & (data[:-2] < 128) & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    visible = _VISIBLE[data]
    apart = visible & ~_WORD[data]
    odd[:-4] |= letter[:-4] & apart[1:-3] & letter[2:-2] & apart[3:-1] & letter[4:]
    count = np.cumsum(odd)
    chosen = count[ends - 1] > count[starts - 1]
    single = (ends - starts == 1) & (_WORD | _ALIKE)[data[np.minimum(starts, len(data) - 1)]]
    near = np.zeros(len(starts), bool)
    near[1:] = single[1:] & single[:-1] & (runs.text[1:] == runs.text[:-1])
    heads = np.flatnonzero(single & ~near)
    tails = np.flatnonzero(single & ~np.append(near[1:], False)) if len(near) else heads
    long = tails - heads >= 2
    chosen[np.concatenate([np.arange(a, b + 1) for a, b in zip(heads[long], tails[long], strict=True)] or [np.zeros(0, int)])] = False
    first = np.concatenate([starts[chosen], starts[heads[long]]])
    order = np.argsort(first)
    return first[order], np.concatenate([ends[chosen], ends[tails[long]]])[order], data


class Restorer:
    """Restores disguised tokens of texts; remembers recent tokens."""

    def __init__(self, costs: np.ndarray, words: dict[str, float]):
        table = costs.tolist()

        def decode(token: str) -> str:
            return restore_spaced(token, table, words) if len(token.split()) > 1 else restore_token(token, table)

        self._decode = lru_cache(1 << 16)(decode)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Lower-case UTF-8 texts with their disguised tokens restored."""
        raw = [x.lower().encode("utf-8", "replace") for x in texts]
        starts, ends, data = disguised_spans(raw)
        if not len(starts):
            return raw
        begin = np.cumsum([1, *(len(x) + 1 for x in raw)])
        owner = np.searchsorted(begin, starts, side="right") - 1
        joined, pieces, at = data.tobytes(), {}, {}
        for text, start, end in zip(owner.tolist(), starts.tolist(), ends.tolist(), strict=True):
            parts = pieces.setdefault(text, [])
            parts.append(joined[at.get(text, int(begin[text])) : start])
            parts.append(self._decode(joined[start:end].decode("utf-8", "replace")).encode())
            at[text] = end
        for text, parts in pieces.items():
            raw[text] = b"".join([*parts, joined[at[text] : int(begin[text + 1]) - 1]])
        return raw


def _terms(runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of terms, and the words they are from: whole words, then each length of beginnings."""
    yield runs.hashes(), np.arange(len(runs.starts))
    for length in BEGINNINGS:
        long = np.flatnonzero(runs.ends - runs.starts >= length)
        yield mix(runs.hashes(long, runs.starts[long] + length) + np.uint64(length)), long


def evidence(terms: np.ndarray, shares: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each restored text a 1, its worst word's share, the logarithm of the sum and the mean over its words."""
    runs = Runs(texts, _WORD)
    worst = np.zeros(len(runs.starts))
    maybe = np.zeros(1 << 16, bool)
    maybe[terms >> np.uint64(48)] = True
    for hashes, word in _terms(runs) if len(terms) else ():
        at = np.flatnonzero(maybe[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
        at, place = at[terms[place] == hashes[at]], place[terms[place] == hashes[at]]
        worst[word[at]] = np.maximum(worst[word[at]], shares[place])
    found = np.flatnonzero(worst)
    total = np.bincount(runs.text[found], worst[found], len(texts))
    highest = np.zeros(len(texts))
    np.maximum.at(highest, runs.text[found], worst[found])
    density = 20 * total / (np.bincount(runs.text, minlength=len(texts)) + 20)
    return np.stack([np.ones(len(texts)), highest, np.log1p(total), density], axis=1)


def fit_logistic(rows: DataFrame, size: int, ridge: float = 0.5) -> np.ndarray:
    """Weights of a logistic model with a small penalty, by Newton's method.

    ``rows`` has ``evidence`` (``size`` numbers) and ``label``; each step sums up slopes and curvatures where the rows are.
    """

    def summed(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                x, labels = np.asarray(batch.column(0).flatten()).reshape(-1, size), np.asarray(batch.column(1))
                chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                total[0] += x.T @ (chance - labels)
                total[1:] += (x * (chance * (1 - chance))[:, None]).T @ x
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

        return add_up

    weights = np.zeros(size)
    for _ in range(30):
        parts = rows.select("evidence", "label").mapInArrow(summed(weights), "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        total = np.array([x["value"] for x in sorted(parts.collect())]).reshape(size + 1, size)
        step = np.linalg.solve(total[1:] + ridge * np.eye(size), total[0] + ridge * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _term_counts(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """How many restored texts hold each term, or each of the sorted ``wanted`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                runs = Runs(texts, _WORD)
                found = np.concatenate([np.stack([h, runs.text[word].astype(np.uint64)]) for h, word in _terms(runs)], axis=1)
                if wanted is not None:
                    found = found[:, wanted[np.minimum(np.searchsorted(wanted, found[0]), len(wanted) - 1)] == found[0]]
                # Sorted by term and text, so that a term counts once for each text.
                found = found[:, np.lexsort(found[::-1])]
                first = np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))[: found.shape[1]]
                terms, n = np.unique(found[0, first], return_counts=True)
                yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])

    return rows.select("restored").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _counts(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Terms in order, and their counts."""
    table = found.toArrow()
    terms, n = np.asarray(table["term"]).astype(np.int64).view(np.uint64), np.asarray(table["n"]).astype(float)
    order = np.argsort(terms)
    return terms[order], n[order]


def learn_toxicity(documents: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Fit a model: characters from all ``documents``, all else from every row of ``labelled`` (``text``, ``label`` 0 or 1)."""
    costs = character_costs(documents)
    texts = materialize(labelled.select(F.col("text").cast("string"), F.col("label").cast("long")))
    words = word_costs(texts)
    restorers: list[Restorer] = []

    def restore(texts: list[str]) -> list[pa.Array]:
        restorers or restorers.append(Restorer(costs, words))
        return [pa.array(restorers[0](texts), pa.binary())]

    restored = materialize(map_texts(texts, "restored binary", restore, keep_text=False))
    terms, hits = _counts(_term_counts(restored.where("label = 1")).where(F.col("n") >= LEAST_TOXIC))
    total = hits.copy()
    if len(terms):
        clean, n = _counts(_term_counts(restored.where("label = 0"), terms))
        total[np.searchsorted(terms, clean)] += n
    share, spread = hits / total, DEVIATIONS**2
    low = (share + spread / (2 * total) - DEVIATIONS * np.sqrt(share * (1 - share) / total + spread / (4 * total**2))) / (1 + spread / total)
    terms, shares = terms[low > LEAST_SHARE], low[low > LEAST_SHARE]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(0)):
                found = pa.array(list(evidence(terms, shares, texts)), pa.list_(pa.float64()))
                yield pa.record_batch([found, batch.column(1).slice(first, len(texts))], names=["evidence", "label"])

    weights = np.array([-5.0, 0.0, 0.0, 0.0])
    if restored.select("label").distinct().count() == 2:
        weights = fit_logistic(materialize(restored.select("restored", "label").mapInArrow(weigh, "evidence array<double>, label long")), len(weights))
    return ToxicityModel(costs, words, terms, shares, weights)


def score_texts(model: ToxicityModel, restore: Restorer, texts: list[str]) -> np.ndarray:
    """Probability that each text is toxic."""
    return 1 / (1 + np.exp(-evidence(model.terms, model.shares, restore(texts)) @ model.weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) for the whole ``text`` of every row.

    Null and empty texts score as texts without any toxic term.  A model learnt
    without examples of both kinds gives every text a score near 0.  Other columns pass through; one named
    ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    restorers: list[Restorer] = []

    def run(texts: list[str]) -> list[pa.Array]:
        if not restorers:
            restorers.append(Restorer(shared.value.costs, shared.value.words))
        return [pa.array(score_texts(shared.value, restorers[0], texts))]

    return map_texts(documents, "score double", run, keep_text=keep_text)
