"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a text sample.  A
new text is cut greedily into the longest phrases that occur in the sample; the
language that needs the fewest phrases, weighted with the bits that point to a
place in its sample, explains the text best.

Texts are parsed in stretches of fixed length, all stretches of a chunk and all
languages at once: each step is a table look-up for thousands of stretches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.llm.texts import map_texts

#: The sample of a language: so many different texts, and from each so many stretches of so many characters.
SAMPLE_TEXTS, SAMPLE_STRETCHES, SAMPLE_CHARS = 100, 4, 60
STRETCH = 128
UNKNOWN = "und"

_SEPARATOR, _FOREIGN = 0, 1


class LanguageModel(NamedTuple):
    """Automata of all languages in one transition table.

    ``moves[row + symbol]`` is twice the next row, plus one if a phrase ended.
    """

    languages: list[str]
    symbols: np.ndarray
    width: int
    moves: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions, by state, of the smallest automaton of all substrings; state 0 is the empty string."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                twin = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = twin
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = twin
                    at = link[at]
                target = twin
            link[new] = target
        last = new
    return moves


def _symbols_of(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with runs of separators made one, and which bytes they come from."""
    symbols = table[data]
    blank = symbols == _SEPARATOR
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    return symbols[keep], keep


def fit(samples: dict[str, str]) -> LanguageModel:
    """Build the automata from one sample text per language."""
    languages = sorted(samples)
    data = {x: np.frombuffer(samples[x].lower().encode(), np.uint8) for x in languages}
    table = np.full(256, _FOREIGN, np.uint8)
    table[:128] = _SEPARATOR
    known = np.unique(np.concatenate([*data.values(), np.frombuffer(bytes(range(97, 123)), np.uint8)]))
    known = known[(known >= 128) | ((known >= 97) & (known <= 122))]
    table[known] = np.arange(len(known)) + 2
    width = len(known) + 3  # the last symbol fills up stretches and changes nothing
    tables, roots, bits, offset = [], [], [], 0
    for language in languages:
        symbols = _symbols_of(data[language], table)[0].tolist()
        states = suffix_automaton(symbols)
        start = {s: t for s, t in states[0].items()}
        again = np.full(width, offset * 2 + 1, np.int64)
        for symbol, target in start.items():
            again[symbol] = (offset + target * width) * 2 + 1
        moves = np.tile(again, (len(states), 1))
        rows = np.repeat(np.arange(len(states)), [len(x) for x in states])
        columns = np.fromiter((s for x in states for s in x), np.int64, len(rows))
        moves[rows, columns] = (offset + np.fromiter((t for x in states for t in x.values()), np.int64, len(rows)) * width) * 2
        moves[:, width - 1] = (offset + np.arange(len(states)) * width) * 2
        tables.append(moves.ravel())
        roots.append(offset)
        bits.append(np.log2(max(len(symbols), 2)))
        offset += moves.size
    moves = np.concatenate(tables) if tables else np.zeros(0, np.int64)
    return LanguageModel(languages, table, width, moves.astype(np.int32 if 2 * offset < 2**31 else np.int64), np.array(roots), np.array(bits))


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of the documents with a ``lang``.

    Equal texts count once.  A long text gives one stretch from each quarter, at a
    place that depends on its hash, so that a common opening does not prevail.
    """
    part = F.floor(F.length("text") / SAMPLE_STRETCHES).cast("int")
    place = F.pmod(F.col("hash"), F.greatest(part - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    stretches = [F.substring(F.col("text"), part * k + place, F.lit(SAMPLE_CHARS)) for k in range(SAMPLE_STRETCHES)]
    short = F.length("text") <= SAMPLE_STRETCHES * SAMPLE_CHARS
    by_hash = Window.partitionBy("lang").orderBy("hash", "text")
    rows = (
        documents.where("lang is not null and length(text) >= 20")
        .select("lang", "text", F.xxhash64("text").alias("hash"))
        .select("lang", "hash", F.when(short, F.col("text")).otherwise(F.concat_ws(" ", *stretches)).alias("text"))
        .distinct()
        .withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= SAMPLE_TEXTS)
        .collect()
    )
    texts: dict[str, list[tuple[int, str]]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append((row["rank"], row["text"]))
    return fit({language: " ".join(t for _, t in sorted(found)) for language, found in texts.items()})


def phrase_counts(model: LanguageModel, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each lower-case text by language, and its number of symbols."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    symbols, kept = _symbols_of(data, model.symbols)
    ends = np.cumsum(kept)[np.cumsum([len(x) + 1 for x in texts]) - 1]
    sizes = np.diff(ends, prepend=0)
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(texts)), stretches)
    grid = np.full(len(owner) * STRETCH, model.width - 1, np.uint8)
    shift = (np.cumsum(stretches) - stretches) * STRETCH - (ends - sizes)
    grid[np.arange(len(symbols)) + np.repeat(shift, sizes)] = symbols
    grid = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
    rows = np.repeat(model.roots[:, None], len(owner), axis=1).astype(model.moves.dtype)
    phrases = np.zeros(rows.shape, np.int32)
    for step in grid:
        moved = model.moves[rows + step]
        phrases += moved & 1
        rows = moved >> 1
    totals = np.stack([np.bincount(owner, x, len(texts)) for x in phrases]) if len(owner) else np.zeros((len(rows), len(texts)))
    return totals, sizes


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text, and how far it is ahead of the second: 0.5 level, 1 beyond doubt."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    counts, _ = phrase_counts(model, [x.lower().encode("utf-8", "replace") for x in texts])
    cost = (counts + 1) * model.bits[:, None]
    best = cost.argmin(axis=0)
    least = cost.min(axis=0)
    second = np.partition(cost, 1, axis=0)[1] if len(cost) > 1 else np.full(len(texts), np.inf)
    score = 1 / (1 + least / second)
    known = [_has_letter(x) for x in texts]
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, score, 0.0)


def identify_languages(documents: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for the whole ``text`` of every row.

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if the model has no language.  Ties go to the language that sorts
    first.  Other columns pass through; those named like the results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> list[pa.Array]:
        languages, score = identify(shared.value, texts)
        return [pa.array(languages, pa.string()), pa.array(score)]

    return map_texts(documents, "lang_pred string, score double", run, keep_text=keep_text)
