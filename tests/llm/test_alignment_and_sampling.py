"""Vector links, importance resampling and token alignment against brute force, on rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from nftally.llm import alignment, resampling, similar_vectors, toxicity
from nftally.llm import texts as texts_module

#: Texts made up for the test: odd characters, markup of both tokenizers, long words and repeats.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "A  b\tc", "<|endoftext|> and <s> or <0x41>", "▁ x", "x▁y", "it's WE'LL 100%", "naïve café 数学 🙂🙂", "é ​   x",
    "Ᲊ new letters Ɤࢗ", "word " * 3000, "z" * 5000, "x\x00y \x1c", "one two three", "one two three", "Ünï 1234567 ...!?",
]


def texts(n: int) -> list[str | None]:
    rng = random.Random(12)
    parts = ["ab", "cor", "st", "ing", "é", "ß", "7", "O", "the", "-", "数"]
    return ODD_TEXTS + [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_links_between_vectors_equal_brute_force(spark):
    rng = np.random.Generator(np.random.PCG64(11))
    base = rng.normal(size=(300, 24))
    # A crowd with more links than lists hold, chains of links, pairs near the wanted cosine, copies, and vectors alone.
    crowd = base[0] + rng.normal(0, 0.2, (400, 24))
    chain = np.array([base[1] * math.cos(x) + base[2] * math.sin(x) for x in np.arange(0, 1.5, 0.25)])
    pairs = base[100:200] + rng.normal(0, 0.32, (100, 24))
    made = [*base, *crowd, *chain, *pairs, *np.repeat(base[5:6], 30, axis=0), base[7] * 1e200, base[8] * 1e-200]
    vectors = [(i, x.tolist()) for i, x in enumerate(made)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] * 24]
    rows = vectors + [(5000 + i, x) for i, x in enumerate(odd)] + [vectors[3], (None, vectors[3][1])]
    table = spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<double>, node int")
    units = np.array([x / np.abs(x).max() for x in made])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(units))
    while (new := np.where(linked, group, len(units)).min(axis=1, initial=len(units))).min() < len(units) and (np.minimum(group, new) < group).any():
        group = np.minimum(group, new)
    wanted = {i: (int(linked[i].sum()), int(group[i])) for i in range(len(units))} | {5000 + i: (0, 5000 + i) for i in range(len(odd))}
    found = similar_vectors.link_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == wanted
    assert len(found) == len(wanted) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert similar_vectors.link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4, 512])
def test_chains_of_links_stay_whole(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    # Each vector links only with the ones 17 degrees before and after it.
    angles = np.radians(17 * np.random.default_rng(3).permutation(20))
    table = spark.createDataFrame([(i, [float(np.cos(x)), float(np.sin(x))]) for i, x in enumerate(angles)], "vec_id long, embedding array<double>")
    found = similar_vectors.link_vectors(table).collect()
    assert {r.component_id for r in found} == {0}
    assert sorted(r.n_links for r in found) == [1, 1] + [2] * 18


def test_missing_links_enlarge_the_lists(spark, monkeypatch):
    measured = iter([0.5, 1.0])
    lengths, search = [], similar_vectors._descend
    monkeypatch.setattr(similar_vectors, "_audit", lambda nodes, links: next(measured))
    monkeypatch.setattr(similar_vectors, "_descend", lambda nodes, lists, length: lengths.append(length) or search(nodes, lists, length))
    rng = np.random.Generator(np.random.PCG64(2))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rng.normal(size=(60, 8)))], "vec_id long, embedding array<double>")
    assert similar_vectors.link_vectors(table).count() == 60
    assert lengths == [similar_vectors.NEIGHBOURS, 2 * similar_vectors.NEIGHBOURS]


def word_runs(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_brute_force(spark):
    rows, target = list(enumerate(texts(400))), ["cor the ing", None, "ab stab 7 the the", ""]
    rows += [(9001, "y" * 200 + " " + "Q" * 70 + " cor")]
    documents = spark.createDataFrame([(*x, "kept") for x in rows], "doc_id long, text string, other string")
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.draw_by_weight(resampling.weigh_documents(documents, goal), percent=20).collect()
    runs = {i: word_runs(x) for i, x in rows}
    here, there = (Counter(b for _, x in every for b in x) for every in (runs.values(), map(word_runs, target)))
    s, t = sum(here.values()) + 10_000, sum(there.values()) + 10_000
    gains = [math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in range(10_000)]
    scores = {}
    for i, (_, x) in runs.items():
        chance = (int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scores[i] = sum(gains[b] for b in x) + math.floor(-1000 * math.log(-math.log(chance)))
    usable = sorted((i for i in runs if runs[i][0] >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: k + 1 for k, i in enumerate(usable[: len(usable) * 20 // 100])}
    assert len(ranks) > 20
    assert {r.doc_id: (r.n_words, r.n_features, r.score, r["rank"]) for r in found} == {i: (n, len(x), scores[i], ranks.get(i)) for i, (n, x) in runs.items()}
    assert len(found) == len(rows) and {r.other for r in found} == {"kept"}


def test_resampling_of_odd_tables(spark):
    documents = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, text string")
    for target in (documents, nothing):
        found = resampling.draw_by_weight(resampling.weigh_documents(documents, target), percent=50).collect()
        assert sorted(str(r["rank"]) for r in found) == ["1", "None", "None"]
    assert resampling.draw_by_weight(resampling.weigh_documents(nothing, documents)).count() == 0


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 4000)
    rows, folder = list(enumerate(texts(300))), os.environ["TOKENIZER_DIR"]
    a_library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i: int) -> bytes:
        text = b_library.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b_library.is_byte(i) else text.replace("▁", " ").encode()

    a_bytes = alignment.ByteTokens(alignment.tokenizer_files()[0]).bytes
    every = {}
    for i, text in rows:
        sides = [a_library.encode(f" {text}", add_special_tokens=False).ids, b_library.encode(text)] if text else [[], []]
        parts = [[a_bytes[x] for x in sides[0]], [piece(x) for x in sides[1]]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            every[i] = (0, 0, "", [])
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        places = [[k for k, x in enumerate(p) for _ in x] for p in parts]
        links = [(sides[0][j], sides[1][k]) for j, k in sorted(set(zip(*places, strict=True)))]
        groups, before = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, es, strict=True) if before < e <= end) for ids, es in zip(sides, ends, strict=True)))
            before = end
        every[i] = (len(sides[0]), len(sides[1]), ";".join(groups), links)
    counts = Counter(pair for *_, links in every.values() for pair in set(links))
    best: Counter = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    wanted = {i: (na, nb, g, len(x), sum(counts[p] == best[p[0]] for p in x), sum(counts[p] for p in x)) for i, (na, nb, g, x) in every.items()}
    table = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, a int")
    found = alignment.align_tokens(table, alignment.tokenizer_files()).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) == wanted[r.doc_id], rows[r.doc_id]
        assert r.groups_sha256 == (sha256(r.groups.encode()).hexdigest() if r.groups else "")
        assert r.n_groups == (r.groups.count(";") + 1 if r.groups else 0)
    assert alignment.align_tokens(table.limit(0), alignment.tokenizer_files()).count() == 0


def test_frequent_windows_are_remembered(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 100)
    aligner = alignment.Aligner(*alignment.tokenizer_files())
    once = " ".join(f"word{i}" for i in range(300))
    before, _ = aligner.align([f"the the the {once}", "the the"])
    monkeypatch.setattr(aligner, "_window", None)
    after, _ = aligner.align(["the the"])
    assert len(aligner._known) < 100
    assert after["groups"] == before["groups"][1:]


def test_words_that_came_before_are_not_tokenised_again(monkeypatch):
    aligner, tokenised = alignment.Aligner(*alignment.tokenizer_files()), []
    for side in (aligner.a, aligner.b):
        monkeypatch.setattr(side, "encode", lambda texts, encode=side.encode: tokenised.extend(texts) or encode(texts))
    first, _ = aligner.align(["one two three", "three two one " * 50])
    assert sum(map(len, tokenised)) < 60
    tokenised.clear()
    again, _ = aligner.align(["one two three"])
    assert not tokenised and again["groups"] == first["groups"][:1]


def test_windows_have_the_tokens_of_their_whole_text():
    aligner, rng = alignment.Aligner(*alignment.tokenizer_files()), random.Random(4)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\xa0", "\u3000", "\x1c", "\u200b", "'s", "the", "Word", "42", "...", "é", "\u0301", "数"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    columns, _ = aligner.align(made)
    for text, groups, a, b in zip(made, columns["groups"], aligner.a.encode([f" {x}" for x in made]), aligner.b.encode(made), strict=True):
        sides = zip(*(x.split("|") for x in groups.split(";")), strict=True)
        assert [list(map(int, ",".join(x).split(","))) for x in sides] == [a, b], text


def test_very_long_disguised_tokens_need_little_memory():
    # A blob made up for the test, as found where binary data lies inside a text.
    costs = np.random.Generator(np.random.PCG64(1)).uniform(1, 5, (28, 28, 28)).tolist()
    blob = "".join(random.Random(1).choices("ab$10zq9", k=100_000))
    tracemalloc.start()
    restored = toxicity.restore_token(blob, costs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6 and 0.5 * len(blob) < len(restored) <= len(blob)
    for token in ("m0r0n", "a$$", "1d10t", "stuuupid", "x"):
        *_, best = toxicity._spellings(token, costs)
        assert toxicity.restore_token(token, costs) == min((cost + costs[a][b][0], text) for (a, b), (cost, text) in best.items())[1]


def test_labelled_rows_with_a_column_named_label(spark):
    documents = spark.createDataFrame([(1, "x", "own", 7)], "doc_id long, text string, label string, toxic int")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert [tuple(r) for r in texts_module.labelled_sample(documents, labels, "toxic", 10).collect()] == [("x", 1)]
