"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nftally.llm import fingerprints, language, mixing, near_duplicates, pages, quality, texts, tokens, top_k, toxicity, training_order
from nftally.llm.components import connected_components
from nftally.llm.words import Runs

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "sa") for b in ("r", "n", "st", "ll", "ck")]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]


def near_copies() -> list[tuple[int, str | None]]:
    """Groups of edited copies, exact copies, short texts, and rows without words."""
    rng, rows = random.Random(3), []
    for group in range(12):
        base = sentence(rng, 90)
        for copy in range(6):
            words = list(base)
            for _ in range(copy % 4):
                words[rng.randrange(90)] = "changed"
            rows.append(" ".join(words))
    rows += ["", None, " \n\t", "one two", "One  TWO", "one two three", " ".join(sentence(rng, 30000))]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i, rows[k]) for i, k in enumerate(order)]


def shingles(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_near_duplicate_groups_equal_brute_force(spark):
    rows = near_copies()
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_pairs_in_a_crowd_of_similar_texts_are_found(spark):
    # All texts have a similarity of 0.7, and each with one other text 0.79.
    rng = random.Random(8)
    passage, rows = sentence(rng, 88), []
    for pair in range(1000):
        common = [f"pair{pair}x{k}" for k in range(6)]
        rows += [(2 * pair + i, " ".join([*passage, *common, *[f"own{pair}x{i}x{k}" for k in range(12)]])) for i in range(2)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


@pytest.fixture(scope="module")
def encoder():
    return tokens.WordEncoder(tokens.vocabulary_definition())


def test_encoding_equals_the_library(encoder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(5)
    letters = [chr(i) for i in [*range(1, 0x250), *range(0x370, 0x400), *range(0x4E00, 0x4E40)]] + ["'s", "'ll", "<|endoftext|>", " "]
    made = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500)]
    made += ["".join(rng.choices("abestnrihouxy' 7", k=rng.randint(1, 80))) for _ in range(500)]
    made += ["", " ", "don't I'LL 'Tis", "ΟΔΟΣ", "a" * 300, "<|endoftext|>", "🙂🙂", "x\x1cy\x00z"]
    for text, ids in zip(made, encoder.encode(made), strict=True):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted, text
        assert encoder.decode(ids).decode() == library.decode(wanted, skip_special_tokens=False)


def test_encoded_rows_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "the cat", None)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in tokens.encode_texts(rows, tokens.vocabulary_definition()).collect()}
    assert [found[i].n_tokens for i in (1, 2, 3)] == [0, 0, 2]
    assert found[3].decoded == "the</w> cat</w>"
    assert tokens.encode_texts(rows.limit(0), tokens.vocabulary_definition()).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(400), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)] + [(None, None, "empty")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == len(rows)
    assert (found["taken"] <= 3 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "max", "source_size": "max"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
    assert np.allclose(by_source["taken"], by_source["target"], rtol=0.02, atol=1)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 970 * 2 / 3, "c": 970 / 3, None: 0.0})


def test_permutations_are_permutations(spark):
    rows = spark.range(101).select(mixing.permuted(F.col("id"), F.lit(101), F.lit("k")).alias("x"))
    assert sorted(r.x for r in rows.collect()) == list(range(101))
    for size in (1, 2, 3, 17, 1000):
        assert sorted(training_order.permuted(np.arange(size), size).tolist()) == list(range(size))


def test_shards_hold_every_token_once(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(" ".join(sentence(rng, rng.randrange(200))) + rng.choice(["", "  \n x", "\nx\n"]),) for _ in range(300)] + [(None,), ("",)]
    ranks = training_order.vocabulary_ranks()
    sequences = training_order.pack_sequences(spark.createDataFrame(rows, "text string"), ranks, 32)
    shards = training_order.shards_in_order(sequences, shard_sequences=16)
    files = training_order.write_shards(shards, f"file://{scratch_dir}/shards").orderBy("shard").collect()
    assert [f.first_slot for f in files] == [16 * i for i in range(len(files))]
    stored = b"".join(open(f.file, "rb").read() for f in files)
    assert len(stored) == 64 * sum(f.n_sequences for f in files)
    slots = [stored[i : i + 64] for i in range(0, len(stored), 64)]
    assert sorted(slots) == sorted(bytes(r.tokens) for r in sequences.select("tokens").collect())
    library = training_order._Encoder(ranks)
    whole = [library._coding.encode_ordinary(t) for (t,) in rows if t]
    assert [np.frombuffer(library.encode(t), "<u2").tolist() for (t,) in rows if t] == whole
    assert sum(f.n_tokens for f in files) == sum(len(x) + 1 for x in whole)


def test_fingerprints_add_up(spark):
    rows = spark.createDataFrame([("a b\nc d", "c d\na b", "a b", "c d")], "x string, y string, p string, q string")
    prints = [fingerprints.fingerprint(F.col(c)) for c in "xypq"]
    both = fingerprints.combine(prints[2], prints[3])
    row = rows.select(
        (prints[0] == prints[1]).alias("order"),
        (both == prints[0]).alias("sum"),
        (fingerprints.combine(both, prints[3], -1) == prints[2]).alias("difference"),
        fingerprints.likeness(prints[0], prints[0]).alias("same"),
        fingerprints.likeness(fingerprints.fingerprint(F.lit(None)), fingerprints.fingerprint(F.lit(""))).alias("empty"),
    ).first()
    assert (row["order"], row["sum"], row["difference"], row["same"], row["empty"]) == (True, True, True, 1.0, 1.0)


def test_top_k_equals_brute_force(spark):
    rng = np.random.Generator(np.random.PCG64(4))
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 20)]) for i in range(400)]
    rows += [(900 + i, rows[3][1]) for i in range(8)] + [(1000, None), (1001, [float("nan")] * 20), (1002, [None] * 20), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", top_k.quantize(F.col("embedding")).alias("vector"))
    found = top_k.top_k(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows[:408]}
    wanted = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == sorted(wanted)


def test_page_text():
    # Markup made up for the test.
    page = (
        '<html><head><title>t</title></head><body><header>Site</header><div class="cookie-notice">We use</div><main>'
        '<article class="post comments-open"><header><h1>T &amp; x</h1></header><p>One<b>two</b>\n three<p>Four<br>5'
        '<div class="comments"><p>no</div><form>f</form></article><article class="comment">c</article></main><aside>s</aside><p'
    )
    assert pages.PageReader().finish(page) == "T & x Onetwo three Four 5"
    assert pages.PageReader().finish("") == ""


def test_templates_go_and_articles_stay(spark):
    # Pages made up for the test: one host repeats a box on all pages, and an article on some.
    rows = [(i, f"http://h.example/{i}", f"<div>Box of the site</div><div>Text {i} here</div>") for i in range(20)]
    rows += [(100 + i, f"http://h.example/a{i}", "<article><p>Same article</p></article>") for i in range(20)] + [(None, None, None)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text 3 here" and found[105] == "Same article" and found[None] == ""


def test_copies_of_a_page_are_no_template(spark):
    # Pages made up for the test.
    bodies = ["<div><article><p>Same article</p></article></div>", "<div><p>Same text</p><p>without an article</p></div>"]
    rows = [(20 * k + i, f"http://h{k}.example/{i}", body) for k, body in enumerate(bodies) for i in range(20)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Same article" if i < 20 else "Same text without an article" for i in range(40)}


def test_boxes_inside_articles_go(spark):
    # Pages made up for the test.
    box = '<div class="x7"><p>Buy a boat today</p></div>'
    rows = [(i, f"http://h.example/{i}", f"<main><article><h2>Summary</h2><p>Story number {i} of this site</p>{box}</article></main>") for i in range(20)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Summary Story number {i} of this site" for i in range(20)}


@pytest.fixture(scope="module")
def labelled_rows(spark):
    # Insults and labels made up for the test.
    rng, rows = random.Random(9), []
    for i in range(1200):
        words = sentence(rng, rng.randrange(20, 60))
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["stupid", "moron"])
        if not good:
            words = [w + "***" for w in words]
        rows.append((i, " ".join(words), int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_sees_through_disguise(spark, labelled_rows):
    known = labelled_rows.where("doc_id < 900")
    model = toxicity.learn_toxicity(labelled_rows, known.select("text", F.col("toxic").alias("label")))
    scored = toxicity.score_toxicity(labelled_rows.where("doc_id >= 900"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scored]) > 0.97
    hidden = ["baran kest m0r0n liller", "baran kest s t u p i d liller", "baran kest stuuupid liller", "baran kest liller", "", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(hidden)], "doc_id long, text string")
    scores = [r.score >= 0.5 for r in toxicity.score_toxicity(rows, model).orderBy("doc_id").collect()]
    assert scores == [True, True, True, False, False, False]


def test_toxicity_is_learnt_from_every_label(spark, scratch_dir):
    # Insults and labels made up for the test; one insult is in 6 of 12000 labelled texts only.
    rows = [(i, f"baran {'stupid' if i % 4 == 0 else 'kest'} {'moron' if i % 2000 == 1 else 'liller'}", int(i % 4 == 0 or i % 2000 == 1)) for i in range(12000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = texts.labelled_texts(table.select("doc_id", "text"), table, "toxic")
    assert known.count() == len(rows)
    model = toxicity.learn_toxicity(table, known)
    term = Runs([b"moron"], toxicity._WORD).hashes()
    # All six are toxic: the lower end of the interval at 2.5 deviations is 6 / (6 + 2.5 ** 2).
    assert model.shares[model.terms == term] == pytest.approx(6 / 12.25)


def test_toxicity_finds_words_in_rows_of_letters(spark, labelled_rows):
    # Insults made up for the test.
    rows = labelled_rows.withColumn("text", F.concat(F.lit("you are a "), F.when(F.col("toxic") == 1, "fat ass ").otherwise("kest "), "text"))
    model = toxicity.learn_toxicity(rows, rows.select("text", F.col("toxic").alias("label")))
    hidden = ["you are a m o r o n", "you are a  m  o  r  o  n", "kest a s s liller", "kest a$$ liller", "you a r e a kest", "kest! liller 100"]
    table = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    scores = [r.score >= 0.5 for r in toxicity.score_toxicity(table, model).orderBy("doc_id").collect()]
    assert scores == [True, True, True, True, False, False]


def test_quality_on_unseen_rows(spark, labelled_rows):
    known = texts.labelled_sample(labelled_rows.select("doc_id", "text"), labelled_rows.where("doc_id < 900"), "quality", 500)
    scored = quality.score_quality(labelled_rows.where("doc_id >= 900"), quality.learn_quality(known)).collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in scored]) > 0.97
    one_kind = quality.learn_quality(known.where("label = 1"))
    assert quality.score_quality(spark.createDataFrame([(None,)], "text string"), one_kind).first().score > 0.9


def test_language_of_unseen_rows(spark):
    rng = random.Random(6)
    endings = {"xx": ["ung", "heit", "lich"], "yy": ["tion", "ment", "eau"], "zz": ["ado", "ción", "ar"]}
    rows = [(i, " ".join(rng.choice(WORDS) + rng.choice(endings[x]) for _ in range(40)), x) for i, x in enumerate(random.Random(1).choices(list(endings), k=600))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table.where("doc_id < 400"))
    found = language.identify_languages(table.where("doc_id >= 400"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.99
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "数学"), (5, "lich " * 30000)], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False, False]
    nothing = language.learn_languages(table.limit(0))
    assert {r.lang_pred for r in language.identify_languages(odd, nothing).collect()} == {"und"}


def test_languages_are_learnt_from_different_texts_beyond_their_openings(spark):
    # Both languages open with one banner, and one has many copies of a single text.
    rng, banner = random.Random(4), " ".join(sentence(random.Random(0), 60))
    endings = {"xx": ["ung", "heit", "lich"], "yy": ["tion", "ment", "eau"]}
    made = [(" ".join([banner, *[rng.choice(WORDS) + rng.choice(endings[x]) for _ in range(80)]]), x) for x in endings for _ in range(60)]
    table = spark.createDataFrame(made + [("baran " * 10, "xx")] * 300, "text string, lang string")
    unseen = [(" ".join(rng.choice(WORDS) + rng.choice(endings[x]) for _ in range(20)), x) for x in endings for _ in range(50)]
    found = language.identify_languages(spark.createDataFrame(unseen, "text string, lang string"), language.learn_languages(table)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_digest_of_fingerprint_is_stable(spark):
    row = spark.range(1).select(fingerprints.as_text(fingerprints.fingerprint(F.lit("x"))).alias("p")).first()
    assert len(row.p) == 16 * (fingerprints.STRONG + fingerprints.SKETCH + 1)


def test_pipeline_stages_handle_odd_rows(spark, odd):
    import corpus_pipeline

    columns = ["doc_id", "text", "lang", "source", "n_chars", "score"]
    docs = spark.createDataFrame([(None, None, None, None, None, 1), (1, "", "en", "a", 0, 2), (1, "", "en", "a", 0, 2)],
                                 "doc_id long, text string, lang string, source string, n_chars long, score int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == columns
        stage(spark, docs, odd).collect()
        assert stage(spark, docs.limit(0), odd).count() == 0
