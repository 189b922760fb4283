"""Document fingerprints as homomorphic multiset hashes of paragraphs.

Every paragraph (a line of the text) is hashed to a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors, each component modulo a power of
two.  So documents with the same paragraphs in any order have the same fingerprint,
and a paragraph is inserted or deleted by adding or subtracting its vector, without
reading the rest of the document.

The first components are independent hashes of the whole paragraph and decide
equality.  The others are a sketch: each paragraph is cut into short phrases at
places that depend on the words only, and each phrase adds one bit to each of 63
counters.  The correlation of two documents' counters tells how much they share.

All of it is DataFrame expressions on one row at a time, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components that decide equality, each modulo 2**61.
STRONG = 4
#: Components of the sketch; each holds three counters of 20 bits, 21 bits apart.
SKETCH = 21
_MODULO = (1 << 61) - 1
_SPREAD = 1 | 1 << 21 | 1 << 42
_COUNTER = (1 << 20) - 1
_COUNTERS = _COUNTER * _SPREAD
#: A phrase ends with its paragraph, or with a word that ends in one of these letters or not in a letter.
PHRASE_END = r"\n|(?<=[^\p{L}\n]|[nrtuNRTU])[\x20\x09\x0B-\x0D]+"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as ``array<long>``; null counts as empty, which is one empty paragraph.

    The last element is the number of phrases, modulo 2**61.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    paragraphs = F.split(text, "\n")
    zero = F.lit(0).cast("long")

    def total(items: Column, value, modulo: int) -> Column:
        return F.aggregate(items, zero, lambda sum_, x: (sum_ + value(x)).bitwiseAND(F.lit(modulo)))

    def hashed(seed: int):
        return lambda paragraph: F.xxhash64(paragraph, F.lit(seed)).bitwiseAND(F.lit(_MODULO))

    def counted(shift: int):
        return lambda phrase: F.shiftrightunsigned(phrase, shift).bitwiseAND(F.lit(_SPREAD))

    def components(phrases: Column) -> Column:
        return F.array(*[total(phrases, counted(k), _COUNTERS) for k in range(SKETCH)], F.size(phrases).cast("long"))

    strong = [total(paragraphs, hashed(k), _MODULO) for k in range(STRONG)]
    phrases = F.transform(F.split(text, PHRASE_END), lambda p: F.xxhash64(p))
    # The one-element array gives the phrases a name, so they are hashed once and not for every component.
    return F.concat(F.array(*strong), F.element_at(F.transform(F.array(phrases), components), 1))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of a document after the paragraphs behind ``b`` are added (1) or removed (-1)."""
    modulos = F.array(*[F.lit(_MODULO)] * STRONG, *[F.lit(_COUNTERS)] * SKETCH, F.lit(_MODULO))
    carries = F.lit(_SPREAD << 20)
    both = F.arrays_zip(a.alias("a"), b.alias("b"), modulos.alias("m"))

    def add(x: Column) -> Column:
        # Setting the bit above each counter keeps a counter from borrowing from its neighbour.
        guard = F.when(x["m"] == _COUNTERS, carries).otherwise(F.lit(0))
        return (x["a"].bitwiseOR(guard) + sign * x["b"]).bitwiseAND(x["m"])

    return F.transform(both, add)


def _counters(prints: Column) -> Column:
    """The sketch's counters, centred so that unrelated documents do not correlate."""
    half = F.element_at(prints, -1) / 2

    def centred(shift: int):
        return lambda x: F.shiftright(x, shift).bitwiseAND(F.lit(_COUNTER)) - half

    parts = [F.transform(F.slice(prints, STRONG + 1, SKETCH), centred(shift)) for shift in (0, 21, 42)]
    return F.concat(*parts)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints' documents share: 1 if the fingerprints are equal, near 0 if unrelated."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def correlation(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        size = F.sqrt(dot(x, x) * dot(y, y))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(0.999), dot(x, y) / size))).otherwise(0.0)

    pair = F.array(F.struct(_counters(a).alias("x"), _counters(b).alias("y")))
    return F.when(a == b, F.lit(1.0)).otherwise(F.element_at(F.transform(pair, correlation), 1))


def as_text(prints: Column) -> Column:
    """A fingerprint in hexadecimal, 16 digits for each component."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
