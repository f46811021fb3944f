"""Fingerprints of documents as sums over their paragraphs.

Every paragraph hashes to a wide vector, and a document's fingerprint is the
sum of them, each place modulo a power of two.  So the order of paragraphs does
not matter, and a paragraph can be added to or taken from a fingerprint without
reading the rest of the text.

The first places are hashes of the whole paragraph: equal sums mean equal
paragraphs.  The other places count its runs of up to three words, each run up
or down in one place by hash.  They add up in the same way, and their angle
between two documents estimates how much text the documents share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.llm.text import let, words_of

#: Places for whole paragraphs and for runs of words, all modulo 2**32.
PARAGRAPH_PLACES, RUN_PLACES = 8, 48
MASK = (1 << 32) - 1
#: The first of the characters that stand for a run's place and direction.
FIRST_SIGN = 32


def _paragraph_sums(paragraphs: Column) -> list[Column]:
    def total(place: int) -> Column:
        # The place comes first: it then seeds the paragraph's hash, and the places do not depend on each other.
        return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda sum_, p: (
            sum_ + F.xxhash64(F.lit(place), p).bitwiseAND(F.lit(MASK))).bitwiseAND(F.lit(MASK)))

    return [total(place) for place in range(PARAGRAPH_PLACES)]


def _run_signs(paragraph: Column) -> Column:
    """One character for each word of a paragraph, by hash of the word and the two after it."""
    def sign(run: Column) -> Column:
        return F.char(F.pmod(run, F.lit(2 * RUN_PLACES)) + FIRST_SIGN)

    def signs(words: Column) -> Column:
        return F.zip_with(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)),
                          F.slice(words, 3, F.size(words)), lambda ab, c: sign(F.xxhash64(ab, c)))

    return F.array_join(let(words_of(paragraph), signs), "")


def set_hash(text: Column) -> Column:
    """The fingerprint of a text, an array of long; a null text is an empty one."""
    def run_counts(signs: Column) -> Column:
        def times(place: int) -> Column:
            return F.char_length(signs) - F.char_length(F.replace(signs, F.lit(chr(FIRST_SIGN + place)), F.lit("")))

        return F.array(*((times(k) - times(k + RUN_PLACES)).cast("long").bitwiseAND(F.lit(MASK))
                         for k in range(RUN_PLACES)))

    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(paragraphs, lambda p: F.concat(
        F.array(*_paragraph_sums(p)), let(F.array_join(F.transform(p, _run_signs), ""), run_counts)))


def _by_place(one: Column, other: Column, sign: int) -> Column:
    return F.zip_with(one, other, lambda a, b: (a + b * sign).bitwiseAND(F.lit(MASK)))


def with_paragraphs(fingerprint: Column, more: Column) -> Column:
    """The fingerprint once the paragraphs of another (of their own text) are added."""
    return _by_place(fingerprint, more, 1)


def without_paragraphs(fingerprint: Column, less: Column) -> Column:
    """The fingerprint once the paragraphs of another are taken away."""
    return _by_place(fingerprint, less, -1)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in lower-case hexadecimal digits, equal for equal fingerprints."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 8, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """How much text two fingerprints share: 1 for equal ones, near 0 for unrelated ones, else the cosine between."""
    def counts(fingerprint: Column) -> Column:
        return F.transform(F.slice(fingerprint, PARAGRAPH_PLACES + 1, RUN_PLACES),
                           lambda v: (v - F.when(v > MASK // 2, MASK + 1).otherwise(0)).cast("double"))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda sum_, v: sum_ + v)

    def cosine(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.coalesce(F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b))), F.lit(0.0))

    share = let(F.struct(counts(one).alias("a"), counts(other).alias("b")), cosine)
    return F.when(one == other, 1.0).otherwise(reduce(F.greatest, [F.lit(0.0), F.least(share, F.lit(1.0))]))
