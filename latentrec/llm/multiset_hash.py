"""Fingerprints of texts that can be added and subtracted like the paragraphs they stand for.

A paragraph is a line. Its vector has wide numbers, hashed from the whole paragraph, and narrow ones, to which every phrase
between punctuation marks adds or takes away one, as the bits of its hash say. A text's fingerprint is the sum of its
paragraphs' vectors, modulo 2^32 for wide numbers and 2^16 for narrow ones. So:

- the order of paragraphs doesn't matter, but how often each occurs does;
- the fingerprint of a changed text follows from the old one and the paragraphs that came or went;
- wide numbers tell different texts apart, and narrow ones estimate how many phrases two texts share.

All of it is made of column functions and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE, NARROW = 8, 64
WIDE_RANGE, NARROW_RANGE = 1 << 32, 1 << 16
PHRASE_ENDS = ".,;:!?()、。，！？"
#: Two counters in one number: bit k of a hash is counted in the lower half, bit k + 32 in the upper one.
TWO_COUNTERS = (1 << 32) + 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(values: Column, number: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + number(x))


def _wide(paragraphs: Column) -> Column:
    def hashed(k: Column) -> Column:
        return _sum(paragraphs, lambda x: F.xxhash64(k, x).bitwiseAND(WIDE_RANGE - 1)) % WIDE_RANGE

    return F.transform(F.sequence(F.lit(1), F.lit(WIDE)), hashed)


def _narrow(hashes: Column) -> Column:
    def ones(k: Column) -> Column:
        """How many hashes have bit k, and how many bit k + 32."""
        two = _sum(hashes, lambda x: F.call_function("shiftrightunsigned", x, k).bitwiseAND(TWO_COUNTERS))
        return _once(two, lambda two: F.array(two.bitwiseAND(WIDE_RANGE - 1), F.shiftright(two, 32)))

    counts = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(NARROW // 2 - 1)), ones))
    return F.transform(counts, lambda count: F.pmod(2 * count - F.size(hashes), F.lit(NARROW_RANGE)))


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of numbers, wide ones first. A null text counts as empty, which is one empty paragraph."""
    text = F.coalesce(text, F.lit(""))
    phrases = F.array_remove(F.split(F.translate(text, PHRASE_ENDS, "\n" * len(PHRASE_ENDS)), "\n"), "")
    hashes = F.transform(phrases, lambda phrase: F.xxhash64(phrase))
    return F.concat(_once(F.split(text, "\n"), _wide), _once(hashes, _narrow))


def _range(place: Column) -> Column:
    return F.when(place < WIDE, F.lit(WIDE_RANGE)).otherwise(F.lit(NARROW_RANGE))


def _merged(a: Column, b: Column, sign: int) -> Column:
    total = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(total, lambda x, place: F.pmod(x, _range(place)))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return _merged(a, b, 1)


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return _merged(a, b, -1)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, about the share of phrases that two texts have in common; 1 for equal fingerprints.

    The cosine of the narrow numbers, which is off by about 1 / sqrt(64) for texts without a common phrase.
    """

    def signed(values: Column) -> Column:
        narrow = F.slice(values, WIDE + 1, NARROW)
        return F.transform(narrow, lambda x: F.when(x < NARROW_RANGE // 2, x).otherwise(x - NARROW_RANGE).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, z: total + z)

    cosine = F.try_divide(product(signed(a), signed(b)), F.sqrt(product(signed(a), signed(a)) * product(signed(b), signed(b))))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def as_text(values: Column) -> Column:
    """The fingerprint in hex digits: eight for each wide number, four for each narrow one."""
    digits = F.transform(values, lambda x, place: F.lpad(F.hex(x), F.when(place < WIDE, 8).otherwise(4), F.lit("0")))
    return F.lower(F.array_join(digits, ""))
