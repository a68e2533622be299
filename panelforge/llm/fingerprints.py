"""Document fingerprints: one-permutation MinHash in Spark expressions only.

Every five-word shingle is hashed once. The hash's leading bits choose a bin,
and each bin keeps its smallest hash; sorting the hashes together with one
sentinel for each bin finds all of them at once. Empty bins borrow from filled
ones, each probing bins in an order of its own (optimal densification), and
the low four bits of every bin are stored as one hexadecimal digit. Two
fingerprints agree in a digit when the bins agree, or by chance in one case of
sixteen, for which the estimate is corrected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.llm.exact_dedup import lower_ascii

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
DIGIT_VALUES = 16
# Probes of an empty bin before it ranks all filled bins instead.
PROBES = 8

_REST_BITS = 64 - BIN_BITS
_REST = (1 << _REST_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text has its whole sequence as one."""
    words = F.filter(F.split(lower_ascii(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        count = F.size(hashes)
        starts = F.sequence(F.lit(0), count - SHINGLE_WORDS)
        return (
            F.when(count == 0, F.array().cast("array<bigint>"))
            .when(count < SHINGLE_WORDS, F.array(F.xxhash64(hashes)))
            .otherwise(F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE_WORDS)])))
        )

    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _least_by_bin(shingles: Column) -> Column:
    """The smallest hash of every bin in order; an empty bin gives its sentinel, all ones behind the bin's bits."""
    sentinels = [((b + 1) << _REST_BITS) - 1 for b in range(-BINS // 2, BINS // 2)]
    ordered = F.sort_array(F.concat(shingles, F.array(*[F.lit(s).cast("bigint") for s in sentinels])))

    def is_first(ordered: Column) -> Callable[[Column, Column], Column]:
        return lambda x, i: (i == 0) | (
            F.shiftright(x, _REST_BITS) != F.shiftright(F.get(ordered, i - 1), _REST_BITS)
        )

    return _let(ordered, lambda o: F.filter(o, is_first(o)))


def _digits(least: Column) -> Column:
    """One hexadecimal digit for each bin, empty bins borrowing from filled ones."""

    def filled(x: Column) -> Column:
        return x.bitwiseAND(F.lit(_REST)) != F.lit(_REST)

    def digit(x: Column) -> Column:
        return F.substring(F.lit("0123456789abcdef"), x.bitwiseAND(F.lit(DIGIT_VALUES - 1)).cast("int") + 1, F.lit(1))

    def borrowed(i: Column) -> Column:
        probes = [
            _let(F.get(least, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")), lambda x: F.when(filled(x), digit(x)))
            for t in range(PROBES)
        ]
        ranked = F.array_min(F.transform(F.filter(least, filled), lambda x: F.struct(
            F.xxhash64(i, F.shiftright(x, _REST_BITS)).alias("rank"), digit(x).alias("digit"))))
        return F.coalesce(*probes, ranked["digit"])

    return F.array_join(F.transform(least, lambda x, i: F.when(filled(x), digit(x)).otherwise(borrowed(i))), "")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text, 256 digits; empty for a text without words and for null."""
    shingles = _shingles(F.coalesce(text.cast("string"), F.lit("")))
    return _let(shingles, lambda s: F.when(F.size(s) == 0, "").otherwise(_let(_least_by_bin(s), _digits)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1, from their fingerprints.

    Two texts without words are alike; one without and one with words aren't.
    """
    same = F.aggregate(
        F.sequence(F.lit(1), F.lit(BINS)),
        F.lit(0),
        lambda total, i: total + (F.substring(left, i, F.lit(1)) == F.substring(right, i, F.lit(1))).cast("int"),
    )
    chance = 1.0 / DIGIT_VALUES
    estimate = F.greatest(F.lit(0.0), (same / F.lit(float(BINS)) - chance) / (1.0 - chance))
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(estimate)
