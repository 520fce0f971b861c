"""Winnowed fingerprints: a few hashes of each text that survive copying and editing.

Every run of ``gram`` words is hashed, and of each ``window`` neighbouring
hashes the smallest is kept with its place, the rightmost of equal ones. Texts
that share ``gram + window - 1`` words in a row therefore share a hash. In
scripts written without spaces each character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseport.llm.batches import let, split_words

GRAM_WORDS = 3
WINDOW_GRAMS = 4
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters; the range before && rules out most others at once.
UNSPACED = (r"[\x{E00}-\x{3FFFF}&&[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]]")
#: Low bits of a packed hash, for its place; texts of up to 2**28 words have distinct places.
PLACE_BITS = 28
HASH_BITS = 35


def winnow(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """Fingerprint of a text: an array of ``hash`` and ``place`` (word number, from 0), in order of place.

    A text with fewer than ``gram`` words has one hash, of all its words; a null
    text or one without words has none.
    """
    last_place = (1 << PLACE_BITS) - 1

    def packed(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - gram, F.lit(0)))
        return F.transform(starts, lambda place: F.shiftleft(
            F.xxhash64(*(F.get(hashes, place + i) for i in range(gram))).bitwiseAND((1 << HASH_BITS) - 1), PLACE_BITS)
            + (F.lit(last_place) - place))

    def smallest(grams: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(grams) - window, F.lit(0)))
        # A smaller packed number is a smaller hash, or an equal one further right.
        return F.array_distinct(F.transform(starts, lambda start: F.least(
            F.get(grams, start), *(F.get(grams, start + i) for i in range(window)))))

    words = split_words(F.regexp_replace(text, UNSPACED, " $0 "))
    chosen = let(let(F.transform(words, lambda word: F.xxhash64(word)), packed), smallest)
    marks = F.transform(chosen, lambda own: F.struct(
        F.shiftright(own, PLACE_BITS).alias("hash"), (F.lit(last_place) - own.bitwiseAND(last_place)).cast("int").alias("place")))
    return F.when(F.size(split_words(text)) > 0, marks).otherwise(F.array().cast("array<struct<hash: bigint, place: int>>"))


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two fingerprints' hashes, from 0 to 1; two empty fingerprints are alike."""
    left, right = (F.array_distinct(F.transform(marks, lambda mark: mark["hash"])) for marks in (one, other))
    return let(F.struct(left.alias("left"), right.alias("right")), lambda both: F.when(
        (F.size(both["left"]) == 0) & (F.size(both["right"]) == 0), 1.0).otherwise(
        F.size(F.array_intersect(both["left"], both["right"])) / F.greatest(F.size(F.array_union(both["left"], both["right"])), F.lit(1))))


def written(marks: Column) -> Column:
    """A fingerprint as text: ``hash:place`` in hexadecimal, comma-joined."""
    return F.array_join(F.transform(marks, lambda mark: F.concat(F.hex(mark["hash"]), F.lit(":"), F.hex(mark["place"]))), ",")
