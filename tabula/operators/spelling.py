"""Rarer spellings of frequent words, without comparing every word with every other.

Two edits can't touch all three thirds of a word. So a variant holds one third unchanged, at most two places
from where it stands in the frequent word, and an equi-join on thirds finds all candidates. Frequent words make
up a fixed share of all tokens each, so there is a fixed number of them at most and they can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.session import cut_lineage

EDITS = 2
#: A frequent word makes up at least one in this many of all token occurrences, so there are no more than these.
SHARE = 10_000
MIN_LENGTH = 6


def _third(length: Column, number: Column) -> tuple[Column, Column]:
    """First character, from 0, and size of a third of a word with so many characters."""
    start, stop = F.floor(length * number / 3), F.floor(length * (number + 1) / 3)
    return start.cast("int"), (stop - start).cast("int")


def _numbers(first: int, last: int) -> Column:
    return F.explode(F.array(*[F.lit(n) for n in range(first, last + 1)]))


def spelling_variants(counts: DataFrame, share: int = SHARE, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, cnt, variant, variant_cnt, distance)`` from word ``counts`` (``cnt``, ``word``).

    A word is frequent with ``min_length`` characters, 3 at least, and one in ``share`` of all occurrences. Its
    variants are all rarer words, of any length, that one or two insertions, deletions or replacements of
    characters make of it.
    """
    counts = cut_lineage(counts.select("word", "cnt", F.char_length("word").alias("length")))
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    frequent = counts.filter((F.col("length") >= min_length) & (F.col("cnt") >= F.lit(total) / share))
    longest = frequent.agg(F.max("length")).first()[0] or 0

    start, size = _third(F.col("length"), F.col("third"))
    known = frequent.withColumn("third", _numbers(0, 2)).withColumn("text", F.substring("word", start + 1, size))
    start, size = _third(F.col("full"), F.col("third"))
    place = start + F.col("moved")
    others = (
        counts.filter(F.col("length").between(min_length - EDITS, longest + EDITS))
        .select(F.col("word").alias("variant"), F.col("cnt").alias("variant_cnt"), "length", _numbers(-EDITS, EDITS).alias("more"))
        .withColumn("full", F.col("length") + F.col("more"))
        .filter(F.col("full") >= min_length)
        .withColumn("third", _numbers(0, 2))
        .withColumn("moved", _numbers(-EDITS, EDITS))
        .filter((place >= 0) & (place + size <= F.col("length")))
        .select("variant", "variant_cnt", F.col("full").alias("length"), "third", F.substring("variant", place + 1, size).alias("text"))
    )
    pairs = others.join(F.broadcast(known), ["length", "third", "text"]).filter(F.col("variant_cnt") < F.col("cnt"))
    near = pairs.withColumn("distance", F.levenshtein("word", "variant", EDITS)).filter(F.col("distance") > 0)
    return near.select("word", "cnt", "variant", "variant_cnt", "distance").distinct()
