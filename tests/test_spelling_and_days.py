"""Spelling variants against all pairs of words, and distinct words of day ranges against exact sets."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from tabula.operators.spelling import spelling_variants
from tabula.plans import day_words

START = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    words = {"garden", "gardens", "Garden,", "jardin", "café-bar", "café-bar", "𝒳garden", "gardne", "gar", "rden", "nedrag"}
    for word in [*sorted(words)] * 25:
        letters = list(word)
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "e", "é", "gar"])
        words.add("".join(letters) or "x")
    counts = {word: rng.choice([1, 2, 3, 50, 60]) for word in sorted(words)}
    total = sum(counts.values())
    expected = {
        (word, n, other, m, edits(word, other))
        for word, n in counts.items() if len(word) >= 6 and n * 100 >= total
        for other, m in counts.items() if m < n and edits(word, other) <= 2
    }
    got = spelling_variants(spark.createDataFrame([(n, w) for w, n in counts.items()], "cnt long, word string"), 100).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected
    assert spelling_variants(spark.createDataFrame([], "cnt long, word string")).collect() == []


def test_ranges_are_the_same_whenever_files_are_taken(spark, tmp_path):
    rng = random.Random(4)
    words = {f"/{i}": {f"w{rng.randrange(3000)}" for _ in range(400)} for i in range(12)}
    written = {name: START + datetime.timedelta(days=i % 5 * 2) for i, name in enumerate(words)}
    files = spark.createDataFrame([*written.items(), ("/empty", START + datetime.timedelta(days=1))], "file_path string, written_at timestamp")
    lines = spark.createDataFrame([*((n, " ".join(w)) for n, w in words.items()), ("/empty", " ")], "file_path string, line string")
    store = str(tmp_path / "store")
    day_words.take_files(spark, store, files.filter("file_path > '/5'"), lines)
    # Files that are in the store already don't count again, whatever their lines say now.
    changed = F.when(F.col("file_path") > "/5", F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(999)), F.hex))).otherwise(F.col("line"))
    day_words.take_files(spark, store, files, lines.withColumn("line", changed))
    got = {(r.first_day, r.last_day): r.approx_words for r in day_words.distinct_between(spark, store).collect()}
    days = sorted({t.date() for t in written.values()})
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), estimate in got.items():
        exact = len(set().union(*[w for n, w in words.items() if first <= written[n].date() <= last]))
        assert abs(estimate - exact) <= 0.05 * exact
    # Sketches of a run that stopped before it listed its files don't count.
    spark.read.parquet(f"{store}/days").withColumn("run", F.lit("stopped")).withColumn("day", F.lit(START.date())).write.mode("append").parquet(f"{store}/days")
    again = {(r.first_day, r.last_day): r.approx_words for r in day_words.distinct_between(spark, store).collect()}
    assert again == got
    assert day_words.distinct_between(spark, str(tmp_path / "none")).collect() == []
