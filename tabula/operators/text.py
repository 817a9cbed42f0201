"""Word counting and corpus statistics over DataFrames of text lines.

Every operator takes a DataFrame with a text column (``line`` by default) and builds one lazy
plan: tokenizing is a ``Generate`` over the built-in regex extractor, counting is a hash
aggregate with map-side partial aggregation, so only one row per distinct key and task crosses
the shuffle. A single hot file, source or word is absorbed by the partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.functions.tokens import tokens
from tabula.session import cut_lineage

# Largest number of words whose count can reach a thousandth / two-thousandth of all tokens.
HEAVY_HITTER_SHARE = 1000
CANDIDATE_LIMIT = 2 * HEAVY_HITTER_SHARE
# Items the frequent-items sketch tracks per partition when nominating heavy hitters.
SKETCH_ITEMS = 20000
# log2 of the register count of the distinct-count sketch: about 0.8% relative standard error.
DISTINCT_LG_K = 14
# Lines whose words one task counts, and the largest stretch of stored lines of which a group's stay together in it.
TASK_LINES = 60_000
SHARE_LINES = 5_000
# Counts of (group, word) that one task scores.
TASK_COUNTS = 1_000_000


def tokenize(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``token_no`` (0-based) and ``word``."""
    return lines.select(
        *keep, F.posexplode(tokens(text_col)).alias("token_no", "word")
    )


def words(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Token occurrences without positions: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(tokens(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(cnt, word)``: occurrences of every distinct token, count first."""
    return (
        words(lines, text_col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("cnt", "word")
    )


def merge_counts(*partials: DataFrame) -> DataFrame:
    """``(word, cnt)``: sum of ``cnt`` per word over any number of partial count tables.

    Order-free and associative; a word missing from a partial table adds nothing.
    """
    stacked = reduce(
        lambda a, b: a.unionByName(b), [p.select("word", "cnt") for p in partials]
    )
    return stacked.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def in_shares(lines: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """``lines`` with the share ``_share`` each belongs to, dealt over tasks, and the number of tasks.

    Stored tables are read in pieces of any size, and the distinct words of a large one don't fit a
    task's memory. Lines with the same ``keys`` stay together, so that their words are counted before they
    are sent on; a group with very many lines is split where :data:`SHARE_LINES` of the table end.
    """
    n_lines = lines.count()
    cores = lines.sparkSession.sparkContext.defaultParallelism
    tasks = max(n_lines // TASK_LINES, min(n_lines // SHARE_LINES, cores), 1) + 1
    share = F.xxhash64(*keys, F.floor(F.monotonically_increasing_id() / SHARE_LINES))
    return lines.withColumn("_share", share).repartition(tasks, "_share"), tasks


def summed(found: DataFrame, keys: list[str], tasks: int, **counts: Column) -> DataFrame:
    """``(*keys, *counts)``: counts of the rows of each group, within every ``_share`` first and then over ``tasks``."""
    within = found.groupBy("_share", *keys).agg(*[count.alias(name) for name, count in counts.items()])
    return within.repartition(tasks, *keys).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])


def word_count_by(lines: DataFrame, keys: list[str], text_col: str = "line") -> DataFrame:
    """``(*keys, word, cnt)``: token counts per group of ``keys``."""
    lines, tasks = in_shares(lines, keys)
    return summed(words(lines, text_col, keep=("_share", *keys)), [*keys, "word"], tasks, cnt=F.count(F.lit(1)))


def with_source(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each line's feed ``source`` from the file table, joined on ``file_path``.

    The planner broadcasts the file table when its estimated size is under the broadcast
    threshold; otherwise it is a sort-merge join, and adaptive execution splits the partition of
    an oversized file.
    """
    return lines.join(files.select("file_path", "source"), "file_path", "inner")


def word_count_by_source(lines: DataFrame, files: DataFrame, text_col: str = "line") -> DataFrame:
    """``(source, word, cnt)``: token counts per feed source of the line's file."""
    return word_count_by(with_source(lines, files), ["source"], text_col)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def word_count_by_hour(lines: DataFrame, files: DataFrame, text_col: str = "line") -> DataFrame:
    """``(hour_start, word, cnt)``: token counts per hour of the line's file write time."""
    timed = lines.join(files.select("file_path", "written_at"), "file_path", "inner")
    return word_count_by(
        timed.withColumn("hour_start", hour_start(F.col("written_at"))), ["hour_start"], text_col
    )


def corpus_totals(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row: ``lines``, ``blank_lines`` (no token), ``tokens`` and ``distinct_words``.

    Lines without tokens keep one row through ``posexplode_outer``, so a single aggregate with one
    distinct column covers all four numbers; the planner partially aggregates per word first.
    """
    t = lines.select(F.posexplode_outer(tokens(text_col)).alias("pos", "word"))
    return t.agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.count_if(F.col("word").isNull()).alias("blank_lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
    )


def file_token_stats(lines: DataFrame, files: DataFrame, text_col: str = "line") -> DataFrame:
    """Per file of ``files``: ``lines``, ``tokens`` and ``distinct_words``; zeros for empty files.

    Words are counted per ``(file_path, word)`` and then per ``file_path``, so a file holding a large
    share of all lines is spread over many tasks.
    """
    lines, tasks = in_shares(lines, ["file_path"])
    t = lines.select("_share", "file_path", F.posexplode_outer(tokens(text_col)).alias("pos", "word"))
    starts = F.count_if(F.col("pos").isNull() | (F.col("pos") == 0))
    stats = summed(t, ["file_path", "word"], tasks, lines=starts, tokens=F.count("word")).groupBy("file_path").agg(
        F.sum("lines").alias("lines"), F.sum("tokens").alias("tokens"), F.count("word").alias("distinct_words")
    )
    return files.select("file_path").join(stats, "file_path", "left").select(
        "file_path",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("lines", "tokens", "distinct_words")],
    )


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, word, cnt)``: the ``n`` words with the highest counts, ties by word bytes.

    The limit is planned as a per-partition top-n followed by a merge of at most ``n`` rows
    per partition, so ranking happens over ``n`` rows only.
    """
    order = [F.col("cnt").desc(), F.col("word").asc()]
    kept = counts.select("word", "cnt").orderBy(*order).limit(n)
    return kept.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "cnt"
    )


def top_words_by(counts: DataFrame, key: str, n: int = 10) -> DataFrame:
    """``(key, rank, word, cnt)``: the ``n`` most frequent words in every group of ``key``.

    A ``row_number`` filter is planned with a partial group limit before the shuffle, so each
    task sends at most ``n`` rows per group however large a group is.
    """
    w = Window.partitionBy(key).orderBy(F.col("cnt").desc(), F.col("word").asc())
    return (
        counts.select(key, "word", "cnt")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(key, "rank", "word", "cnt")
    )


def merge_bucket(df: DataFrame) -> Column:
    """Bucket of the task a row is processed in, for merging per-task sketches in two levels.

    There are as many buckets as the session's shuffle partitions - the reducer count the
    cluster is sized for. Each bucket merges the sketches of its share of the map tasks and the
    final merge takes one sketch per bucket, so no single task receives one sketch per map task.
    """
    try:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        buckets = 200
    return F.pmod(F.spark_partition_id(), F.lit(max(buckets, 1)))


def approx_distinct_words(lines: DataFrame, key: str, text_col: str = "line", lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """``(key, approx_words)``: HyperLogLog estimate of distinct tokens per group.

    Every task keeps one sketch per group; sketches are unioned per (group, task bucket) and then
    per group, so a group holding a large share of all rows is merged by many tasks.
    """
    w = words(lines, text_col, keep=(key,))
    partial = w.groupBy(key, merge_bucket(w).alias("_bucket")).agg(
        F.hll_sketch_agg("word", lg_k).alias("_sketch")
    )
    return partial.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("approx_words")
    )


def approx_top_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(word, est_cnt)``: every token making up at least a thousandth of all occurrences.

    Pass one builds a frequent-items sketch per task and merges them in two levels (see
    :func:`merge_bucket`), nominating at most
    ``CANDIDATE_LIMIT`` words: no more than that many can reach half the threshold, and the sketch
    error (at most ``3.5 / SKETCH_ITEMS`` of all tokens) is below half of it, so no true heavy
    hitter is left out. Pass two counts only the nominated words exactly, with the candidate list
    broadcast - its size is bounded by ``CANDIDATE_LIMIT`` - and keeps those at or above the
    threshold. The estimate returned is therefore the exact count.
    """
    w = words(lines, text_col)
    partial = w.groupBy(merge_bucket(w).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(word, {SKETCH_ITEMS})").alias("sketch"),
    )
    # Grouped by a constant, so that a corpus without words gives no row instead of an empty sketch.
    merged = partial.groupBy(F.lit(0).alias("_all")).agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {SKETCH_ITEMS}), {CANDIDATE_LIMIT})").alias("top"),
    )
    candidates = merged.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("word")
    )
    counted = (
        w.join(F.broadcast(candidates), "word", "inner")
        .groupBy("word", "n")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counted.filter(F.col("cnt") * HEAVY_HITTER_SHARE >= F.col("n")).select(
        "word", F.col("cnt").cast("double").alias("est_cnt")
    )


def neighbours(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns, ``first`` and ``second``: every token with the one after it on the same line."""
    # Exploding an array of one token array makes the tokens a column, so each line is split once.
    found = lines.select(*keep, F.explode(F.array(tokens(text_col))).alias("t")).filter(F.size("t") > 1)
    following = F.arrays_zip(
        F.slice("t", F.lit(1), F.size("t") - 1).alias("first"), F.slice("t", F.lit(2), F.size("t") - 1).alias("second")
    )
    return found.select(*keep, F.inline(following).alias("first", "second"))


def phrases(lines: DataFrame, min_count: int = 5, min_lift: int = 10, text_col: str = "line") -> DataFrame:
    """``(first, second, cnt, lift)``: neighbouring tokens that meet far more often than by chance.

    ``lift`` is the pair's count over the count expected from how often either token stands in its place.
    Pairs need ``min_count`` occurrences and a lift of ``min_lift``, which is decided in whole numbers.
    Rare pairs leave before both joins, but count for the frequencies of their tokens.
    """
    lines, tasks = in_shares(lines, [])
    found = neighbours(lines, text_col, keep=("_share",))
    pairs = cut_lineage(summed(found, ["first", "second"], tasks, cnt=F.count(F.lit(1))))
    total = pairs.agg(F.sum("cnt")).first()[0] or 0
    starts = pairs.groupBy("first").agg(F.sum("cnt").alias("starts"))
    ends = pairs.groupBy("second").agg(F.sum("cnt").alias("ends"))
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    counted = pairs.filter(F.col("cnt") >= min_count).join(starts, "first").join(ends, "second")
    often = wide("cnt") * F.lit(total).cast("decimal(18,0)") >= wide("starts") * wide("ends") * F.lit(min_lift)
    lift = F.col("cnt").cast("double") * F.lit(total) / (F.col("starts").cast("double") * F.col("ends"))
    return counted.filter(often).select("first", "second", "cnt", lift.alias("lift"))


def keywords(lines: DataFrame, group: str = "file_path", top: int = 10, text_col: str = "line") -> DataFrame:
    """``(group, rank, word, tf, files, score)``: the ``top`` words that set each group's text apart.

    ``score`` is the word's count in the group times the logarithm of the share of groups that have it,
    turned over and rounded to 6 decimals; words of all groups are left out. Of equal scores the word whose
    bytes come first wins. A group has one row per distinct word when it is ranked, however long its text is.
    """
    counts = cut_lineage(word_count_by(lines, [group], text_col))
    n_groups = counts.select(group).distinct().count()
    tasks = counts.count() // TASK_COUNTS + 1
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).filter(F.col("files") < n_groups)
    score = F.round(F.col("cnt") * F.log(F.lit(float(n_groups)) / F.col("files")), 6)
    best = Window.partitionBy(group).orderBy(F.desc("score"), "word")
    scored = counts.repartition(tasks, "word").join(spread, "word").withColumn("score", score).repartition(tasks, group)
    ranked = scored.withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= top).select(group, "rank", "word", F.col("cnt").alias("tf"), "files", "score")
