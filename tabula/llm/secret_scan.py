"""Secret scans over every version of every document, scanning each distinct text once per rule.

Texts are addressed by their content. A ledger table records which blob was scanned with which
version of which rule, and what was found; a scan reads only pairs that the ledger lacks and
appends them. Findings are joined back to every document or path that holds the blob.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import attach_groups, read_table
from tabula.session import cut_lineage, fresh_dir, path_exists

#: Per rule: kind, version, pattern, group whose length counts, and its least length.
RULES = (
    (
        "assign",
        1,
        r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    ("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", 1, r"[0-9a-f]{24,}", 0, 24),
    ("private_key", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
LISTED = 500
LEDGER = "blob_id binary, kind string, version int, spans array<struct<start:int,stop:int>>"


def spans_of(text: Column, pattern: str, group: int, least: int) -> Column:
    """Where ``pattern`` matches ``text``: leftmost, not overlapping, in code points, end exclusive.

    The pieces between matches and the matches themselves add up to the text, so their lengths give
    the positions. Adding a span copies those before it, so they are gathered in lists of
    :data:`LISTED`, which a text with very many matches needs.
    """
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), sizes.alias("size"))
    span = "struct<start:int,stop:int,size:int>"

    def further(done: Column, x: Column) -> Column:
        start = done.at + x.gap
        found = F.struct(start.alias("start"), (start + x.length).alias("stop"), x["size"].alias("size"))
        spans = F.when(x.length.isNull(), done.spans).otherwise(F.concat(done.spans, F.array(found)))
        return F.struct((start + F.coalesce(x.length, F.lit(0))).alias("at"), spans.alias("spans"))

    def listed(all_pieces: Column) -> Column:
        def step(done: Column, number: Column) -> Column:
            none = F.expr(f"CAST(array() AS array<{span}>)").alias("spans")
            part = F.aggregate(F.slice(all_pieces, number * LISTED + 1, LISTED), F.struct(done.at.alias("at"), none), further)
            return _with(part, lambda p: F.struct(p.at.alias("at"), F.concat(done.lists, F.array(p.spans)).alias("lists")))

        numbers = F.sequence(F.lit(0), F.floor((F.size(all_pieces) - 1) / LISTED).cast("int"))
        none = F.expr(f"CAST(array() AS array<array<{span}>>)").alias("lists")
        return F.aggregate(numbers, F.struct(F.lit(0).alias("at"), none), step, lambda done: F.flatten(done.lists))

    kept = F.transform(
        F.filter(_with(pieces, listed), lambda s: s["size"] >= least),
        lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop")),
    )
    return F.when(text.rlike(pattern), kept).otherwise(F.expr("CAST(array() AS array<struct<start:int,stop:int>>)"))


def _with(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), make), F.lit(0))


def scan_blobs(versions: DataFrame, paths: DataFrame, ledger_path: str, rules: tuple = RULES) -> DataFrame:
    """Scan what ``ledger_path`` lacks, append it there, and return the ledger.

    ``versions`` needs ``doc_id``, ``blob_id`` and ``text``; ``paths`` is the same without texts. The
    ledger is created on the first call; a blob that holds nothing is recorded too, so it is never
    scanned again with the same rule version.
    """
    spark = versions.sparkSession
    if not path_exists(spark, ledger_path):
        spark.createDataFrame([], LEDGER).write.parquet(ledger_path)
    known = spark.read.schema(LEDGER).parquet(ledger_path)
    wanted = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(version).alias("version")) for kind, version, *_ in rules])
    done = known.groupBy("blob_id").agg(F.collect_set(F.struct("kind", "version")).alias("done"))
    due = (
        paths.groupBy("blob_id")
        .agg(F.min("doc_id").alias("first_id"))
        .join(done, "blob_id", "left")
        .select(
            F.col("blob_id").alias("due_id"),
            "first_id",
            F.when(F.col("done").isNull(), wanted).otherwise(F.array_except(wanted, "done")).alias("due"),
        )
        .filter(F.size("due") > 0)
    )
    one_each = (F.col("blob_id") == F.col("due_id")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    scans = [
        F.when(
            F.array_contains("due", F.struct(F.lit(kind).alias("kind"), F.lit(version).alias("version"))),
            F.struct(
                F.lit(kind).alias("kind"),
                F.lit(version).alias("version"),
                spans_of(F.col("text"), pattern, group, least).alias("spans"),
            ),
        )
        for kind, version, pattern, group, least in rules
    ]
    found = versions.join(due.hint("shuffle_hash"), one_each).select(
        "blob_id", F.explode(F.array_compact(F.array(*scans))).alias("scan")
    )
    found.select("blob_id", "scan.*").write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER).parquet(ledger_path)


def find_secrets(docs: DataFrame, ledger_path: str, rules: tuple = RULES) -> DataFrame:
    """Secrets of every document, as spans of code points with an exclusive end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is empty and holds
    nothing. Every input row gives one row, repeated ones included: ``doc_id`` and ``spans``, an
    array of (start, kind_no, stop) ordered by start and then by the rule's place in ``rules``.
    """
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob_id"))
    paths = cut_lineage(versions.select("doc_id", "blob_id"))
    ledger = scan_blobs(versions, paths, ledger_path, rules)
    kind_no = F.coalesce(
        *[F.when((F.col("kind") == kind) & (F.col("version") == version), no) for no, (kind, version, *_) in enumerate(rules)]
    )
    placed = F.transform(
        "spans", lambda s: F.struct(s.start.alias("start"), F.col("kind_no").alias("kind_no"), s.stop.alias("stop"))
    )
    found = (
        ledger.withColumn("kind_no", kind_no)
        .filter("kind_no IS NOT NULL")
        .select("blob_id", placed.alias("spans"))
        .groupBy("blob_id")
        .agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"))
    )
    copies = paths.groupBy("blob_id").agg(F.count("*").alias("copies"))
    return attach_groups(paths, cut_lineage(copies.join(found, "blob_id")), "blob_id", "copies").select("doc_id", "spans")


def rendered(spans: Column, rules: tuple = RULES) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(r[0]) for r in rules])
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.get(kinds, s.kind_no), s.start.cast("string"), s.stop.cast("string")),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with a new ledger for this run in the shared folder."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    number = {rule[0]: no for no, rule in enumerate(RULES)}
    base = F.filter("spans", lambda s: s.kind_no.isin([number[k] for k in BASE_KINDS]))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind_no == number[kind])).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(rendered(base), 256).alias("base_sha256"), rendered(F.col("spans")).alias("spans"))
