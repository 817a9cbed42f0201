"""Word-count jobs over the corpus tables ``text_lines`` and ``text_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators import text as T
from tabula.operators.order import sort_by_key as _sort_by_key
from tabula.operators.spelling import spelling_variants as _variants
from tabula.plans.tables import table
from tabula.session import fresh_dir
from tabula.sources import sequence as seq


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "text_lines")


def _files(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "text_files")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, token_no, word)``: every token occurrence of every line."""
    return T.tokenize(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cnt, word)`` over all lines."""
    return T.word_count(_lines(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, word, cnt)``: the file-by-word count table."""
    return T.word_count_by(_lines(spark, tables_dir), ["file_path"]).select("file_path", "word", "cnt")


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, word, cnt)``: counts per feed source of the line's file."""
    return T.word_count_by_source(_lines(spark, tables_dir), _files(spark, tables_dir))


def word_count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hour_start, word, cnt)``: counts per hour of file write time, every file included."""
    return T.word_count_by_hour(_lines(spark, tables_dir), _files(spark, tables_dir))


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)``: per-source partial counts merged into corpus totals."""
    partials = word_count_by_source(spark, tables_dir)
    return T.merge_counts(partials)


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, blank lines, tokens and distinct words of the corpus."""
    return T.corpus_totals(_lines(spark, tables_dir))


def file_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, tokens and distinct words."""
    return T.file_token_stats(_lines(spark, tables_dir), _files(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, word, cnt)``: the 100 most frequent tokens."""
    return T.top_words(T.word_count(_lines(spark, tables_dir)), 100)


def top_words_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, rank, word, cnt)``: the ten most frequent tokens of each source."""
    return T.top_words_by(word_count_by_source(spark, tables_dir), "source", 10)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, approx_words)``: estimated distinct tokens per source."""
    lines = T.with_source(_lines(spark, tables_dir), _files(spark, tables_dir))
    return T.approx_distinct_words(lines, "source")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, est_cnt)``: the tokens making up at least a thousandth of all occurrences."""
    return T.approx_top_words(_lines(spark, tables_dir))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pos, word, cnt)``: word counts in word byte order with 0-based positions."""
    return _sort_by_key(T.word_count(_lines(spark, tables_dir)), "word").select("pos", "word", "cnt")


def phrase_finder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, second, cnt, lift)``: fixed phrases of two words."""
    return T.phrases(_lines(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, rank, word, tf, files, score)``: the ten most characteristic words of each file."""
    return T.keywords(_lines(spark, tables_dir))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt, variant, variant_cnt, distance)``: rarer spellings of the corpus's frequent words."""
    return _variants(T.word_count(_lines(spark, tables_dir)))


def write_counts(counts: DataFrame, path: str) -> None:
    """Write ``(cnt, word)`` ordered by word bytes as a SequenceFile of (IntWritable, Text)."""
    seq.write_sequence_file(counts.orderBy("word"), path, "cnt", "word", "int", "text")


def write_sequence_file(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the word counts as (32-bit count, word) records and return them as read back."""
    path = path or fresh_dir(spark, "word-counts")
    write_counts(T.word_count(_lines(spark, tables_dir)), path)
    return seq.read_sequence_file(spark, path, "cnt", "word", "int", "text")


# DuckDB statements over the same tables (registered as views under their names) that state
# what the queries above return; the test suite compares the two.
TOKENS_SQL = r"""
WITH toks AS (
  SELECT line_id, file_path, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines
), tok AS (
  SELECT line_id, file_path, unnest(t) AS word FROM toks
)
"""

TOKENIZE_SQL = r"""
SELECT line_id, CAST(unnest(range(len(t))) AS INTEGER) AS token_no, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines)
"""

WORD_COUNT_SQL = TOKENS_SQL + "SELECT COUNT(*) AS cnt, word FROM tok GROUP BY word"

WORD_COUNT_BY_FILE_SQL = TOKENS_SQL + "SELECT file_path, word, COUNT(*) AS cnt FROM tok GROUP BY file_path, word"

WORD_COUNT_BY_SOURCE_SQL = TOKENS_SQL + """
SELECT f.source, tok.word, COUNT(*) AS cnt
FROM tok JOIN text_files f ON f.file_path = tok.file_path GROUP BY f.source, tok.word
"""

WORD_COUNT_BY_HOUR_SQL = TOKENS_SQL + """
SELECT to_timestamp(floor(epoch(f.written_at) / 3600) * 3600) AS hour_start, tok.word, COUNT(*) AS cnt
FROM tok JOIN text_files f ON f.file_path = tok.file_path GROUP BY ALL
"""

MERGE_COUNTS_SQL = TOKENS_SQL + """
, partial AS (
  SELECT f.source, tok.word, COUNT(*) AS cnt
  FROM tok JOIN text_files f ON f.file_path = tok.file_path GROUP BY f.source, tok.word
)
SELECT word, CAST(SUM(cnt) AS BIGINT) AS cnt FROM partial GROUP BY word
"""

CORPUS_TOTALS_SQL = TOKENS_SQL + """
SELECT COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE len(t) = 0) AS blank_lines,
       CAST(SUM(len(t)) AS BIGINT) AS tokens,
       (SELECT COUNT(DISTINCT word) FROM tok) AS distinct_words
FROM toks
"""

FILE_TOKEN_STATS_SQL = TOKENS_SQL + """
, per_file AS (
  SELECT file_path, COUNT(*) AS lines, CAST(SUM(len(t)) AS BIGINT) AS tokens FROM toks GROUP BY file_path
), distinct_per_file AS (
  SELECT file_path, COUNT(DISTINCT word) AS distinct_words FROM tok GROUP BY file_path
)
SELECT f.file_path,
       COALESCE(p.lines, 0) AS lines,
       COALESCE(p.tokens, 0) AS tokens,
       COALESCE(d.distinct_words, 0) AS distinct_words
FROM text_files f
LEFT JOIN per_file p ON p.file_path = f.file_path
LEFT JOIN distinct_per_file d ON d.file_path = f.file_path
"""

TOP_WORDS_SQL = TOKENS_SQL + """
, wc AS (SELECT word, COUNT(*) AS cnt FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM wc QUALIFY rank <= 100
"""

TOP_WORDS_BY_SOURCE_SQL = TOKENS_SQL + """
, wc AS (
  SELECT f.source, tok.word, COUNT(*) AS cnt
  FROM tok JOIN text_files f ON f.file_path = tok.file_path GROUP BY f.source, tok.word
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS INTEGER) AS rank,
       word, cnt
FROM wc QUALIFY rank <= 10
"""

APPROX_TOP_WORDS_SQL = TOKENS_SQL + """
, wc AS (SELECT word, COUNT(*) AS cnt FROM tok GROUP BY word)
SELECT word, CAST(cnt AS DOUBLE) AS est_cnt FROM wc
WHERE cnt * 1000 >= (SELECT COUNT(*) FROM tok)
"""

SORT_BY_KEY_SQL = TOKENS_SQL + """
, wc AS (SELECT word, COUNT(*) AS cnt FROM tok GROUP BY word)
SELECT row_number() OVER (ORDER BY word) - 1 AS pos, word, cnt FROM wc
"""

PHRASE_FINDER_SQL = r"""
WITH toks AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines
), pair AS (
  SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM toks WHERE len(t) > 1
), c AS (
  SELECT first, second, COUNT(*) AS cnt FROM pair GROUP BY ALL
), m AS (
  SELECT *, SUM(cnt) OVER () AS p, SUM(cnt) OVER (PARTITION BY first) AS f, SUM(cnt) OVER (PARTITION BY second) AS s FROM c
)
SELECT first, second, cnt, CAST(cnt AS DOUBLE) * p / (CAST(f AS DOUBLE) * s) AS lift
FROM m WHERE cnt >= 5 AND cnt * p >= 10 * f * s
"""

FILE_KEYWORDS_SQL = TOKENS_SQL + """
, wc AS (
  SELECT file_path, word, COUNT(*) AS tf FROM tok GROUP BY ALL
), spread AS (
  SELECT word, COUNT(*) AS files FROM wc GROUP BY word
), scored AS (
  SELECT file_path, word, tf, files,
         round(tf * ln(CAST((SELECT COUNT(DISTINCT file_path) FROM wc) AS DOUBLE) / files), 6) AS score
  FROM wc JOIN spread USING (word) WHERE files < (SELECT COUNT(DISTINCT file_path) FROM wc)
)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, tf, files, score
FROM scored QUALIFY rank <= 10
"""
