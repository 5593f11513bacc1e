"""Per-file and per-folder text statistics, indexes and term weights.

Most reports count each file position once (repeated deliveries of a line
are copies) and aggregate per (file, word) first; corpus-level results are
built from those per-file counts, so every shuffle after the first carries one
row per (file, word) rather than one per occurrence.  Folder-level counts look
up the folder of each line instead, and need no counts per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvflow.functions.text import is_blank, strip_trailing_slash, token_count, utf8_length
from kvflow.functions.time import hour_start
from kvflow.operators.joins import join_lookup
from kvflow.plans.quality import distinct_lines
from kvflow.plans.wordcount import count_words, words
from kvflow.session import checkpoint_root
from kvflow.sources.catalog import files_of_folder, text_files
from kvflow.sources.tables import load_table


def _unique_lines(spark, base, cols=("file_id", "offset", "line")):
    return distinct_lines(load_table(spark, base, "text_lines").select(*cols))


def _folders(spark, base) -> DataFrame:
    files = load_table(spark, base, "input_files")
    return files.select("file_id", strip_trailing_slash("input_dir").alias("folder"))


def file_word_counts(lines: DataFrame) -> DataFrame:
    """(file_id, word, cnt) over the given lines."""
    return count_words(lines, by=["file_id"])


def word_count_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of each file (by id), each file position counted once."""
    return file_word_counts(_unique_lines(spark, base))


def _folder_word_counts(spark, base) -> DataFrame:
    return count_words(join_lookup(_unique_lines(spark, base), _folders(spark, base), "file_id"), by=["folder"])


def word_count_by_folder(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of each input folder (trailing '/' removed); uncatalogued files left out."""
    return _folder_word_counts(spark, base)


def top_words_per_folder(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each folder; ties by byte order of the word.

    A ``row_number() <= k`` filter lets Spark apply the limit per group on
    the map side before the shuffle, so each folder ships at most k rows
    per task.
    """
    counts = _folder_word_counts(spark, base)
    w = Window.partitionBy("folder").orderBy(F.col("cnt").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k).select("folder", "rank", "word", "cnt"))


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """For each word: files containing it and occurrences over distinct lines."""
    per_file = file_word_counts(_unique_lines(spark, base))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("cnt").cast("bigint").alias("cnt"))


def tf_idf(spark: SparkSession, base: str) -> DataFrame:
    """tf * idf for every (file, word): tf within the file, idf = ln(files / files with the word).

    The per-file counts feed three aggregations; they are checkpointed once
    so the lines are tokenised once, not once per branch.
    """
    checkpoint_root(spark)
    per_file = file_word_counts(_unique_lines(spark, base)).checkpoint(eager=True)
    totals = per_file.groupBy("file_id").agg(F.sum("cnt").alias("_tokens"))
    df = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = totals.agg(F.count(F.lit(1)).alias("_D"))
    out = (per_file.join(totals, "file_id").join(df, "word").crossJoin(F.broadcast(n_docs))
           .select("file_id", "word", (F.col("cnt") / F.col("_tokens")).alias("tf"),
                   F.ln(F.col("_D") / F.col("_df")).alias("idf")))
    return out.withColumn("tfidf", F.col("tf") * F.col("idf"))


def inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """For each word, the ascending list of files that contain it."""
    pairs = words(load_table(spark, base, "text_lines").select("file_id", "line"), keep=["file_id"]).distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("file_id")).alias("file_ids"))


def file_text_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogued text file: lines, null and blank lines, tokens, distinct words and bytes."""
    lines = _unique_lines(spark, base)
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(is_blank("line")).alias("blank_lines"),
        F.sum(token_count("line")).alias("tokens"),
        F.sum(F.when(F.col("line").isNotNull(), utf8_length("line") + 1).otherwise(0)).alias("bytes"))
    vocab = file_word_counts(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("distinct_words"))
    files = text_files(load_table(spark, base, "input_files")).select("file_id", "path")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (files.join(per_file, "file_id", "left").join(vocab, "file_id", "left")
                 .select("file_id", "path", z("lines"), z("null_lines"), z("blank_lines"), z("tokens"),
                         z("distinct_words"), z("bytes")))


def hourly_line_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Lines, tokens and distinct files delivered per hour of arrival (repeats included)."""
    lines = load_table(spark, base, "text_lines")
    return lines.groupBy(hour_start("arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(token_count("line")).cast("bigint").alias("tokens"),
        F.count_distinct("file_id").alias("files"))


def power_of_two_bucket(n):
    """0 for 0, else the largest power of two not above ``n``."""
    guess = F.pow(F.lit(2.0), F.floor(F.log2(n))).cast("bigint")
    fixed = (F.when(guess * 2 <= n, guess * 2).when(guess > n, F.floor(guess / 2)).otherwise(guess))
    return F.when(n <= 0, F.lit(0)).otherwise(fixed).cast("bigint")


def line_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Lines per power-of-two bucket of UTF-8 length, with the longest length in each."""
    lines = load_table(spark, base, "text_lines").where(F.col("line").isNotNull())
    n = utf8_length("line")
    return (lines.select(n.alias("_n")).groupBy(power_of_two_bucket(F.col("_n")).alias("bucket"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.max("_n").alias("max_bytes")))


def text_scan(spark: SparkSession, base: str, folder: str = "/data/raw/app_logs/all") -> DataFrame:
    """The text files of one folder as (path, file_id, offset, line), each position once."""
    files = files_of_folder(text_files(load_table(spark, base, "input_files")), folder).select("file_id", "path")
    lines = load_table(spark, base, "text_lines").select("file_id", "offset", "line")
    return distinct_lines(join_lookup(lines, files, "file_id")).select("path", "file_id", "offset", "line")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOK = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
_U_LINES = '(SELECT DISTINCT file_id, "offset", line FROM text_lines)'
_FILE_WORDS = f"""(SELECT file_id, word, count(*) AS cnt
    FROM (SELECT file_id, unnest({_TOK}) AS word FROM {_U_LINES}) GROUP BY file_id, word)"""
_FOLDERS = "(SELECT file_id, regexp_replace(input_dir, '/$', '') AS folder FROM input_files)"
_FOLDER_WORDS = f"""(SELECT folder, word, sum(cnt)::BIGINT AS cnt
    FROM {_FILE_WORDS} w JOIN {_FOLDERS} f ON w.file_id = f.file_id GROUP BY folder, word)"""

WORD_COUNT_BY_FILE_SQL = f"SELECT file_id, word, cnt::BIGINT AS cnt FROM {_FILE_WORDS}"

WORD_COUNT_BY_FOLDER_SQL = f"SELECT folder, word, cnt FROM {_FOLDER_WORDS}"

TOP_WORDS_PER_FOLDER_SQL = f"""
SELECT folder, rank, word, cnt FROM (
  SELECT folder, word, cnt, (row_number() OVER (PARTITION BY folder ORDER BY cnt DESC, word))::INT AS rank
  FROM {_FOLDER_WORDS}) WHERE rank <= 10"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS files, sum(cnt)::BIGINT AS cnt FROM {_FILE_WORDS} GROUP BY word"""

TF_IDF_SQL = f"""
WITH w AS {_FILE_WORDS},
     t AS (SELECT file_id, sum(cnt) AS tokens FROM w GROUP BY file_id),
     d AS (SELECT word, count(*) AS df FROM w GROUP BY word),
     n AS (SELECT count(*) AS docs FROM t)
SELECT w.file_id, w.word, w.cnt / t.tokens AS tf, ln(n.docs / d.df) AS idf,
       (w.cnt / t.tokens) * ln(n.docs / d.df) AS tfidf
FROM w JOIN t ON w.file_id = t.file_id JOIN d ON w.word = d.word CROSS JOIN n"""

INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT file_id)) AS file_ids
FROM (SELECT file_id, unnest({_TOK}) AS word FROM text_lines) GROUP BY word"""

FILE_TEXT_STATS_SQL = f"""
WITH l AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
                  count(*) FILTER (WHERE line IS NOT NULL AND len({_TOK}) = 0) AS blank_lines,
                  sum(coalesce(len({_TOK}), 0)) AS tokens,
                  sum(CASE WHEN line IS NULL THEN 0 ELSE strlen(line) + 1 END) AS bytes
           FROM {_U_LINES} GROUP BY file_id),
     v AS (SELECT file_id, count(*) AS distinct_words FROM {_FILE_WORDS} GROUP BY file_id)
SELECT f.file_id, f.path, coalesce(lines, 0)::BIGINT AS lines, coalesce(null_lines, 0)::BIGINT AS null_lines,
       coalesce(blank_lines, 0)::BIGINT AS blank_lines, coalesce(tokens, 0)::BIGINT AS tokens,
       coalesce(distinct_words, 0)::BIGINT AS distinct_words, coalesce(bytes, 0)::BIGINT AS bytes
FROM input_files f LEFT JOIN l ON f.file_id = l.file_id LEFT JOIN v ON f.file_id = v.file_id
WHERE f.file_format = 'text'"""

HOURLY_LINE_ARRIVALS_SQL = f"""
SELECT date_trunc('hour', arrived_at) AS hour, count(*)::BIGINT AS lines,
       sum(coalesce(len({_TOK}), 0))::BIGINT AS tokens, count(DISTINCT file_id)::BIGINT AS files
FROM text_lines GROUP BY 1"""

LINE_LENGTH_HISTOGRAM_SQL = """
SELECT CASE WHEN n = 0 THEN 0 ELSE (2 ** floor(log2(n)))::BIGINT END AS bucket,
       count(*)::BIGINT AS lines, max(n)::BIGINT AS max_bytes
FROM (SELECT strlen(line) AS n FROM text_lines WHERE line IS NOT NULL) GROUP BY 1"""

TEXT_SCAN_SQL = """
SELECT DISTINCT f.path, l.file_id, l."offset", l.line
FROM text_lines l JOIN input_files f ON l.file_id = f.file_id
WHERE f.file_format = 'text' AND regexp_replace(f.input_dir, '/$', '') = '/data/raw/app_logs/all'"""
