"""Word count and the jobs built around it.

Plan of the native word count: scan only the ``line`` column, split each
line into tokens and explode them (one pass, whole-stage code generation),
partially aggregate per map task, shuffle by word, finish the aggregate.
A hot word costs one partial row per map task, not one row per occurrence.
Only the reduced vocabulary reaches the single task that writes the one
ordered output file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.hashing import hash_partition_of
from kvflow.functions.records import format_record, parse_record
from kvflow.functions.text import char_length, fold_case, is_blank, token_count, tokens
from kvflow.operators.callbacks import Mapper, map_partitions
from kvflow.operators.counters import counters_frame
from kvflow.operators.joins import join_lookup
from kvflow.operators.ordering import with_global_position, with_partition_rank, with_row_position
from kvflow.session import checkpoint_root, scratch_path
from kvflow.sinks.output import write_partition_files, write_single_text_file
from kvflow.sources.catalog import text_files
from kvflow.sources.tables import load_table, table_path

# ---------------------------------------------------------------- DataFrame level


def token_rows(lines: DataFrame, line: str = "line", keep: list[str] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (1-based int) and ``token``."""
    return lines.select(*keep, F.posexplode(tokens(line)).alias("pos", "token")) \
                .withColumn("pos", (F.col("pos") + 1).cast("int")) \
                .select(*keep, "pos", "token")


def words(lines: DataFrame, line: str = "line", min_length: int | Column = 1,
          case_fold: bool | Column = False, keep: list[str] = ()) -> DataFrame:
    """The mapper of word count: one ``word`` row per kept token.

    ``min_length`` (code points) and ``case_fold`` are job parameters; as
    literals or columns they reach every map task inside the plan itself.
    """
    extra = []
    if isinstance(case_fold, Column):
        extra.append(case_fold.alias("_fold"))
        case_fold = F.col("_fold")
    if isinstance(min_length, Column):
        extra.append(min_length.alias("_min_length"))
        min_length = F.col("_min_length")
    toks = lines.select(*keep, *extra, F.explode(tokens(line)).alias("word"))
    if not (isinstance(case_fold, bool) and not case_fold):
        fold = F.lit(case_fold) if isinstance(case_fold, bool) else case_fold
        toks = toks.withColumn("word", F.when(fold, fold_case("word")).otherwise(F.col("word")))
    if not (isinstance(min_length, int) and min_length <= 1):
        ml = F.lit(min_length) if isinstance(min_length, int) else F.coalesce(min_length, F.lit(1))
        toks = toks.where(char_length("word") >= ml)
    return toks.select(*keep, "word")


def count_words(lines: DataFrame, line: str = "line", min_length: int = 1,
                case_fold: bool = False, by: list[str] = ()) -> DataFrame:
    """(``by``..., word, cnt): occurrences of every distinct token."""
    return (words(lines, line, min_length, case_fold, keep=list(by))
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt")))


def bigrams(lines: DataFrame, line: str = "line") -> DataFrame:
    """(first, second, cnt): adjacent token pairs within a line."""
    t = tokens(line)
    n = F.size(t)
    pairs = F.when(n >= 2, F.arrays_zip(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1)))
    return (lines.select(F.explode(pairs).alias("p"))
                 .select(F.col("p").getField("0").alias("first"), F.col("p").getField("1").alias("second"))
                 .groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt")))


def word_lengths(lines: DataFrame, line: str = "line") -> DataFrame:
    """(length, tokens, distinct_words) per token length in code points.

    Tokens are counted per word first, so the length histogram aggregates
    the vocabulary, not the raw occurrences.
    """
    per_word = count_words(lines, line)
    return (per_word.groupBy(char_length("word").cast("int").alias("length"))
                    .agg(F.sum("cnt").cast("bigint").alias("tokens"),
                         F.count(F.lit(1)).alias("distinct_words")))


def counts_with_line_counters(lines: DataFrame, line: str = "line", min_length: int = 1,
                              case_fold: bool = False) -> DataFrame:
    """Word counts plus one extra row (word null) that carries the mapper counters.

    Every line emits its tokens and one marker row with a null word (real
    tokens are never null) holding the line's flags and token count, so a
    single aggregation gives both the counts and, in the null-word group,
    LINES, NULL_LINES, BLANK_LINES and TOKENS.  The text is read and
    tokenised once.
    """
    c = F.col(line)
    toks = tokens(c)
    if case_fold:
        toks = F.transform(toks, lambda t: fold_case(t))
    if min_length > 1:
        toks = F.filter(toks, lambda t: F.char_length(t) >= F.lit(min_length))
    # line-level values are computed once per line, before the explode, so the
    # line itself is never carried into (or re-split for) each token row
    per_line = lines.select(tokens(c).alias("_all"), toks.alias("_kept"), c.isNull().alias("_null"))
    n_all = F.coalesce(F.size("_all"), F.lit(0))
    token_rows = F.transform(F.coalesce(F.col("_kept"), F.array().cast("array<string>")),
                             lambda t: F.struct(t.alias("word"), F.lit(False).alias("n"),
                                                F.lit(False).alias("b"), F.lit(0).alias("k")))
    marker_row = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.col("_null").alias("n"),
                                  (~F.col("_null") & (n_all == 0)).alias("b"), n_all.alias("k")))
    rows = per_line.select(F.inline(F.concat(token_rows, marker_row)))
    return rows.groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if("n").alias("_nulls"),
        F.count_if("b").alias("_blanks"),
        F.sum("k").cast("bigint").alias("_tokens"))


def run_word_count(lines: DataFrame, output: str, inputs: list[str], line: str = "line",
                   min_length: int = 1, case_fold: bool = False) -> dict[str, int]:
    """Count words and write one file of ``word,count`` lines ordered by word bytes.

    The previous output is replaced; an output overlapping an input is
    refused before anything is deleted.  Returns the job's counter totals
    (LINES, NULL_LINES, BLANK_LINES, TOKENS), computed in the same pass over
    the text as the counts: the aggregated result is checkpointed once and
    both the output file and the counters are read from it.
    """
    checkpoint_root(lines.sparkSession)
    staged = counts_with_line_counters(lines, line, min_length, case_fold).checkpoint(eager=True)
    marker = staged.where(F.col("word").isNull()).first()
    counts = staged.where(F.col("word").isNotNull()).select("word", "cnt")
    write_single_text_file(counts.select(format_record("word", "cnt").alias("line"), "word"),
                           output, [F.col("word")], inputs)
    if marker is None:
        return {"LINES": 0, "NULL_LINES": 0, "BLANK_LINES": 0, "TOKENS": 0}
    return {"LINES": int(marker.cnt), "NULL_LINES": int(marker._nulls),
            "BLANK_LINES": int(marker._blanks), "TOKENS": int(marker._tokens)}


def read_word_count_output(spark: SparkSession, output: str) -> DataFrame:
    """Parse ``word,count`` lines at the last comma (words may contain commas)."""
    w, c = parse_record(F.col("value"))
    return spark.read.text(output).select(w.alias("word"), c.alias("cnt"))


# ---------------------------------------------------------------- table level


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "text_lines")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word count over every delivered line, written as one ordered file and read back."""
    out = scratch_path(spark, "word_count")
    run_word_count(_lines(spark, base).select("line"), out, [table_path(base, "text_lines")])
    return read_word_count_output(spark, out)


def word_count_text_output(spark: SparkSession, base: str) -> DataFrame:
    """The single word-count file read back line by line with 1-based line numbers."""
    out = scratch_path(spark, "word_count_text_output")
    run_word_count(_lines(spark, base).select("line"), out, [table_path(base, "text_lines")])
    lines = spark.read.text(out)
    return with_row_position(lines, "line_no").select("line_no", F.col("value").alias("line"))


def format_record_job(spark: SparkSession, base: str) -> DataFrame:
    """Each word-count result rendered as the single string ``word,count``."""
    counts = count_words(_lines(spark, base))
    return counts.select("word", format_record("word", "cnt").alias("record"))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Every token occurrence with its file, line offset and 1-based position."""
    return token_rows(_lines(spark, base), keep=["file_id", "offset"])


def job_params(spark: SparkSession, base: str, min_length: int = 5) -> DataFrame:
    """Word count keeping tokens of at least ``min_length`` code points."""
    return count_words(_lines(spark, base), min_length=min_length)


def case_folded_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word count over lower-cased tokens."""
    return count_words(_lines(spark, base), case_fold=True)


def bigram_count(spark: SparkSession, base: str) -> DataFrame:
    """Adjacent token pairs within a line and their counts."""
    return bigrams(_lines(spark, base))


def word_length_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences and distinct words per token length."""
    return word_lengths(_lines(spark, base))


def hash_partition(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Each distinct word and the reducer (of ``n``) its pairs are sent to."""
    distinct_words = words(_lines(spark, base)).distinct()
    return distinct_words.select("word", hash_partition_of("word", n).alias("part"))


def stage_counts(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Pairs received and distinct keys per reducer of the word count, empty reducers included."""
    counts = count_words(_lines(spark, base)).withColumn("part", hash_partition_of("word", n))
    per_part = counts.groupBy("part").agg(F.sum("cnt").alias("pairs"), F.count(F.lit(1)).alias("distinct_keys"))
    parts = spark.range(n).select(F.col("id").cast("int").alias("part"))
    return parts.join(per_part, "part", "left").select(
        "part", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"))


def sort_keys(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Words ranked by byte order within each of ``n`` hash partitions."""
    parts = hash_partition(spark, base, n)
    return with_partition_rank(parts, "part", [F.col("word")], "pos")


def sort_by_comparator(spark: SparkSession, base: str) -> DataFrame:
    """Distinct words in one order: longest first (code points), ties by byte order."""
    distinct_words = words(_lines(spark, base)).distinct()
    ranked = with_global_position(distinct_words, [char_length("word").desc(), F.col("word").asc()])
    return ranked.select("word", "pos")


def word_count_partitioned(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Word count on ``n`` reducers by the text hash; one sorted file per reducer.

    The files are read back: the reducer number comes from each file's
    name, and a word's position is its rank in its reducer's file.
    """
    out = scratch_path(spark, "word_count_partitioned")
    counts = count_words(_lines(spark, base)).withColumn("part", hash_partition_of("word", n))
    write_partition_files(spark, counts.select(format_record("word", "cnt").alias("line"), "word", "part"),
                          out, "part", n, [F.col("word")], [table_path(base, "text_lines")])
    w, c = parse_record(F.col("value"))
    back = spark.read.text(out).select(
        w.alias("word"), c.alias("cnt"),
        F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int").alias("part"))
    return with_partition_rank(back, "part", [F.col("word")], "pos")


def counters(spark: SparkSession, base: str) -> DataFrame:
    """Job totals of the word-count mapper counters, from a real run of the job."""
    out = scratch_path(spark, "counters")
    totals = run_word_count(_lines(spark, base).select("line"), out, [table_path(base, "text_lines")])
    order = ["LINES", "NULL_LINES", "BLANK_LINES", "TOKENS"]
    return counters_frame(spark, "app", {k: totals.get(k, 0) for k in order})


def word_count_sequence_output(spark: SparkSession, base: str) -> DataFrame:
    """Word count written as a block-compressed SequenceFile of (word, count) and read back."""
    from kvflow.sources.pair_files import read_pair_file, write_pair_file
    out = scratch_path(spark, "word_count_sequence_output")
    write_pair_file(count_words(_lines(spark, base)), out, "word", "cnt")
    return read_pair_file(spark, out, "word", "cnt", tagged=True)


def compare_word_counts(spark: SparkSession, old: str, new: str) -> DataFrame:
    """(word, change, old_cnt, new_cnt): the words whose counts differ between two written word-count outputs.

    Both outputs are read once and meet in one aggregation, whatever their number of files.
    """
    sides = [read_word_count_output(spark, path).select("word", F.col("cnt").alias(name))
             for path, name in ((old, "old_cnt"), (new, "new_cnt"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("word").agg(
        F.sum("old_cnt").alias("old_cnt"), F.sum("new_cnt").alias("new_cnt"))
    change = F.when(F.col("old_cnt").isNull(), "added").when(F.col("new_cnt").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old_cnt").eqNullSafe(F.col("new_cnt"))).select("word", change.alias("change"), "old_cnt", "new_cnt")


def word_count_diff(spark: SparkSession, base: str, cutoff: str = "2026-10-01") -> DataFrame:
    """Count the words of the lines before and from ``cutoff`` on in two runs, and compare their outputs."""
    lines, at = _lines(spark, base), F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz")
    outputs = []
    for part in (at, ~at):
        outputs.append(scratch_path(spark, "word_count_diff"))
        run_word_count(lines.where(part).select("line"), outputs[-1], [table_path(base, "text_lines")])
    return compare_word_counts(spark, *outputs)


# ---------------------------------------------------------------- Python mapper jobs

_DELIMS = re.compile(r"[ \t\n\r\f]+")


def python_tokens(line: str | None) -> list[str]:
    """The tokenizer in plain Python, for callbacks: same five delimiters."""
    if line is None:
        return []
    return [t for t in _DELIMS.split(line) if t]


def map_records(spark: SparkSession, base: str, longer_than: int = 10) -> DataFrame:
    """A mapper that emits ``(token, 1)`` for tokens longer than ``longer_than`` code points."""
    return (_lines(spark, base).select(F.explode(tokens("line")).alias("token"))
            .where(char_length("token") > longer_than).select("token", F.lit(1).cast("bigint").alias("n")))


class BlankLineMapper(Mapper):
    """Counts blank lines per file across a split and emits the counts at cleanup.

    Catalogue rows without an offset mark files that must be reported even
    if none of their lines reach this split.
    """

    def setup(self, ctx):
        self.counts = {}

    def map_batch(self, batch, ctx):
        line = batch["line"]
        blank = line.notna() & line.fillna("x").str.fullmatch(r"[ \t\n\r\f]*") & batch["offset"].notna()
        for fid, n in batch.loc[blank, "file_id"].value_counts().items():
            self.counts[int(fid)] = self.counts.get(int(fid), 0) + int(n)
        for fid in batch.loc[batch["offset"].isna(), "file_id"]:
            self.counts.setdefault(int(fid), 0)
        return None

    def cleanup(self, ctx):
        return list(self.counts.items())


def map_partitions_job(spark: SparkSession, base: str) -> DataFrame:
    """Blank lines per text file, counted by a stateful mapper emitting at cleanup.

    Each split's mapper emits one partial count per file it saw; partials
    are then summed, so a file spread over many splits is counted once.
    """
    lines = _lines(spark, base).select("file_id", "offset", "line")
    files = text_files(load_table(spark, base, "input_files")).select(
        "file_id", F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("string").alias("line"))
    partial = map_partitions(lines.unionByName(files), BlankLineMapper(), "file_id bigint, blank_lines bigint")
    known = files.select("file_id")
    return (join_lookup(partial, known, "file_id", "left_semi")
                   .groupBy("file_id").agg(F.sum("blank_lines").cast("bigint").alias("blank_lines")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what the job above returns, over the tables
# registered as views under their own names.  Tests compare both.

_TOKENS_SQL = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"

# the text hash of a word, modulo 2^32, over its signed UTF-8 bytes
TEXT_HASH_SQL = r"""list_reduce(
    list_prepend(1::BIGINT, list_transform(regexp_extract_all(hex(encode({w})), '..'),
        lambda b: CASE WHEN ('0x' || b)::BIGINT >= 128 THEN ('0x' || b)::BIGINT - 256
                       ELSE ('0x' || b)::BIGINT END)),
    lambda h, b: (h * 31 + b + 4294967296) % 4294967296)"""


def hash_part_sql(w: str, n: int) -> str:
    """DuckDB expression for the reducer of word ``w`` among ``n``; null goes to 0."""
    return f"(CASE WHEN {w} IS NULL THEN 0 ELSE ((({TEXT_HASH_SQL.format(w=w)}) % 2147483648) % {n}) END)::INT"


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word"""

WORD_COUNT_TEXT_OUTPUT_SQL = f"""
SELECT (row_number() OVER (ORDER BY word))::BIGINT AS line_no, word || ',' || cnt::VARCHAR AS line
FROM ({WORD_COUNT_SQL})"""

FORMAT_RECORD_SQL = f"""
SELECT word, word || ',' || cnt::VARCHAR AS record FROM ({WORD_COUNT_SQL})"""

TOKENIZE_SQL = f"""
SELECT file_id, "offset", pos::INT AS pos, token
FROM (SELECT file_id, "offset", unnest(t) AS token, unnest(generate_series(1, len(t))) AS pos
      FROM (SELECT file_id, "offset", {_TOKENS_SQL} AS t FROM text_lines))"""

JOB_PARAMS_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines)
WHERE length(word) >= 5
GROUP BY word"""

CASE_FOLDED_WORD_COUNT_SQL = f"""
SELECT lower(word) AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY lower(word)"""

BIGRAM_COUNT_SQL = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*)::BIGINT AS cnt
FROM (SELECT t, unnest(generate_series(1, len(t) - 1)) AS i
      FROM (SELECT {_TOKENS_SQL} AS t FROM text_lines))
GROUP BY 1, 2"""

WORD_LENGTH_DISTRIBUTION_SQL = f"""
SELECT length(word)::INT AS length, count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS distinct_words
FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY 1"""

HASH_PARTITION_SQL = f"""
SELECT word, {hash_part_sql('word', 4)} AS part
FROM (SELECT DISTINCT unnest({_TOKENS_SQL}) AS word FROM text_lines)"""

STAGE_COUNTS_SQL = f"""
WITH c AS (SELECT word, cnt, {hash_part_sql('word', 4)} AS part FROM ({WORD_COUNT_SQL})),
     p AS (SELECT range::INT AS part FROM range(4))
SELECT p.part, coalesce(sum(c.cnt), 0)::BIGINT AS pairs, count(c.word)::BIGINT AS distinct_keys
FROM p LEFT JOIN c ON p.part = c.part
GROUP BY p.part"""

SORT_KEYS_SQL = f"""
SELECT word, part, (row_number() OVER (PARTITION BY part ORDER BY word))::BIGINT AS pos
FROM ({HASH_PARTITION_SQL})"""

SORT_BY_COMPARATOR_SQL = f"""
SELECT word, (row_number() OVER (ORDER BY length(word) DESC, word))::BIGINT AS pos
FROM (SELECT DISTINCT unnest({_TOKENS_SQL}) AS word FROM text_lines)"""

WORD_COUNT_PARTITIONED_SQL = f"""
SELECT word, cnt, part, (row_number() OVER (PARTITION BY part ORDER BY word))::BIGINT AS pos
FROM (SELECT word, cnt, {hash_part_sql('word', 4)} AS part FROM ({WORD_COUNT_SQL}))"""

COUNTERS_SQL = f"""
WITH t AS (SELECT line, len({_TOKENS_SQL}) AS n FROM text_lines)
SELECT 'app' AS counter_group, 'LINES' AS counter_name, count(*)::BIGINT AS value FROM t
UNION ALL SELECT 'app', 'NULL_LINES', count(*) FILTER (WHERE line IS NULL)::BIGINT FROM t
UNION ALL SELECT 'app', 'BLANK_LINES', count(*) FILTER (WHERE line IS NOT NULL AND n = 0)::BIGINT FROM t
UNION ALL SELECT 'app', 'TOKENS', coalesce(sum(n), 0)::BIGINT FROM t"""

MAP_RECORDS_SQL = f"""
SELECT token, 1::BIGINT AS n
FROM (SELECT unnest({_TOKENS_SQL}) AS token FROM text_lines)
WHERE length(token) > 10"""

MAP_PARTITIONS_SQL = f"""
SELECT f.file_id, coalesce(b.n, 0)::BIGINT AS blank_lines
FROM (SELECT DISTINCT file_id FROM input_files WHERE file_format = 'text') f
LEFT JOIN (SELECT file_id, count(*) AS n FROM text_lines
           WHERE line IS NOT NULL AND len({_TOKENS_SQL}) = 0 GROUP BY file_id) b
ON f.file_id = b.file_id"""

WORD_COUNT_DIFF_SQL = rf"""
SELECT word, CASE WHEN old_cnt IS NULL THEN 'added' WHEN new_cnt IS NULL THEN 'removed' ELSE 'changed' END AS change, old_cnt, new_cnt
FROM (SELECT word, nullif(count(*) FILTER (WHERE old), 0)::BIGINT AS old_cnt, nullif(count(*) FILTER (WHERE NOT old), 0)::BIGINT AS new_cnt
      FROM (SELECT unnest({_TOKENS_SQL}) AS word, arrived_at < TIMESTAMP '2026-10-01' AS old FROM text_lines) GROUP BY word)
WHERE old_cnt IS DISTINCT FROM new_cnt"""
