"""A job whose mapper and reducer are outside programs: lines compared by the word they open with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.operators.programs import map_reduce_programs
from kvflow.session import scratch_path
from kvflow.sinks.output import write_text_lines
from kvflow.sources.tables import load_table, table_path

# the first token of each line and the line's number of tokens
FIRST_TOKEN = ["awk", r'''BEGIN { FS = "[ \t\r\f]+" }
{ n = 0; for (i = 1; i <= NF; i++) if ($i != "" && !n++) first = $i; if (n) print first "\t" n }''']
# the number of values of each key and the largest; keys are compared as text, also where they look like numbers
COUNT_AND_MOST = ["awk", r'''BEGIN { FS = "\t" }
NR > 1 && $1 "" != key "" { print key "\t" lines "\t" most; lines = most = 0 }
{ key = $1; lines++; if ($2 + 0 > most) most = $2 + 0 }
END { if (NR) print key "\t" lines "\t" most }''']


def external_program_job(spark: SparkSession, base: str, mapper: list[str] = FIRST_TOKEN, reducer: list[str] = COUNT_AND_MOST) -> DataFrame:
    """Per first word of a line, the lines that open with it and the most words of such a line, by two outside programs."""
    out = scratch_path(spark, "external_program_job")
    lines = load_table(spark, base, "text_lines").select("line")
    write_text_lines(map_reduce_programs(lines, mapper, reducer), out, [table_path(base, "text_lines")])
    part = F.split("value", "\t")
    return spark.read.option("lineSep", "\n").text(out).select(
        part[0].alias("first_token"), part[1].cast("bigint").alias("lines"), part[2].cast("bigint").alias("max_tokens"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EXTERNAL_PROGRAM_JOB_SQL = r"""
SELECT tokens[1] AS first_token, count(*)::BIGINT AS lines, max(len(tokens))::BIGINT AS max_tokens
FROM (SELECT regexp_extract_all(unnest(string_split(line, chr(10))), '[^ \t\n\r\f]+') AS tokens FROM text_lines)
WHERE len(tokens) > 0 GROUP BY 1"""
