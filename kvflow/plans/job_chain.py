"""Jobs that read each other's outputs.

A job starts when all outputs that it reads are published, and jobs that do not wait for each other
run side by side.  An output is published in one step after it is written whole, so what a stopped
chain has published is complete: started again over the same folder, the chain goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.operators.aggregates import sum_by_key
from kvflow.plans.pairs import SUM_BY_KEY_SQL
from kvflow.plans.wordcount import WORD_COUNT_SQL, count_words
from kvflow.session import scratch_path
from kvflow.sinks.published import read_manifest, read_output, write_outputs
from kvflow.sources.tables import load_table


@dataclass(frozen=True)
class ChainJob:
    """A job by the name of its output; ``run`` gets the outputs named in ``reads``, in that order."""

    name: str
    run: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()


class ImpossibleChainError(ValueError):
    """The jobs wait for each other, share a name or read an output that none of them writes."""


def _checked_order(jobs: list[ChainJob]) -> TopologicalSorter:
    names = {job.name for job in jobs}
    if len(names) < len(jobs):
        raise ImpossibleChainError("two jobs write an output of the same name")
    for job in jobs:
        if missing := set(job.reads) - names:
            raise ImpossibleChainError(f"job {job.name!r} reads {sorted(missing)}, which no job writes")
    order = TopologicalSorter({job.name: job.reads for job in jobs})
    try:
        order.prepare()
    except CycleError as e:
        raise ImpossibleChainError(f"jobs wait for each other: {' -> '.join(e.args[1])}") from e
    return order


def run_chain(spark: SparkSession, jobs: Iterable[ChainJob], folder: str, at_once: int = 4) -> list[str]:
    """Run the jobs that have no complete output below ``folder`` yet; returns the names of those that ran.

    Jobs may be listed in any order; an impossible chain is refused before any of them runs.  When a job
    fails, those beside it finish and publish, and its error is raised.  One folder belongs to one chain
    over unchanged inputs: a finished job is not run again when its inputs or its code change.
    """
    listed = list(jobs)
    order, by_name, ran = _checked_order(listed), {job.name: job for job in listed}, []

    def finish(name: str) -> str:
        path = f"{folder}/{name}"
        if read_manifest(spark, path) is None:
            inputs = [read_output(spark, f"{folder}/{other}", other) for other in by_name[name].reads]
            write_outputs({name: by_name[name].run(*inputs)}, path)
            ran.append(name)
        return name

    with ThreadPoolExecutor(at_once) as pool:
        while order.is_active():
            order.done(*pool.map(finish, order.get_ready()))
    return ran


def words_with_totals(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """(word, cnt, total) of every word that is also a key, compared by exact characters."""
    return words.join(pairs.withColumnRenamed("rec_key", "word"), "word").select("word", "cnt", "total")


def job_chain(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Words of the text lines that are also keys of the typed pairs, with their count and the key's total.

    Three jobs: the word count, the totals by key, and the join that reads these two outputs.
    """
    folder = folder or scratch_path(spark, "job_chain")
    run_chain(spark, [
        ChainJob("both", words_with_totals, ("words", "pairs")),
        ChainJob("words", lambda: count_words(load_table(spark, base, "text_lines").select("line"))),
        ChainJob("pairs", lambda: sum_by_key(load_table(spark, base, "kv_records").where(F.col("rec_key") != ""),
                                             "rec_key", "rec_value")),
    ], folder)
    return read_output(spark, f"{folder}/both", "both")


JOB_CHAIN_SQL = f"""
SELECT word, cnt, total FROM ({WORD_COUNT_SQL}) JOIN ({SUM_BY_KEY_SQL}) ON word = rec_key"""
