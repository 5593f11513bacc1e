"""Mappers and reducers that are programs of their own, in any language.

A program reads UTF-8 lines and writes UTF-8 lines; the first tab of a line parts
key and value.  One copy of it runs in each task and gets the task's lines as a
stream, so neither its input nor its output is ever held whole.  A program that
ends with an error fails its task, and with it the job.
"""

from __future__ import annotations

import os
import subprocess
from collections.abc import Iterator
from threading import Thread

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES_AT_ONCE = 10_000


def pipe_lines(lines: DataFrame, command: list[str]) -> DataFrame:
    """(value): what ``command``, a program with its arguments, writes for the lines in the only column of ``lines``.

    Null lines are left out, and a value with line feeds is several lines.  The program must be
    installed on every worker; it runs for empty partitions too, and sorts and compares bytes (``LC_ALL=C``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failure: list[BaseException] = []
        program = subprocess.Popen(command, stdin=subprocess.PIPE, stdout=subprocess.PIPE, env={**os.environ, "LC_ALL": "C"})

        def feed() -> None:
            try:
                with program.stdin as sink:
                    for batch in batches:
                        sink.write("".join(f"{line}\n" for line in batch.column(0).to_pylist() if line is not None).encode())
            except BrokenPipeError:
                pass  # a program may stop reading before the end
            except BaseException as e:
                failure.append(e)
                program.kill()

        feeder = Thread(target=feed)
        feeder.start()
        try:
            out: list[str] = []
            for line in program.stdout:
                out.append(line.removesuffix(b"\n").decode("utf-8", "replace"))
                if len(out) == LINES_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"value": pa.array(out, pa.string())})
                    out = []
            yield pa.RecordBatch.from_pydict({"value": pa.array(out, pa.string())})
        finally:
            if program.poll() is None and program.stdout.read(1):
                program.kill()  # the task was ended early
            status = program.wait()
            feeder.join()
        if failure:
            raise failure[0]
        if status:
            raise RuntimeError(f"{command[0]} ended with status {status}")

    return lines.mapInArrow(run, "value string")


def map_reduce_programs(lines: DataFrame, mapper: list[str], reducer: list[str], num_partitions: int | None = None) -> DataFrame:
    """(value): the lines that ``reducer`` writes for the sorted pairs that ``mapper`` writes for ``lines``.

    All pairs of a key reach the same copy of the reducer, one after the other, keys in the order of
    their bytes.
    """
    key = F.substring_index("value", "\t", 1)
    pairs = pipe_lines(lines, mapper).withColumn("key", key)
    placed = pairs.repartition(num_partitions, "key") if num_partitions else pairs.repartition("key")
    return pipe_lines(placed.sortWithinPartitions("key").select("value"), reducer)
