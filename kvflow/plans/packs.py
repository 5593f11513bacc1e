"""Many small stored files packed into few large ones.

A pack is one Parquet file that holds whole stored files as numbered blocks.  An index says which pack
a file is in, so that one file can be got back without reading the other packs.

Files over half a pack get a pack each.  Every task fills packs with the others one after the other and
closes a pack once it is half full, so none overflows; only the last pack of a task can stay emptier.
Those last packs, one a task, are put together in the same way, which leaves one at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.session import scratch_path
from kvflow.sinks.output import write_table
from kvflow.sources.tables import load_table, table_path

PACK_BYTES = 1 << 20
_INDEX = "file_id bigint, bytes bigint, pack string"
_PACKS = "file_id bigint, block_no bigint, content binary, pack string"


def _fill_packs(items: DataFrame, half: int, prefix: str) -> DataFrame:
    """Add the ``pack`` of items of at most ``half`` ``bytes``, task by task; each task closes a pack once it is half full."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task, number, filled = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            packs = []
            for size in batch.column("bytes").to_pylist():
                packs.append(f"{prefix}{task}-{number}")
                filled += size
                if filled >= half:
                    number, filled = number + 1, 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packs, pa.string())], names=[*batch.schema.names, "pack"])

    return items.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in items.schema)}, pack string")


def plan_packs(blocks: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """(file_id, bytes, pack) of every stored file; repeated blocks must be gone already."""
    spark, half = blocks.sparkSession, (pack_bytes + 1) // 2
    sizes = blocks.groupBy("file_id").agg(F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("bytes"))
    table = scratch_path(spark, "file_sizes")
    write_table(sizes, table)
    sizes = spark.read.schema("file_id bigint, bytes bigint").parquet(table)
    large = F.col("bytes") > pack_bytes // 2
    # which files share a pack depends on how tasks read them, so the choice is stored before it is used
    table = scratch_path(spark, "filled_packs")
    write_table(_fill_packs(sizes.where(~large), half, "task-"), table)
    filled = spark.read.schema(_INDEX).parquet(table)
    rest = filled.groupBy("pack").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") < half)
    table = scratch_path(spark, "joined_packs")
    write_table(_fill_packs(rest.withColumnRenamed("pack", "part").coalesce(1), half, "joined-"), table)
    joined = spark.read.schema("part string, bytes bigint, pack string").parquet(table)
    small = (filled.withColumnRenamed("pack", "part").join(F.broadcast(joined.select("part", "pack")), "part", "left")  # a row a task
                   .select("file_id", "bytes", F.coalesce("pack", "part").alias("pack")))
    return small.union(sizes.where(large).select("file_id", "bytes", F.concat(F.lit("file-"), "file_id").alias("pack")))


def write_packs(blocks: DataFrame, output: str, pack_bytes: int = PACK_BYTES, inputs: list[str] = ()) -> None:
    """Replace the packs and the index at ``output`` by those of the files stored in ``blocks``.

    Blocks equal in file and number count once.  A pack holds at most ``pack_bytes`` bytes of files, or
    one file that is larger; at most one pack is less than half full.
    """
    blocks = blocks.select("file_id", "block_no", "content").dropDuplicates(["file_id", "block_no"])
    write_table(plan_packs(blocks, pack_bytes), f"{output}/index", inputs)
    index = blocks.sparkSession.read.schema(_INDEX).parquet(f"{output}/index")
    packed = blocks.join(index.select("file_id", "pack"), "file_id").select("file_id", "block_no", "content", "pack")
    write_table(packed.repartition("pack").sortWithinPartitions("pack", "file_id", "block_no"), f"{output}/packs", inputs,
                partition_by=["pack"])


def packed_file(spark: SparkSession, output: str, file_id: int) -> DataFrame:
    """(block_no, content) of one file in order, read from its own pack only; no rows for an unknown file."""
    found = spark.read.schema(_INDEX).parquet(f"{output}/index").where(F.col("file_id") == file_id).first()
    packs = spark.read.schema(_PACKS).parquet(f"{output}/packs")
    return (packs.where((F.col("pack") == (found.pack if found else "")) & (F.col("file_id") == file_id))
                 .select("block_no", "content").orderBy("block_no"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a file from blocks in order; only one block of a file is held at a time."""
    def row(file_id: int, pack: str, size: int, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"file_id": [file_id], "pack": [pack], "bytes": [size], "sha256": [digest.hexdigest()]})

    current = None
    for batch in batches:
        for file_id, pack, content in zip(*(batch.column(c).to_pylist() for c in ("file_id", "pack", "content")), strict=True):
            if current is None or current[0] != file_id:
                if current:
                    yield row(*current)
                current = [file_id, pack, 0, hashlib.sha256()]
            current[2] += len(content or b"")
            current[3].update(content or b"")
    if current:
        yield row(*current)


def packed_file_digests(spark: SparkSession, output: str) -> DataFrame:
    """(file_id, pack, bytes, sha256) of every file, as read back from the packs."""
    packs = spark.read.schema(_PACKS).parquet(f"{output}/packs")
    return packs.repartition("pack").sortWithinPartitions("pack", "file_id", "block_no").mapInArrow(
        _digests, "file_id bigint, pack string, bytes bigint, sha256 string")


def pack_small_files(spark: SparkSession, base: str, output: str | None = None, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Pack the stored text files and list each with its pack, length and digest, as read back."""
    output = output or scratch_path(spark, "packs")
    write_packs(load_table(spark, base, "text_blocks"), output, pack_bytes, [table_path(base, "text_blocks")])
    return packed_file_digests(spark, output)
