"""Joins of a large input with a side that is usually small.

The catalogue of files, job definitions and similar lookup tables are small
next to the lines and records they describe, but they still grow with the
data.  :func:`join_lookup` measures the lookup side first (a cheap action over
a small table) and broadcasts it only when it holds at most ``max_rows``
rows and ``max_bytes`` bytes; otherwise the join is a shuffle join, where
adaptive execution splits skewed keys.  Leaving the choice to the size estimate alone can go wrong
the other way: a compressed input just under the broadcast threshold gets
broadcast, and the join then runs in as many tasks as the lookup side has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024
# an inner or semi join on at most this many distinct keys also filters the
# large side with ``key IN (...)``, which reaches the Parquet scan
DEFAULT_MAX_PUSHED_KEYS = 1_000


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: 16 a column, and the length of texts and of nested values as text."""
    fixed = (T.NumericType, T.BooleanType, T.DatetimeType)
    sizes = [F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
             for f in df.schema if not isinstance(f.dataType, fixed)]
    return sum(sizes, F.lit(16 * len(df.columns)))


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                max_pushed_keys: int = DEFAULT_MAX_PUSHED_KEYS,
                max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``big.join(lookup, on, how)``, broadcasting ``lookup`` only below a checked size.

    When the join keeps only rows whose key is in ``lookup`` and ``lookup``
    has few distinct keys, those keys are also applied as an ``IN`` filter
    on ``big``: the scan can then skip row groups whose key range holds none
    of them.
    """
    if how in ("inner", "left_semi") and isinstance(on, str) and max_pushed_keys > 0:
        keys = [r[0] for r in lookup.select(on).distinct().limit(max_pushed_keys + 1).collect()]
        if len(keys) <= max_pushed_keys:
            big = big.where(F.col(on).isin([k for k in keys if k is not None]))
    size = lookup.select(_row_bytes(lookup).cast("bigint").alias("bytes")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    if size["rows"] <= max_rows and size["bytes"] <= max_bytes:
        return big.join(F.broadcast(lookup), on, how)
    return big.join(lookup.hint("shuffle_hash"), on, how)
