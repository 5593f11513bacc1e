"""The text hash that places keys on reducers.

Keys are spread over N reducers by a Java-style string hash over the UTF-8
bytes of the key, each byte read as a signed value:

    h = 1;  for each byte b:  h = (31 * h + b) mod 2^32
    partition = (h mod 2^31) mod N

Spark's own ``hash()`` is Murmur3 and places keys differently, so this is
written as a native higher-order expression.  It stays inside whole-stage
code generation and never overflows a long: h < 2^32, so 31h + b < 2^37.
Integer keys hash to their low 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _signed_bytes(s: Column) -> Column:
    """Array of the UTF-8 bytes of ``s`` as signed integers (-128..127)."""
    hexed = F.hex(F.encode(s, "UTF-8"))
    pairs = F.regexp_extract_all(hexed, F.lit("[0-9A-F]{2}"), 0)
    return F.transform(pairs, lambda x: F.conv(x, 16, 10).cast("int"))


def text_hash(key) -> Column:
    """Unsigned 32-bit text hash of a string key, as a bigint in [0, 2^32)."""
    return F.aggregate(
        _signed_bytes(_col(key)),
        F.lit(1).cast("bigint"),
        lambda h, b: F.pmod(h * 31 + F.when(b >= 128, b - 256).otherwise(b), F.lit(_TWO_32)),
    )


def long_hash(key) -> Column:
    """Low 32 bits of an integer key, as an unsigned bigint."""
    return F.pmod(_col(key).cast("bigint"), F.lit(_TWO_32))


def hash_partition_of(key, n: int | Column, key_is_text: bool = True) -> Column:
    """Reducer (0..n-1) of ``key``; a null key goes to reducer 0."""
    if not isinstance(n, Column) and n <= 0:
        raise ValueError("the number of partitions must be positive")
    h = text_hash(key) if key_is_text else long_hash(key)
    part = F.pmod(h, F.lit(_TWO_31)) % F.lit(n)
    return F.coalesce(part.cast("int"), F.lit(0))


def text_hash_partitioner(key, n: int) -> int:
    """The reducer of a text key, in plain Python (same rule as :func:`hash_partition_of`)."""
    if key is None:
        return 0
    h = 1
    for b in key.encode("utf-8"):
        h = (31 * h + (b - 256 if b >= 128 else b)) % 4294967296
    return (h % 2147483648) % n
