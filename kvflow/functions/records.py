"""Record formats and simple key functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_record(key, value, sep: str = ",") -> Column:
    """``key + sep + value`` as one unquoted, unescaped string."""
    return F.concat(_col(key), F.lit(sep), _col(value).cast("string"))


def parse_record(line, sep: str = ",") -> tuple[Column, Column]:
    """Split a ``key<sep>count`` line at its last separator (keys may hold it)."""
    # keys may hold characters that a pattern takes for line ends, such as U+2028
    pattern = "(?s)^(.*)" + _regex_escape(sep) + r"(-?[0-9]+)\z"
    return (F.regexp_extract(_col(line), pattern, 1),
            F.regexp_extract(_col(line), pattern, 2).cast("bigint"))


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def tab_separated(key, value) -> Column:
    """``key<TAB>value``; a null side is dropped together with its tab.

    Both sides null gives null, which writers skip.
    """
    k, v = _col(key).cast("string"), _col(value).cast("string")
    return F.when(k.isNull() & v.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws("\t", k, v))


def remainder(value, modulus: int) -> Column:
    """``value % modulus`` with the sign of the dividend (-7 % 10 = -7).

    Spark's ``%`` already truncates toward zero; ``pmod`` would not.
    """
    return _col(value) % F.lit(modulus)
