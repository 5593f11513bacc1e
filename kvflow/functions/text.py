"""Text expressions.

A token is a maximal run of characters other than the five delimiters
space, tab, line feed, carriage return and form feed.  Vertical tab,
no-break space and ideographic space are ordinary token characters, so
neither ``\\s`` nor Python's ``str.split()`` gives the same tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters: space, tab, LF, CR, form feed (Java regex syntax).
DELIMITER_CLASS = r"[ \t\n\r\f]"
_DELIMITER_RUN = DELIMITER_CLASS + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """Array of the tokens of ``line`` in order; null for a null line.

    ``split`` on the delimiter runs leaves an empty string at either end when
    the line starts or ends with a delimiter; those are removed.
    """
    return F.filter(F.split(_col(line), _DELIMITER_RUN), lambda t: t != F.lit(""))


def token_count(line) -> Column:
    """Number of tokens of ``line``; 0 for a null line."""
    return F.coalesce(F.size(tokens(line)), F.lit(0))


def is_blank(line) -> Column:
    """True for a non-null line without any token (empty or only delimiters)."""
    return _col(line).isNotNull() & (F.regexp_replace(_col(line), _DELIMITER_RUN, "") == F.lit(""))


def char_length(s) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(s))


def utf8_length(s) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(s)).cast("bigint")


def strip_trailing_slash(path) -> Column:
    """Folder name with one trailing '/' removed, for comparing listed folders."""
    return F.regexp_replace(_col(path), "/$", "")


def fold_case(s) -> Column:
    """Unicode default lower-casing, with no other normalisation."""
    return F.lower(_col(s))
