"""Spans of a text as Spark SQL arrays: where patterns match, in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _pieces(text: Column, pattern: str) -> Column:
    """Array of (gap, hit): the matches of a pattern, each with the text since the one before; the last has no hit."""
    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))


def collect_matches(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column],
                    made: Callable[[Column, Column, Column], Column], present: Column) -> Column:
    """Array of what ``made(start, end, piece)`` gives, a value of type ``kind``, for every match that is ``wanted``.

    A piece has the match as ``hit`` and the text since the match before it as ``gap``.  Gaps and
    matches alternate, so their lengths add up to the positions.  Texts that are not ``present`` are not read.
    """
    none = F.array().cast(f"array<{kind}>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["hit"]), F.lit(0))
        found = F.when(piece["hit"].isNotNull() & wanted(piece["hit"]),
                       F.concat(state["found"], F.array(made(start, end, piece)))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(present, F.aggregate(_pieces(text, pattern), start, step)["found"]).otherwise(none)


def valid_matches(text: Column, pattern: str, number: int, wanted: Callable[[Column], Column], present: Column) -> Column:
    """Array of (start, kind, end): the matches that are ``wanted``, of kind ``number``."""
    made = lambda start, end, _: F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
    return collect_matches(text, pattern, "struct<start:int,kind:int,end:int>", wanted, made, present)


def overlaps(spans: Column, start: Column, end: Column) -> Column:
    """Whether any of the spans shares a character with [start, end)."""
    return F.exists(spans, lambda s: (s["start"] < end) & (start < s["end"]))


def count_kind(spans: Column | str, number: int) -> Column:
    return F.size(F.array_remove(F.transform(spans, lambda s: s["kind"] != number), True)).cast("long")


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans as ``kind:start:end``, parted by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
