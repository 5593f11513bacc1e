"""Personal data in texts: fixed kinds, and unseen identifiers found by their contexts.

Emails, addresses, card and phone numbers are found by pattern and checked.
They are also the seeds for a search for identifiers of other forms, and so are
long hexadecimal identifiers, as devices, accounts and sessions have.  Every
token with a digit or @ is an instance, and what leads up to it is its pattern:
the last word and a mark such as ``id: `` or ``key = "``, or else the last
two words.  A pattern is as good as the share of its instances that are
trusted, and an instance as good as its best pattern.  The two are scored
in turn, so what one pattern finds can make another one good; patterns that
end up good, with enough different trusted instances, mark the other
identifiers found with them.

All of it is Spark SQL: no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm.common import Scratch, read_table
from kvflow.llm.spans import SPANS, collect_matches, count_kind, listed, overlaps, valid_matches

KINDS = ("email", "ip", "card", "phone", "other")
# possessive, and only from where a run of the first class begins: the same matches in linear time
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TOKEN = r"\s\"'(),;:<>=|"  # what parts tokens
INSTANCE = rf"{PATTERNS['phone']}|(?<![^{_TOKEN}])[^{_TOKEN}0-9@]*+[0-9@][^{_TOKEN}]*+"
CONTEXT = r"(\p{L}+ ?[:=#|\"'(<]+[ \"'(]*|\p{L}+ \p{L}+ )$"
CONTEXT_LENGTH = 60
LONG_IDENTIFIER = r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{16,}$"
LEAST_INSTANCES = 4  # different trusted instances that a pattern needs
TRUSTED = 0.5
LEAST_DIGITS = 4  # of an identifier that a pattern may add


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        n = F.length(_digits(hit))
        return F.when(n.between(12, 19), _luhn(_digits(hit))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """Array of (start, kind, end): the valid matches of one of the fixed kinds."""
    needed = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    return valid_matches(text, PATTERNS[kind], KINDS.index(kind), lambda hit: _valid(kind, hit),
                         needed.get(kind, text.rlike(PATTERNS[kind])))


def instances(text: Column) -> Column:
    """Array of (start, end, instance, pattern): tokens with a digit or @ that have a pattern before them."""
    made = lambda start, end, piece: F.struct(
        start.alias("start"), end.alias("end"), piece["hit"].alias("instance"),
        F.lower(F.regexp_extract(F.right(piece["gap"], F.lit(CONTEXT_LENGTH)), CONTEXT, 1)).alias("pattern"))
    found = collect_matches(text, INSTANCE, "struct<start:int,end:int,instance:string,pattern:string>",
                            lambda hit: F.lit(True), made, text.rlike("[0-9@]"))
    return F.filter(found, lambda x: x["pattern"] != "")


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """(pattern): the good patterns among the rows (pattern, instance, seed) of ``seen``.

    In every round a pattern needs enough instances that are trusted by then, be they seeds or found
    by other patterns; only then does it have a score, which its instances take over.  The rounds end
    when no instance's trust, kept to three digits, grows any more.
    """
    scratch = Scratch(seen.sparkSession, "patterns")
    edges = scratch.save(seen.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "all")
    seeds = scratch.save(edges.where("seed").select("instance", F.lit(1.0).alias("trust")).distinct(), "seeds")
    # a pattern with fewer instances never has enough trusted ones
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size")).where(F.col("size") >= LEAST_INSTANCES)
    edges = scratch.save(edges.join(sizes, "pattern").select("pattern", "instance", "size"), "edges")
    trust, before, number = seeds, None, 0
    while True:
        patterns = edges.join(trust, "instance").groupBy("pattern").agg(
            F.count_if(F.col("trust") >= TRUSTED).alias("trusted"), (F.sum("trust") / F.first("size")).alias("score")).where(
            F.col("trusted") >= LEAST_INSTANCES)
        trust = scratch.save(edges.join(patterns, "pattern").select("instance", F.round("score", 3).alias("trust")).unionByName(seeds)
                                  .groupBy("instance").agg(F.max("trust").alias("trust")), f"trust{number}")
        reached = trust.agg(F.count("*"), F.sum(F.round(1000 * F.col("trust")).cast("long"))).first()
        if reached == before:
            return patterns.where(F.col("score") >= TRUSTED).select("pattern")
        before, number = reached, number + 1


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, found) of every row: arrays of (start, kind, end), ends exclusive, in the order of the text.

    ``base`` has the fixed kinds and ``found`` the identifiers that good patterns add, which never
    overlap a span in ``base``.  ``kind`` is a position in ``KINDS``.  A null text counts as empty.
    """
    text = F.coalesce(text_col, F.lit(""))
    spans = F.array_sort(F.concat(*[base_spans(text, k) for k in PATTERNS]))
    read = Scratch(docs.sparkSession, "personal-data").save(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), spans.alias("base"),
        instances(text).alias("tokens")), "spans")
    tokens = read.where(F.size("tokens") > 0).select("row", "base", F.explode("tokens").alias("t")).select(
        "row", "t.*", overlaps(F.col("base"), F.col("t.start"), F.col("t.end")).alias("known"))
    good = trusted_patterns(tokens.select("pattern", "instance", (F.col("known") | F.col("instance").rlike(LONG_IDENTIFIER)).alias("seed")))
    span = F.struct("start", F.lit(KINDS.index("other")).alias("kind"), "end")
    added = tokens.where(~F.col("known") & (F.length(_digits(F.col("instance"))) >= LEAST_DIGITS)).join(good, "pattern").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    return read.join(added, "row", "left").select(
        "id", "base", F.coalesce("found", F.array().cast(SPANS)).alias("found"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of emails, addresses, cards and phones, a digest of those spans, and all spans."""
    found = find_personal_data(read_table(spark, base, "documents"))
    counts = [count_kind("base", KINDS.index(k)).alias(f"n_{k}") for k in PATTERNS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "found")), KINDS).alias("spans"))
