"""Secrets in texts: fixed forms, and other strings that look random.

Assignments to names such as ``password``, access keys and long hexadecimal
strings are found by pattern.  Every other long run of letters, digits and
``+/_-`` is put to three tests in the smallest alphabet that holds it: are its
symbols equally frequent (chi-squared), do high and low ones alternate as by
chance (runs), and is each independent of the one before (serial correlation)?

Short words pass such tests too.  So each string has a decoy, the same number
of characters of the running text before it.  For each alphabet, the share of
decoys that pass tells how many of the passing strings of at least some length
are ordinary text; only lengths from which on few are ordinary are reported.

All of it is Spark SQL: no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kvflow.llm.common import Scratch, read_table
from kvflow.llm.spans import SPANS, collect_matches, count_kind, listed, overlaps, valid_matches

KINDS = ("assign", "access", "hex", "random")
_VALUE = r"[A-Za-z0-9+/_.=-]"
PATTERNS = {
    "assign": rf"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?({_VALUE}++)",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
}
LEAST_VALUE = 12  # characters of an assignment's value
_SYMBOL = "A-Za-z0-9+/_-"
STRING = rf"(?<![{_SYMBOL}])[{_SYMBOL}]{{16,}}+"
_LOWER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
# smallest first: a string is tested in the first alphabet that holds it; one case stands for both where only one occurs
ALPHABETS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef"),
    "letters": (r"^([a-z]+|[A-Z]+)$", _LOWER),
    "base32": (r"^([a-z2-7]+|[A-Z2-7]+)$", _LOWER + "234567"),
    "base36": (r"^([a-z0-9]+|[A-Z0-9]+)$", _DIGITS + _LOWER),
    "mixed": (r"^[A-Za-z]+$", _LOWER.upper() + _LOWER),
    "base62": (r"^[A-Za-z0-9]+$", _DIGITS + _LOWER.upper() + _LOWER),
    "base64": (r"", _LOWER.upper() + _LOWER + _DIGITS + "+/"),
}
ONE_CASE = ("hex", "letters", "base32", "base36")
LEVEL = 0.01  # share of random strings that the three tests together may reject
FALSE_SHARE = 0.05  # of the reported strings, at most, may be ordinary text
_TOKEN = "struct<start:int,end:int,string:string,decoy:string>"


def base_spans(text: Column, kind: str) -> Column:
    """Array of (start, kind, end): the matches of one of the fixed forms."""
    long_value = lambda hit: F.length(F.regexp_extract(hit, PATTERNS["assign"], 1)) >= LEAST_VALUE
    return valid_matches(text, PATTERNS[kind], KINDS.index(kind), long_value if kind == "assign" else lambda hit: F.lit(True),
                         text.rlike(PATTERNS[kind]))


def long_strings(text: Column) -> Column:
    """Array of (start, end, string, decoy); the decoy is null where too little running text comes before."""
    def made(start: Column, end: Column, piece: Column) -> Column:
        n = end - start
        prose = F.right(F.regexp_replace(F.right(piece["gap"], 2 * n + 16), f"[^{_SYMBOL}]", ""), n)
        return F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("string"),
                        F.when(F.length(prose) == n, prose).alias("decoy"))

    return collect_matches(text, STRING, _TOKEN, lambda hit: F.lit(True), made, text.rlike(STRING))


def alphabet_of(string: str) -> Column:
    """The name of the smallest alphabet that holds the string; null for plain numbers, which are no secrets by themselves."""
    chosen = F.when(F.col(string).rlike("^[0-9]*$"), None)
    for name, (pattern, _) in ALPHABETS.items():
        chosen = chosen.when(F.col(string).rlike(pattern), name)
    return chosen


def _with(value: Column, made: Callable[[Column], Column]) -> Column:
    """``made(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), made), 1)


def _sum(values: Column, of: Callable[[Column], Column] = lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + of(x))


def looks_random(string: Column, alphabet: Column) -> Column:
    """Whether a string passes all three tests in its alphabet; null without an alphabet.

    Each statistic is compared with its mean and deviation for random strings.
    """
    one_sided, two_sided = (NormalDist().inv_cdf(1 - LEVEL / 3 / sides) for sides in (1, 2))
    characters = lambda c: F.regexp_extract_all(c, F.lit("."), F.lit(0))
    symbols = F.create_map(*[F.lit(x) for k, (_, symbols) in ALPHABETS.items() for x in (k, symbols)])[alphabet]
    one_case = F.translate(F.when(alphabet.isin(*ONE_CASE), F.lower(string)).otherwise(string), "-_", "+/")

    def even(t: Column) -> Column:
        squares = _sum(characters(t["symbols"]), lambda c: F.pow(t["n"] - F.length(F.replace(t["string"], c, F.lit(""))), F.lit(2)))
        free = t["m"] - 1
        return squares * t["m"] / t["n"] - t["n"] - free <= one_sided * F.sqrt(2 * free * (1 - 1 / t["n"]))

    def turning(t: Column) -> Column:
        sides = F.array_join(F.transform(t["values"], lambda v: F.when(2 * v > t["m"], "h").otherwise("l")), "")
        expected = lambda high: 1 + 2 * high * (t["n"] - high) / t["n"]
        return _with(sides, lambda s: _with(expected(F.length(F.replace(s, F.lit("l"), F.lit("")))), lambda e: (e > 2) & (
            F.abs(F.regexp_count(s, F.lit("h+|l+")) - e) <= two_sided * F.sqrt(F.abs((e - 1) * (e - 2)) / (t["n"] - 1)))))

    def independent(t: Column) -> Column:
        centred = _with(_sum(t["values"]) / t["n"], lambda mean: F.transform(t["values"], lambda v: v - mean))
        return _with(centred, lambda c: _with(_sum(c, lambda x: x * x), lambda spread: (spread > 0) & (F.abs(
            _sum(F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c)), lambda x, y: x * y)) / spread + 1 / t["n"])
            * F.sqrt(t["n"]) <= two_sided)))

    tested = _with(F.struct(symbols.alias("symbols"), one_case.alias("string")), lambda t: _with(F.struct(
        t["symbols"].alias("symbols"), t["string"].alias("string"), F.length(t["string"]).cast("double").alias("n"),
        F.length(t["symbols"]).cast("double").alias("m"),
        F.transform(characters(t["string"]), lambda c: F.instr(t["symbols"], c).cast("double")).alias("values")),
        lambda t: even(t) & turning(t) & independent(t)))
    return F.when(alphabet.isNotNull(), F.coalesce(tested, F.lit(False)))


def least_sizes(strings: DataFrame) -> DataFrame:
    """(alphabet, least): the length class from which on few of the passing strings are ordinary text.

    ``strings`` has (string, size, alphabet, random) and the same of each string's decoy; equal strings
    count once.  Alphabets in which no class is good enough have no row; a good one has at least
    1 / FALSE_SHARE different strings.
    """
    distinct = strings.where("decoy is not null").groupBy(F.xxhash64("string").alias("key")).agg(
        F.min(F.struct("size", "alphabet", "random", "decoy_alphabet", "decoy_random")).alias("s"))
    both = F.array(F.struct(F.col("s.alphabet").alias("alphabet"), F.col("s.random").alias("found"), F.lit(False).alias("false")),
                   F.struct(F.col("s.decoy_alphabet").alias("alphabet"), F.lit(False).alias("found"), F.col("s.decoy_random").alias("false")))
    tally = distinct.select("s.size", F.inline(both)).where("alphabet is not null").groupBy("alphabet", "size").agg(
        F.count_if("found").alias("found"), F.count_if("false").alias("false"))
    longer = Window.partitionBy("alphabet").orderBy(F.desc("size"))  # one row for each class of lengths
    counted = tally.select("alphabet", "size", *[F.sum(c).over(longer).alias(c) for c in ("found", "false")])
    # one more false string than seen, which keeps the promised share for few strings too
    return counted.where(F.col("false") + 1 <= FALSE_SHARE * F.col("found")).groupBy("alphabet").agg(F.min("size").alias("least"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, found, n_random) of every row: arrays of (start, kind, end), ends exclusive, in the order of the text.

    ``base`` has the fixed forms and ``found`` the other strings that look random, none of which
    overlaps a span in ``base``; ``n_random`` counts the random-looking strings wherever they lie.
    ``kind`` is a position in ``KINDS``.  A null text counts as empty.
    """
    text = F.coalesce(text_col, F.lit(""))
    scratch = Scratch(docs.sparkSession, "secrets")
    read = scratch.save(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.array_sort(F.concat(*[base_spans(text, k) for k in PATTERNS])).alias("base"), long_strings(text).alias("strings")), "spans")
    strings = read.where(F.size("strings") > 0).select("row", "base", F.explode("strings").alias("t")).select(
        "row", "t.*", overlaps(F.col("base"), F.col("t.start"), F.col("t.end")).alias("known"))
    strings = strings.withColumns({"alphabet": alphabet_of("string"), "decoy_alphabet": alphabet_of("decoy"),
                                   "size": F.floor(4 * F.log2(F.length("string")))})
    strings = scratch.save(strings.withColumns({
        "random": looks_random(F.col("string"), F.col("alphabet")),
        "decoy_random": looks_random(F.col("decoy"), F.col("decoy_alphabet"))}), "strings")
    span = F.struct("start", F.lit(KINDS.index("random")).alias("kind"), "end")
    reported = strings.where("random").join(F.broadcast(least_sizes(strings)), "alphabet").where("size >= least")  # a row for each alphabet
    added = reported.groupBy("row").agg(F.array_sort(F.collect_list(F.when(~F.col("known"), span))).alias("found"), F.count("*").alias("n_random"))
    return read.join(added, "row", "left").select(
        "id", "base", F.coalesce("found", F.array().cast(SPANS)).alias("found"), F.coalesce("n_random", F.lit(0)).alias("n_random"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of secrets of each fixed form, a digest of those spans, all spans, and its random-looking strings."""
    found = find_secrets(read_table(spark, base, "documents"))
    return found.select(F.col("id").alias("doc_id"), *[count_kind("base", KINDS.index(k)).alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "found")), KINDS).alias("spans"), "n_random")
