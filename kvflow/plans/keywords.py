"""Words ranked by their place in the network of neighbouring words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.text import tokens
from kvflow.plans.quality import distinct_lines
from kvflow.session import scratch_path, setting
from kvflow.sources.tables import load_table

LINKS_PER_PARTITION = 8_000_000


def both_directions(links: DataFrame) -> DataFrame:
    """Each link (a, b, weight) also as (b, a, weight)."""
    return links.select(F.explode(F.array(F.struct("a", "b", "weight"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "weight"))).alias("l")).select("l.*")


def word_links(lines: DataFrame) -> DataFrame:
    """(a, b, weight) in both directions: how often two different words stand next to each other in a line."""
    words = lines.select(tokens("line").alias("t")).where(F.size("t") > 1)
    pairs = words.select(F.explode(F.arrays_zip(F.col("t").alias("a"), F.slice("t", 2, F.size("t")).alias("b"))).alias("p"))
    a, b = F.col("p.a"), F.col("p.b")
    links = pairs.where(a != b).groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).agg(F.count(F.lit(1)).alias("weight"))
    return both_directions(links)


def _numbered_words(links: DataFrame) -> tuple[DataFrame, int]:
    """(id, word, total) of every word, with the sum of its link weights, and the seed with which no two words share an id."""
    seed = 0
    while True:
        words = links.groupBy(F.col("a").alias("word")).agg(F.sum("weight").alias("total"))
        words = words.select(F.xxhash64(F.lit(seed), "word").alias("id"), "word", "total").checkpoint()
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed
        seed += 1


def links_in_place(links: DataFrame, seed: int, partitions: int) -> DataFrame:
    """The links with both words as numbers, dealt by ``b`` for good: a join on ``b`` leaves them where they are."""
    links = links.select(*(F.xxhash64(F.lit(seed), c).alias(c) for c in "ab"), "weight")
    with setting(links.sparkSession, "spark.sql.adaptive.enabled", "false"):  # an adaptive plan's checkpoint forgets where its rows are
        return links.repartition(partitions, "b").checkpoint()


def sums_around(links: DataFrame, values: DataFrame) -> DataFrame:
    """(id, around): of each word, the sum of its neighbours' ``value`` by link weight; ``values`` has (b, value)."""
    return links.join(values.hint("shuffle_hash"), "b").groupBy(F.col("a").alias("id")).agg(
        F.sum(F.col("weight") * F.col("value")).alias("around"))


def rank_words(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """(word, rank) solving rank(w) = (1 - damping) / N + damping * sum of rank(v) * weight(v, w) / weight(v).

    Links are symmetric, so the ranks are found by conjugate gradients, which need few steps where most
    words are near each other.  They work on rank per link weight, where rare words are as exact as
    frequent ones.  The links are numbers that stay where they are; a step moves only one number per word
    and what each partition adds up for a word.  What is left of the equation bounds every word's error:
    the steps end when it is at most about twice the share ``tolerance`` of the word's rank.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "word-links")
    links.where(F.col("a") < F.col("b")).write.option("compression", "zstd").parquet(path)
    links = both_directions(spark.read.schema(links.schema).parquet(path))
    words, seed = _numbered_words(links)
    size = words.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total")).first()
    if not size["n"]:
        return words.select("word", F.lit(0.0).alias("rank"))
    # few partitions: each adds up its own sum for a word
    partitions = max(spark.sparkContext.defaultParallelism, links.count() // LINKS_PER_PARTITION)
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        state = _solved(links_in_place(links, seed, partitions), words.select("id", "total"), size["n"], size["total"], damping, tolerance)
    return words.select("id", "word").join(state, "id").select("word", (F.col("x") * F.col("total")).alias("rank"))


def _solved(links: DataFrame, words: DataFrame, n: int, weight: int, damping: float, tolerance: float) -> DataFrame:
    """(id, total, x): the rank per link weight of each of the ``n`` words (id, total), whose totals add up to ``weight``."""
    base, lowest = (1 - damping) / n, 1.0 / weight
    rest = base - (1 - damping) * lowest * F.col("total")
    state = words.select("id", "total", F.lit(lowest).alias("x"), rest.alias("rest"), (rest / F.col("total")).alias("way"))
    x, rest, way, total, image = (F.col(c) for c in ("x", "rest", "way", "total", "image"))
    while state.agg(F.max(F.abs(rest) / (base + (1 - damping) * lowest * total))).first()[0] > tolerance:
        sums = sums_around(links, state.select(F.col("id").alias("b"), way.alias("value")))
        state = state.join(sums, "id").select("id", "total", "x", "rest", "way", (total * way - damping * F.col("around")).alias("image"))
        state = state.checkpoint()
        rr, wi, ri, ii, lowest = state.agg(F.sum(rest * rest / total), F.sum(way * image), F.sum(rest * image / total),
                                           F.sum(image * image / total), F.min("x")).first()
        far = rr / wi
        turn = max(0.0, 1 - 2 * far * ri / rr + far * far * ii / rr)
        left = rest - far * image
        state = state.select("id", "total", (x + far * way).alias("x"), left.alias("rest"), (left / total + turn * way).alias("way"))
    return state.select("id", "total", "x")


def keyword_rank(spark: SparkSession, base: str) -> DataFrame:
    """Every word with a neighbour and its rank in the network of neighbouring words; ranks add up to 1."""
    return rank_words(word_links(distinct_lines(load_table(spark, base, "text_lines").select("file_id", "offset", "line"))))
