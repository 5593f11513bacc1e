"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents are aggregated by the set of sources that they belong to, their
membership pattern.  Words flow from patterns to the quotas of their
sources.  The first use of a pattern's words is cheaper than the second,
and that than the third, so no text is repeated while unused text can fill
a quota.  The flow says how many of each pattern's words are taken: whole
passes take every document, and the part of a pass that is left takes
documents in a seeded random order, the last of them in part.

Only one row per pattern and source reaches the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kvflow.llm.common import Scratch, read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20_240_607
SLOTS = 1 << 16  # equal parts of the random order whose sizes are added up


def word_count(text: Column | str) -> Column:
    """Number of runs of other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def target_sizes(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS,
                 max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """The words to take of each source.

    Sources in code-point order, null last, have the weights in turn and share the sum of all sizes
    by weight.  No target exceeds ``max_repeats`` times its source's size; what is cut off there is
    shared by weight among the rest until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, free, out = float(sum(sizes.values())), list(order), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * share > max_repeats * sizes[s]]
        if not full:
            out |= {s: weight[s] * share for s in free}
            break
        for s in full:
            out[s] = float(max_repeats * sizes[s])
            left -= out[s]
            free.remove(s)
    return out


def route(capacity: Mapping[str, int], members: Mapping[str, Sequence[str | None]],
          quota: Mapping[str | None, int], max_repeats: int = MAX_REPEATS) -> dict[str, int]:
    """Words to take of each pattern: a largest flow into the quotas, and of those one of least repetition.

    The cost of a word depends only on how often its pattern has been used, so cheapest paths are
    those from the patterns whose current pass is the earliest: passes are opened one after another,
    and each is filled along shortest augmenting paths.
    """
    flow = {p: dict.fromkeys(members[p], 0) for p in capacity}
    users: dict[str | None, list[str]] = {}
    for p in capacity:
        for s in members[p]:
            users.setdefault(s, []).append(p)
    room, spare = {s: int(quota.get(s, 0)) for s in users}, dict.fromkeys(capacity, 0)
    for _ in range(max_repeats):
        for p in capacity:
            spare[p] += capacity[p]
        for start in capacity:
            while spare[start] > 0:
                came: dict[tuple[str, object], tuple[str, object] | None] = {("p", start): None}
                queue, end = deque(came), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "p":
                        steps = [("s", s) for s in members[node]]
                    elif room[node] > 0:
                        end = at
                        break
                    else:
                        steps = [("p", p) for p in users[node] if flow[p][node] > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = at
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [(path[k + 1][1], path[k][1]) for k in range(1, len(path) - 1, 2)]
                amount = min([spare[start], room[end[1]], *(flow[p][s] for p, s in back)])
                for k in range(0, len(path) - 1, 2):
                    flow[path[k][1]][path[k + 1][1]] += amount
                for p, s in back:
                    flow[p][s] -= amount
                spare[start] -= amount
                room[end[1]] -= amount
    return {p: sum(f.values()) for p, f in flow.items()}


def mix(docs: DataFrame, sources: Column, size: Column, id_col: str = "doc_id", weights: Sequence[float] = WEIGHTS,
        max_repeats: int = MAX_REPEATS, seed: int = SEED) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """The words that the mix takes of each row of ``docs``; also the sources' sizes and targets.

    ``sources`` is an array column with all sources of a row; a null source is a source of its own,
    and a row without sources is never taken.  ``size`` is the row's words.  The result has ``row`` (a
    struct of all columns of ``docs``), ``size`` and ``taken``, from 0 to ``max_repeats`` times the size.
    The random order depends only on ids and the seed, so reruns agree.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    pattern = F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(row.alias("row"), pattern.alias("pattern"), order.alias("order"), size.alias("size"),
                       F.array_distinct(sources).alias("sources"),
                       F.shiftrightunsigned(order, 48).cast("int").alias("slot"))
    slots = Scratch(spark, "mixing").save(rows.groupBy("pattern", "slot").agg(
        F.sum("size").alias("size"), F.first("sources").alias("sources")), "slots")
    patterns = {r.pattern: r for r in slots.groupBy("pattern").agg(
        F.sum("size").alias("size"), F.first("sources").alias("sources")).collect()}
    sizes: dict[str | None, int] = {}
    for p in patterns.values():
        for s in p.sources or []:
            sizes[s] = sizes.get(s, 0) + p["size"]
    targets = target_sizes(sizes, weights, max_repeats)
    taken = route({k: p["size"] for k, p in patterns.items()}, {k: p.sources or [] for k, p in patterns.items()},
                  {s: round(t) for s, t in targets.items()}, max_repeats)
    plan = spark.createDataFrame(pa.table({  # from Arrow, which starts no Python workers
        "pattern": pa.array(list(patterns), pa.string()),
        "passes": pa.array([taken[k] // p["size"] if p["size"] else 0 for k, p in patterns.items()], pa.int64()),
        "part": pa.array([taken[k] % p["size"] if p["size"] else 0 for k, p in patterns.items()], pa.int64())}))
    # the slot in which the last, partial pass over a pattern ends
    before = F.sum("size").over(Window.partitionBy("pattern").orderBy("slot")) - F.col("size")
    last = (slots.join(plan, "pattern").withColumn("before", before)
                 .where((F.col("before") <= F.col("part")) & (F.col("part") < F.col("before") + F.col("size")))
                 .select("pattern", "passes", F.col("slot").alias("last"), (F.col("part") - F.col("before")).alias("part")))
    if len(patterns) <= SLOTS:  # one row for each; without a shuffle, texts stay where they are
        last = F.broadcast(last)
    rows = rows.drop("sources").join(last, "pattern", "left")
    passes = F.coalesce("passes", F.lit(0).cast("long"))
    clear = rows.where("last is null or slot <> last").select("row", "size", (F.col("size") * (
        passes + F.coalesce(F.col("slot") < F.col("last"), F.lit(False)).cast("long"))).alias("taken"))
    # within that slot, documents are taken in order until the part is full
    earlier = F.sum("size").over(Window.partitionBy("pattern").orderBy("order", "size", F.col(f"row.{id_col}"))
                                 .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    edge = rows.where("slot = last").select("row", "size", (
        F.col("size") * passes + F.greatest(F.lit(0), F.least("size", F.col("part") - earlier))).alias("taken"))
    return clear.unionByName(edge), sizes, targets


def mixed_documents(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, to the nearest whole number."""
    taken, _, _ = mix(docs, F.array(source_col), word_count(text_col))
    repeats = F.coalesce(F.round(F.try_divide("taken", "size")).cast("int"), F.lit(0))  # 0 for a text without words
    return taken.where(repeats > 0).select("row", F.explode(F.sequence(F.lit(1), repeats))).select("row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words that the mix takes of it."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", word_count("text").alias("size"))
    docs = Scratch(spark, "mixing-sizes").save(docs, "sizes")
    taken, sizes, targets = mix(docs, F.array("source"), F.col("size"))
    known = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                  "source string, source_size long, target double")
    rows = taken.select("row.doc_id", F.col("row.source").alias("of"), "size", "taken")
    return rows.join(known, rows["of"].eqNullSafe(known["source"])).select(
        "doc_id", "size", "source_size", "target", "taken")
