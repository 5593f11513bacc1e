"""Jobs without reference SQL: checked against exact or brute-force versions, and plan shape."""

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kvflow.plans import failure_model, incremental, jobspecs, pairs, quality, similarity, sketches, textstats, wordcount
from kvflow.session import scratch_path
from kvflow.sources.tables import load_table
from tests.oracle import duck


@pytest.fixture(scope="module")
def exact_counts(sf_mid):
    con = duck(sf_mid)
    rows = con.execute(wordcount.WORD_COUNT_SQL).fetchall()
    return dict(rows)


def test_approx_distinct_words_within_five_percent(spark, sf_mid, exact_counts):
    est = sketches.approx_distinct_words(spark, sf_mid).collect()[0].distinct_words
    assert abs(est - len(exact_counts)) <= 0.05 * len(exact_counts)


def test_approx_distinct_words_per_folder_within_five_percent(spark, sf_mid):
    con = duck(sf_mid)
    exact = dict(con.execute(r"""
        SELECT regexp_replace(f.input_dir, '/$', ''), count(DISTINCT w) FROM
        (SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM text_lines) t
        JOIN input_files f ON f.file_id = t.file_id GROUP BY 1""").fetchall())
    got = {r.folder: r.distinct_words for r in sketches.approx_distinct_words_per_folder(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_heavy_hitters_bounds(spark, sf_mid, exact_counts):
    total = sum(exact_counts.values())
    got = {r.word: r.est_cnt for r in sketches.heavy_hitters(spark, sf_mid).collect()}
    for w, c in exact_counts.items():
        if c >= 0.01 * total:
            assert w in got
        if c < 0.009 * total:
            assert w not in got
    for w, e in got.items():
        assert abs(e - exact_counts[w]) <= 0.001 * total


def test_heavy_hitters_with_tiny_summary_still_bounded(spark, sf_mid, exact_counts):
    total = sum(exact_counts.values())
    got = {r.word: r.est_cnt for r in sketches.heavy_hitters(spark, sf_mid, share=0.05, k=30).collect()}
    for w, c in exact_counts.items():
        if c >= 0.05 * total:
            assert w in got
    for w, e in got.items():
        assert exact_counts[w] - total / 31 <= e <= exact_counts[w]


def test_line_length_quantile_ranks(spark, sf_mid):
    con = duck(sf_mid)
    lengths = sorted(r[0] for r in con.execute(
        "SELECT strlen(line) FROM text_lines WHERE line IS NOT NULL").fetchall())
    n = len(lengths)
    for r in sketches.approx_line_length_quantiles(spark, sf_mid).collect():
        below = sum(1 for x in lengths if x < r.length_bytes)
        upto = sum(1 for x in lengths if x <= r.length_bytes)
        target = r.q * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


def _word_sets(con):
    sets = {}
    for fid, w in con.execute(r"""SELECT DISTINCT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+'))
                                  FROM text_lines""").fetchall():
        sets.setdefault(fid, set()).add(w)
    return sets


def test_near_duplicates_against_all_pairs(spark, sf_mid):
    sets = _word_sets(duck(sf_mid))
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        exact[(a, b)] = j
    got = {(r.file_a, r.file_b): r.jaccard for r in similarity.near_duplicate_files(spark, sf_mid).collect()}
    for pair, j in got.items():
        assert j >= 0.6 and abs(j - exact[pair]) < 1e-9
    high = [p for p, j in exact.items() if j >= 0.8]
    assert sum(1 for p in high if p in got) >= 0.9 * len(high)


def test_near_duplicates_on_made_up_files(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    base_words = rnd.sample(vocab, 100)
    rows = []
    for fid in range(12):
        words = list(base_words)
        if fid >= 6:  # the second half of the files differ a lot
            words = rnd.sample(vocab, 100)
        elif fid > 0:
            words[rnd.randrange(100)] = f"x{fid}"
        rows += [(fid, " ".join(words[i:i + 10])) for i in range(0, 100, 10)]
    df = spark.createDataFrame(rows, "file_id bigint, line string")
    got = similarity.near_duplicate_pairs(similarity.file_word_sets(df)).collect()
    pairs_found = {(r.file_a, r.file_b) for r in got}
    assert {(a, b) for a, b in combinations(range(6), 2)} <= pairs_found
    assert all(a < 6 and b < 6 for a, b in pairs_found)


def test_files_that_meet_by_chance_are_not_compared_word_by_word(spark):
    base = list(range(100))
    near = [h if i % 10 else -h - 1 for i, h in enumerate(base)]
    chance = base[:5] + [h + 1000 for h in base[5:]]  # one band in common, nothing else
    sigs = spark.createDataFrame([(1, 100, base), (2, 95, near), (3, 100, chance), (4, 40, base)],
                                 "file_id bigint, n bigint, sig array<bigint>")
    got = similarity.similar_pairs(sigs, 0.8, 50, 2).collect()
    assert {(r.file_a, r.file_b) for r in got} == {(1, 2)}


def test_folder_counts_are_shuffled_once_after_the_lines(spark, sf_small):
    counts = textstats.word_count_by_folder(spark, sf_small)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines by position, the counts by folder and word
    want = duck(sf_small).execute(textstats.WORD_COUNT_BY_FOLDER_SQL).fetchall()
    assert sorted(map(tuple, counts.collect())) == sorted(want)


def _union_find(con):
    inc = con.execute(r"""SELECT DISTINCT line, file_id FROM text_lines WHERE line IS NOT NULL
                          AND len(regexp_extract_all(line, '[^ \t\n\r\f]+')) > 0""").fetchall()
    by_line = {}
    for line, fid in inc:
        by_line.setdefault(line, []).append(fid)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for fids in by_line.values():
        if len(set(fids)) > 1:
            for f in fids:
                ra, rb = find(fids[0]), find(f)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in comps.values() for x in m if len(m) > 1}


def test_components_match_union_find(spark, sf_mid):
    want = _union_find(duck(sf_mid))
    got = {r.file_id: (r.cluster, r.size) for r in similarity.shared_line_components(spark, sf_mid).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "src bigint, dst bigint")
    got = {r.node: r.label for r in similarity.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_total_order_sort_laws(spark, sf_mid):
    rows = pairs.total_order_sort(spark, sf_mid).collect()
    keyed = sorted(rows, key=lambda r: r.rec_key.encode("utf-8"))
    parts = [r.part for r in keyed]
    assert parts == sorted(parts) and set(parts) <= set(range(8))
    total = sum(r.cnt for r in rows)
    per_part = Counter()
    for r in rows:
        per_part[r.part] += r.cnt
    biggest = max(r.cnt for r in rows)
    for p, n in per_part.items():
        assert n <= 2 * total / 8 or n <= biggest + total / 8


def test_incremental_merge_is_idempotent(spark, sf_small):
    table = scratch_path(spark, "incremental-test")
    lines = spark.read.parquet(os.path.join(sf_small, "text_lines.parquet")).select("line", "arrived_at")
    early = lines.where(F.col("arrived_at") < F.lit("2026-10-01").cast("timestamp_ntz"))
    late = lines.where(F.col("arrived_at") >= F.lit("2026-10-01").cast("timestamp_ntz"))
    assert incremental.merge_word_counts(spark, table, early, "b1", buckets=8)
    assert incremental.merge_word_counts(spark, table, late, "b2", buckets=8)
    assert not incremental.merge_word_counts(spark, table, late, "b2", buckets=8)
    got = dict(map(tuple, incremental.read_word_counts(spark, table).collect()))
    want = dict(duck(sf_small).execute(wordcount.WORD_COUNT_SQL).fetchall())
    assert got == want


def test_refused_jobs_never_touch_their_input(spark, sf_small):
    refused = {r.job_id for r in jobspecs.job_spec_refusals(spark, sf_small).collect()}
    counted = {r.job_id for r in jobspecs.job_spec_word_counts(spark, sf_small).select("job_id").distinct().collect()}
    assert refused and not (refused & counted)


def test_failure_model_learns_a_planted_signal(spark):
    # made-up runs: runs with many bad records fail
    rnd = random.Random(11)
    runs, reports = [], []
    for i in range(400):
        bad = rnd.randint(0, 100)
        fails = bad > 60
        runs.append((i, 1, 1, "FAILED" if fails else "SUCCEEDED", None, None, 4, 10))
        reports.append((i, "m_000001", 0, True, "app", "BAD_RECORDS", bad, None))
        reports.append((i, "m_000001", 0, True, "task", "MAP_INPUT_RECORDS", 100, None))
    from kvflow.sources.tables import SCHEMAS
    rdf = spark.createDataFrame(runs, SCHEMAS["job_runs"])
    tdf = spark.createDataFrame(reports, SCHEMAS["task_counters"])
    jobs = spark.createDataFrame([(1, "j", "tokenize", ["/a"], "/o", 1, False, None, [], None)], SCHEMAS["job_specs"])
    scored = failure_model.train_and_score(failure_model.run_features(rdf, tdf, jobs))
    acc = failure_model.held_out_accuracy(scored).collect()[0]
    assert acc.runs > 40 and acc.accuracy >= 0.9


def test_native_word_count_plan_has_partial_aggregate_and_no_python(spark, sf_small):
    df = wordcount.count_words(spark.read.parquet(os.path.join(sf_small, "text_lines.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "Python" not in plan and "Arrow" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<line:string>" in scan


def test_building_a_job_runs_no_spark_action(spark, sf_small):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy-check", "building only")
    try:
        wordcount.count_words(load_table(spark, sf_small, "text_lines"))
        pairs.partition_profile(spark.range(10).select(F.col("id").cast("string").alias("k"),
                                                       F.lit(0).alias("part")), "k", "part", 4)
        assert tracker.getJobIdsForGroup("lazy-check") == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_map_only_job_plan_has_no_exchange(spark, sf_mid):
    from kvflow.functions import remainder
    mapped = load_table(spark, sf_mid, "kv_records", spread=False).select(
        "file_id", remainder("rec_value", 10).alias("mod_key"))
    assert "Exchange" not in mapped._jdf.queryExecution().executedPlan().toString()
    out = pairs.map_only_job(spark, sf_mid)
    assert out.count() == load_table(spark, sf_mid, "kv_records").count()


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_late_lines_across_slices_match_brute_force(spark, slices):
    import datetime as dt
    rnd = random.Random(slices)
    rows = []
    for fid, n in [(1, 600), (2, 40), (3, 1)]:
        t0 = dt.datetime(2026, 9, 1)
        arrivals = list(range(n))
        for _ in range(n // 5):  # made-up disorder: swap some arrivals, add equal arrival times
            i, j = rnd.randrange(n), rnd.randrange(n)
            arrivals[i], arrivals[j] = arrivals[j], arrivals[i]
        for k in range(n):
            rows.append((fid, k * 10, t0 + dt.timedelta(seconds=arrivals[k] // 2)))
    df = spark.createDataFrame(rows, "file_id bigint, offset bigint, arrived_at timestamp_ntz")
    got = {(r.file_id, r.offset): r.lateness_seconds
           for r in quality.late_line_report(df, slices=slices).collect()}
    want = {}
    for f, o, a in rows:
        earlier = [b for g, p, b in rows if g == f and p > o and b < a]
        if earlier:
            want[(f, o)] = (a - max(earlier)).total_seconds()
    assert got == want


def test_model_runs_in_a_session_that_already_ran_word_count_jobs(spark, sf_small):
    wordcount.counters(spark, sf_small).collect()
    scored = failure_model.run_failure_model(spark, sf_small)
    assert scored.count() == load_table(spark, sf_small, "job_runs").count()


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "Europe/Berlin"])
def test_wall_clock_jobs_ignore_the_session_time_zone(spark, sf_small, zone):
    from kvflow.plans import runs, textstats
    from tests.oracle import assert_same
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        con = duck(sf_small)
        assert_same(textstats.hourly_line_arrivals(spark, sf_small), con, textstats.HOURLY_LINE_ARRIVALS_SQL)
        assert_same(runs.job_run_summary(spark, sf_small), con, runs.JOB_RUN_SUMMARY_SQL)
        assert_same(runs.daily_runs_by_status(spark, sf_small), con, runs.DAILY_RUNS_BY_STATUS_SQL)
        assert_same(quality.late_lines(spark, sf_small), con, quality.LATE_LINES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_run_duration_quantiles_rank_bound(spark, sf_mid):
    from kvflow.plans import runs
    con = duck(sf_mid)
    durations = {}
    for job, secs in con.execute("""SELECT job_id, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6
                                     FROM job_runs WHERE finished_at IS NOT NULL""").fetchall():
        durations.setdefault(job, []).append(secs)
    got = runs.run_duration_quantiles(spark, sf_mid).collect()
    assert {r.job_id for r in got} == set(durations)
    for r in got:
        xs = sorted(durations[r.job_id])
        n = len(xs)
        assert r.runs == n
        for q, v in ((0.5, r.median_seconds), (0.95, r.p95_seconds)):
            below = sum(1 for x in xs if x < v - 1e-6)
            upto = sum(1 for x in xs if x <= v + 1e-6)
            assert below - 1 <= q * n <= upto + 1
