"""Packs of stored files against their bytes, and chains of jobs that stop and go on."""

import hashlib
import random
from collections import defaultdict

import pytest

from kvflow.plans import job_chain, packs
from kvflow.plans.job_chain import ChainJob, ImpossibleChainError, run_chain
from kvflow.sinks.published import read_output
from kvflow.sources.tables import SCHEMAS


@pytest.mark.parametrize("cut", [7, 64])
def test_files_come_back_unchanged_from_well_filled_packs(spark, tmp_path, cut):
    rng = random.Random(4)
    # bytes made up for the test, most of them not UTF-8
    files = {i: rng.randbytes(rng.choice([0, 1, 20, 49, 50, 51, 100, 101])) for i in range(150)} | {900: rng.randbytes(1000)}
    blocks = [(f, 2 * (i // cut), data[i:i + cut]) for f, data in files.items() for i in range(0, max(1, len(data)), cut)]
    rng.shuffle(blocks)
    df = spark.createDataFrame(blocks + blocks[:20], SCHEMAS["text_blocks"]).repartition(5)
    out = str(tmp_path / "packs")
    for pack_bytes in (100, 101):  # the second run replaces the first
        packs.write_packs(df, out, pack_bytes)
        rows = packs.packed_file_digests(spark, out).collect()
        assert {r.file_id: (r.bytes, r.sha256) for r in rows} == {
            f: (len(data), hashlib.sha256(data).hexdigest()) for f, data in files.items()} and len(rows) == len(files)
        held = defaultdict(list)
        for r in rows:
            held[r.pack].append(r.bytes)
        assert all(sum(sizes) <= pack_bytes or len(sizes) == 1 for sizes in held.values())
        assert sum(2 * sum(sizes) < pack_bytes for sizes in held.values()) <= 1
    one = packs.packed_file(spark, out, 900)
    assert b"".join(r.content for r in one.collect()) == files[900]
    assert packs.packed_file(spark, out, 12345).count() == 0
    assert packs.packed_file_digests(spark, out).columns == ["file_id", "pack", "bytes", "sha256"]


def test_no_files_make_no_packs(spark, tmp_path):
    packs.write_packs(spark.createDataFrame([], SCHEMAS["text_blocks"]), str(tmp_path / "packs"))
    assert packs.packed_file_digests(spark, str(tmp_path / "packs")).count() == 0


def test_a_stopped_chain_goes_on_from_unfinished_jobs(spark, tmp_path):
    broken = [True]

    def double(df):
        if broken[0]:
            raise RuntimeError("stopped")
        return df.selectExpr("n * 2 AS n")

    jobs = [ChainJob("sum", lambda a, b: a.union(b).groupBy().sum("n").toDF("n"), ("twice", "one")),
            ChainJob("twice", double, ("one",)), ChainJob("one", lambda: spark.range(4).toDF("n"))]
    with pytest.raises(RuntimeError, match="stopped"):
        run_chain(spark, jobs, str(tmp_path))
    broken[0] = False
    assert run_chain(spark, jobs[::-1], str(tmp_path)) == ["twice", "sum"]
    assert read_output(spark, f"{tmp_path}/sum", "sum").first().n == 18
    assert run_chain(spark, jobs, str(tmp_path)) == []


@pytest.mark.parametrize("reads, reason", [({"a": ["b"], "b": ["a"], "c": []}, "wait for each other"), ({"a": ["x"]}, "no job writes")])
def test_impossible_chains_are_refused_before_any_job_runs(spark, tmp_path, reads, reason):
    ran = []
    with pytest.raises(ImpossibleChainError, match=reason):
        run_chain(spark, [ChainJob(name, lambda *_: ran.append(1), tuple(r)) for name, r in reads.items()], str(tmp_path))
    assert not ran


def test_words_that_are_keys(spark, tmp_path):
    def save(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    save("text_lines", [(1, 0, "a b a", None), (1, 6, None, None), (1, 7, "A c", None), (1, 0, "a b a", None)])
    save("kv_records", [(1, 0, "a", 5), (1, 1, "a", None), (1, 2, "b", None), (1, 3, "", 1), (1, 4, None, 2), (1, 5, "d", 1), (1, 0, "a", 5)])
    assert sorted(map(tuple, job_chain.job_chain(spark, str(tmp_path)).collect())) == [("a", 4, 10), ("b", 2, None)]
