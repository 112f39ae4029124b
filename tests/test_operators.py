"""Generic operators against brute-force windows, including ties, NULL keys, a hot key and few rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import bag
from vaultmart.operators.dedup import latest_per_key
from vaultmart.operators.history import point_in_time_join, scd2_step
from vaultmart.operators.ranking import grouped_rank, ntile_from_position, prefix_sums
from vaultmart.operators.sequence import sequence_metrics


def test_latest_per_key_breaks_ties_on_payload(spark):
    t = dt.datetime(2025, 8, 1, 22, 0)
    df = spark.createDataFrame([(1, "a", t), (1, "b", t), (1, "z", t - dt.timedelta(1)), (2, "x", t), (2, "x", t)],
                               "k int, raw string, at timestamp_ntz")
    for n in (1, 3, 7):
        out = latest_per_key(df.repartition(n), ["k"], [F.col("at").desc(), F.col("raw").desc()])
        assert sorted((r.k, r.raw) for r in out.collect()) == [(1, "b"), (2, "x")]


def _rows(n, keys, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = rnd.choice(keys)
        d = None if rnd.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(rnd.randint(0, 40))
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        out.append((k, d, f"o{i:04d}", v))
    return out


def test_sequence_metrics_equal_plain_windows_with_hot_and_null_keys(spark):
    keys = [7] * 30 + [1, 2, 3, None]  # one key holds most rows
    df = spark.createDataFrame(_rows(400, keys), "k int, d date, id string, v int")
    order = [F.col("d").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = sequence_metrics(df, "k", order, running={"run": F.col("v")}, previous={"prev": F.col("d")},
                           following={"next": F.col("d")}, seq_col="seq", partitions=5)
    w = Window.partitionBy("k").orderBy(*order)
    naive = df.select("*", F.row_number().over(w).alias("seq"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                      F.lag("d").over(w).alias("prev"), F.lead("d").over(w).alias("next"))
    cols = ["k", "d", "id", "v", "seq", "run", "prev", "next"]
    assert bag(got.select(*cols).collect()) == bag(naive.select(*cols).collect())


def test_prefix_sums_match_a_global_running_sum(spark):
    rows = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, w int")
    got = prefix_sums(df, [F.col("id").desc()], {"before": F.col("w")}, partitions=6)
    expected = {i: sum(w for j, w in rows if j > i) for i, _ in rows}
    assert {r.id: r.before for r in got.collect()} == expected


def test_grouped_rank_matches_rank_and_dense_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, 1, 2, 2, 3, 5])) for _ in range(120)]
    df = spark.createDataFrame(rows, "g string, v int")
    by_value = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    ranked = grouped_rank(by_value, ["g"], "v", "n", descending=True, nulls_first=True, partitions=4)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    naive = df.select("g", "v", F.rank().over(w).alias("rank")).distinct()
    assert bag(ranked.select("g", "v", "rank").collect()) == bag(naive.collect())
    dense = grouped_rank(df.select("v").distinct(), [], "v", None, partitions=3)
    naive_dense = df.select("v").distinct().select("v", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("rank"))
    assert bag(dense.collect()) == bag(naive_dense.collect())


def test_ntile_from_position_matches_sql_ntile(spark):
    for n in range(1, 14):
        df = spark.range(1, n + 1).select(F.col("id").alias("p"))
        got = df.select("p", ntile_from_position(F.col("p"), F.lit(n)).alias("t"))
        naive = df.select("p", F.ntile(4).over(Window.orderBy("p")).alias("t"))
        assert sorted(got.collect()) == sorted(naive.collect())
    sizes = spark.range(1, 11).select(ntile_from_position(F.col("id"), F.lit(10)).alias("t")).groupBy("t").count()
    assert sorted((r.t, r["count"]) for r in sizes.collect()) == [(1, 3), (2, 3), (3, 2), (4, 2)]


def test_point_in_time_join_is_half_open(spark):
    t1, t2 = dt.datetime(2025, 8, 1, 23), dt.datetime(2025, 8, 5, 0)
    versions = spark.createDataFrame([(1, "v1", t1, t2), (1, "v2", t2, None)],
                                     "k int, tag string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame([(1, t2), (1, dt.datetime(2025, 8, 1)), (1, dt.datetime(2025, 8, 3)), (None, t2), (2, t2)],
                                  "k int, at timestamp_ntz")
    out = point_in_time_join(facts, versions, "k", F.col("at"), take=["tag"])
    assert sorted(((r.k, r.at), r.tag) for r in out.collect() if r.k is not None) == [
        ((1, dt.datetime(2025, 8, 1)), None), ((1, dt.datetime(2025, 8, 3)), "v1"), ((1, t2), "v2"), ((2, t2), None)]


def test_scd2_step_opens_and_closes_versions_and_is_idempotent(spark):
    s1 = spark.createDataFrame([(1, "a"), (2, "b")], "k int, c string")
    t1, t2 = dt.datetime(2025, 8, 1, 23), dt.datetime(2025, 8, 2, 23)
    v1 = scd2_step(s1, None, ["k"], ["c"], t1, "vf", "vt")
    s2 = spark.createDataFrame([(1, "a2"), (2, "b")], "k int, c string")
    v2 = scd2_step(s2, v1, ["k"], ["c"], t2, "vf", "vt")
    again = scd2_step(s2, v2, ["k"], ["c"], t2, "vf", "vt")
    rows = sorted((r.k, r.c, r.vf, r.vt) for r in v2.collect())
    assert rows == [(1, "a", t1, t2), (1, "a2", t2, None), (2, "b", t1, None)]
    assert bag(again.collect()) == bag(v2.collect())


def test_point_in_time_join_of_a_busy_key(spark):
    """One key holds nearly all rows, so its versions are handed from chunk to chunk; made-up rows."""
    span = lambda i: (dt.datetime(2024, 1, 1) + dt.timedelta(hours=10 * i), None if i == 39 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=10 * i + (7 if i % 5 == 0 else 10)))
    versions = [(1, f"v{i}", *span(i)) for i in range(40)] + [(2, "other", dt.datetime(2024, 1, 3), None)]
    facts = [(n, 1, dt.datetime(2023, 12, 31) + dt.timedelta(minutes=17 * n)) for n in range(1800)]
    facts += [(5000, 2, dt.datetime(2024, 1, 3)), (5001, 2, dt.datetime(2024, 1, 2)), (5002, None, dt.datetime(2024, 1, 5)), (5003, 1, None), (5004, 9, dt.datetime(2024, 1, 5))]
    facts += [(6000 + n, 1, dt.datetime(2024, 1, 8)) for n in range(900)]  # all at one time
    v = spark.createDataFrame(versions, "k int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    f = spark.createDataFrame(facts, "n int, k int, at timestamp_ntz")
    got = {r["n"]: r["name"] for r in point_in_time_join(f, v, "k", F.col("at"), take=["name"]).collect()}
    valid = lambda k, at: next((name for key, name, a, b in versions if k == key and at and a <= at and (b is None or at < b)), None)
    assert got == {n: valid(k, at) for n, k, at in facts}
