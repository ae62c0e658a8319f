"""Distributed operators checked against brute-force versions: sequence
numbering of a busy account, heavy hitters, sketch accuracy, splits."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window
from cohortlab.models import prepare
from cohortlab.operators import events as ev
from cohortlab.operators import sketches
from cohortlab.sources import tables


def _skewed_events(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2017, 3, 1)
    for i in range(3000):
        # one busy account holds about half of all rows, spread over hours
        user = "busy" if rng.random() < 0.5 else f"u{rng.randrange(40)}"
        when = start + dt.timedelta(seconds=rng.randrange(0, 3 * 86400, 60))
        code = rng.choice(["3-2", "1-2", "10-100"])
        rows.append((user, when, code, when.date()))
        if rng.random() < 0.05:
            rows.append((user, when, code, when.date()))   # an identical repeat
    return spark.createDataFrame(rows, "user_id string, ts timestamp_ntz, code string, event_date date")


def test_event_sequence_matches_single_window(spark):
    events = _skewed_events(spark).repartition(5)
    got = ev.event_sequence(events)
    brute = events.select("user_id", "ts", "code", F.row_number().over(
        Window.partitionBy("user_id").orderBy("ts", "code")).cast("long").alias("seq"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))
    per_user = got.groupBy("user_id").agg(F.count("*").alias("n"), F.min("seq").alias("lo"),
                                          F.max("seq").alias("hi"),
                                          F.countDistinct("seq").alias("d")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] == r["d"] for r in per_user)


def test_one_second_of_an_account_may_span_ranges(spark):
    when = dt.datetime(2017, 3, 1)
    rows = [("busy", when, "3-2")] * 900 + [("busy", when, "10-100"), ("a", when, "3-2"), ("z", when, "3-2")]
    events = spark.createDataFrame(rows, "user_id string, ts timestamp_ntz, code string").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ev.event_sequence(events)
        found = sorted(map(tuple, got.collect()))
        assert got.groupBy(F.spark_partition_id()).count().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == sorted([("a", when, "3-2", 1), ("z", when, "3-2", 1), ("busy", when, "10-100", 1)]
                           + [("busy", when, "3-2", i) for i in range(2, 902)])
    assert ev.event_sequence(events.limit(0)).count() == 0


def test_heavy_hitters_exact_and_complete(spark):
    events = _skewed_events(spark, seed=11)
    exact = {r["user_id"]: r["n"] for r in events.groupBy("user_id").count().withColumnRenamed(
        "count", "n").collect()}
    total = sum(exact.values())
    found = {r["key"]: r["n"] for r in sketches.heavy_hitters(events.repartition(4), "user_id", 0.02).collect()}
    must = {u for u, n in exact.items() if n >= 0.02 * total}
    assert must == set(found)
    assert all(found[u] == exact[u] for u in found)


def test_heavy_users_on_log_reports_busy_account(spark, sf001):
    from cohortlab import jobs
    events = ev.behavior_events(tables.game_log(spark, sf001))
    counts = {r["user_id"]: r["count"] for r in events.groupBy("user_id").count().collect()}
    total = sum(counts.values())
    got = {r["user_id"]: r["n_estimate"] for r in jobs.heavy_users_approx(spark, sf001).collect()}
    assert max(counts, key=counts.get) in got
    for user, n in counts.items():
        if n >= 0.01 * total:
            assert user in got
        if n < 0.005 * total:
            assert user not in got
    assert all(abs(got[u] - counts[u]) <= 0.001 * total for u in got)


def test_approx_daily_active_users_within_three_percent(spark, sf001):
    events = ev.behavior_events(tables.game_log(spark, sf001))
    exact = {r["event_date"]: r["active_users"] for r in ev.daily_active_users(events).collect()}
    approx = {r["event_date"]: r["active_users"] for r in ev.daily_active_users_approx(events).collect()}
    again = {r["event_date"]: r["active_users"] for r in
             ev.daily_active_users_approx(events.unionByName(events).repartition(3)).collect()}
    assert set(approx) == set(exact)
    assert approx == again
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_split_is_stable_disjoint_and_about_thirty_percent(spark):
    keys = spark.range(5000).select(F.concat(F.lit("kk"), F.col("id").cast("string")).alias("user_id"))
    a = {r["user_id"]: r["is_test"] for r in prepare.assign_split(keys, "user_id").collect()}
    b = {r["user_id"]: r["is_test"] for r in prepare.assign_split(keys.repartition(7), "user_id").collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.3) <= 0.03
    other = {r["user_id"]: r["is_test"] for r in prepare.assign_split(keys, "user_id", seed=7).collect()}
    assert other != a
    train, test = prepare.train_test_split(keys, "user_id")
    assert train.count() + test.count() == 5000
    assert train.join(test, "user_id").count() == 0


def test_minibatches_cover_all_numbers_with_sizes_near_batch_size(spark):
    n = 2000
    keys = spark.range(n).withColumnRenamed("id", "vec_id")
    batches = prepare.assign_batches(keys, "vec_id", n, 100, 42)
    sizes = {r["batch"]: r["count"] for r in batches.groupBy("batch").count().collect()}
    assert set(sizes) == set(range(20))
    assert all(50 <= s <= 150 for s in sizes.values())
    again = {r["vec_id"]: r["batch"] for r in prepare.assign_batches(keys.repartition(3), "vec_id", n).collect()}
    first = {r["vec_id"]: r["batch"] for r in batches.collect()}
    assert first == again
    ordered = [first[i] for i in range(100)]
    assert ordered != sorted(ordered)


def test_one_hot_nulls_outside_range(spark):
    df = spark.createDataFrame([(1, 3), (2, None), (3, 10), (4, -1)], "vec_id long, label int")
    got = {r["vec_id"]: r["v"] for r in df.select("vec_id", prepare.one_hot("label").alias("v")).collect()}
    assert got[1] == [0, 0, 0, 1, 0, 0, 0, 0, 0, 0]
    assert got[2] is None and got[3] is None and got[4] is None


def test_many_to_one_join_splits_hot_keys(spark):
    from cohortlab.operators.small import join_many_to_one
    events = _skewed_events(spark, seed=5).withColumn(
        "user_id", F.when(F.col("code") == "1-2", None).otherwise(F.col("user_id")))
    small = events.select("user_id").where("user_id is not null").distinct().withColumn("tag", F.length("user_id"))
    for how, most in [("inner", 10), ("left", 1), ("left_anti", 50), ("left", 10**6)]:
        got = join_many_to_one(events, small, "user_id", how, rows_per_part=most)
        want = events.join(small, "user_id", how)
        assert (sorted(map(tuple, got.select(*want.columns).collect()), key=repr)
                == sorted(map(tuple, want.collect()), key=repr))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        salted = join_many_to_one(events.repartition(4), small, "user_id", rows_per_part=20)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [user_id" in plan and "_part" in plan
        salts = salted.where("user_id = 'busy'").groupBy(F.spark_partition_id()).count().collect()
        assert len(salts) > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
