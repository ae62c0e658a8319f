"""Written outputs: gzip retention files, day-replacing feature writes, the
purchase dataset with its vocabulary, the cleaned log with quarantine."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.plans import retention as ret
from cohortlab.session import local_path


def test_retention_dataset_written_gzip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ret-") + "/ds"
    df = ret.build_retention_dataset(spark, sf0001, out, "2017-03-01", "2017-03-10")
    assert df.count() == jobs.retention_dataset(spark, sf0001).count()
    files = glob.glob(os.path.join(local_path(out), "*.parquet"))
    assert files and all(".gz." in f for f in files)


def test_recomputing_a_day_replaces_only_that_day(spark, sf0001):
    import datetime as dt
    out = tempfile.mkdtemp(prefix="feat-") + "/f"
    jobs.write_user_day_features(spark, sf0001, out)
    before = spark.read.parquet(out).groupBy("event_date").count().collect()
    jobs.write_user_day_features(spark, sf0001, out, dt.date(2017, 3, 5))
    after = spark.read.parquet(out).groupBy("event_date").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    full = jobs.user_day_features(spark, sf0001)
    got = spark.read.parquet(out).select(*full.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))


def test_purchase_dataset_written_with_vocabulary(spark, sf0001):
    out = tempfile.mkdtemp(prefix="pur-")
    vocab = jobs.write_purchase_dataset(spark, sf0001, out)
    assert vocab == sorted(vocab)
    wide = spark.read.parquet(f"{out}/wide")
    assert wide.columns[1:-1] == ["e_" + c.replace("-", "_") for c in vocab]
    maps = spark.read.parquet(f"{out}/dataset")
    assert wide.count() == maps.count()
    stored = [r["code"] for r in spark.read.parquet(f"{out}/vocabulary").orderBy("position").collect()]
    assert stored == vocab


def test_clean_log_quarantines_with_reason(spark, odd):
    out = tempfile.mkdtemp(prefix="clean-")
    counts = jobs.write_clean_event_log(spark, odd, out)
    rejected = spark.read.parquet(f"{out}/rejected")
    events = spark.read.parquet(f"{out}/events")
    total = counts.agg(F.sum("kept"), F.sum("rejected")).first()
    assert total[0] == events.count() and total[1] == rejected.count()
    reasons = {r[0] for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons <= {"null_user", "null_time", "null_log_id"} and reasons


def test_backfill_resumes_and_replaces_days(spark, sf0001):
    from cohortlab.sources import tables
    log, users = tables.game_log(spark, sf0001), tables.user_info(spark, sf0001)
    out = tempfile.mkdtemp(prefix="backfill-") + "/b"
    written = ret.retention_backfill(spark, log, users, out, "2017-03-01", "2017-03-04", days_per_job=2)
    assert written == ["2017-03-01", "2017-03-02", "2017-03-03", "2017-03-04"]
    # resuming a stopped run only builds the missing days
    written = ret.retention_backfill(spark, log, users, out, "2017-03-01", "2017-03-06", days_per_job=2,
                                     resume=True)
    assert written == ["2017-03-05", "2017-03-06"]
    table = ret.read_backfill(spark, out)
    n_rows = table.count()
    assert n_rows == table.select("user_id").distinct().count()
    for day in ["2017-03-02", "2017-03-06"]:
        one = jobs.retention_dataset(spark, sf0001, day, day)
        got = table.where(F.col("signup_date") == day).drop("signup_date")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, one.collect()))
    # a new run replaces each day's partition, never doubling it
    ret.retention_backfill(spark, log, users, out, "2017-03-01", "2017-03-06", days_per_job=3)
    assert ret.read_backfill(spark, out).count() == n_rows


def test_backfill_rerun_takes_later_logins_and_emptied_days_lose_rows(spark):
    from tests.builders import log_frame, user_frame
    log = log_frame(spark, [dict(channeluserid=u, now_2=f"{d} 01:00:00", logid=1, logdetailid=1)
                            for u, d in (("a", "2017-03-01"), ("b", "2017-03-02"))])
    users = lambda login: user_frame(spark, [("a", "2017-03-01", login, "2017-03-09 00:00:00")])
    out = tempfile.mkdtemp(prefix="rerun-") + "/b"
    both = users("2017-03-01 02:00:00").union(user_frame(
        spark, [("b", "2017-03-02", "2017-03-08 00:00:00", "2017-03-09 00:00:00")]))
    read = lambda: sorted((r["user_id"], r["survival"]) for r in ret.read_backfill(spark, out).collect())
    ret.retention_backfill(spark, log, both, out, "2017-03-01", "2017-03-02")
    assert read() == [("a", 0), ("b", 1)]
    ret.retention_backfill(spark, log, users("2017-03-08 00:00:00"), out, "2017-03-01", "2017-03-02")
    assert read() == [("a", 1)]


def test_a_failed_write_leaves_the_old_days_and_rows_are_computed_once(spark):
    import pytest
    from cohortlab.sources.sinks import replace_days
    out = tempfile.mkdtemp(prefix="days-") + "/t"
    days = ["2017-03-01", "2017-03-02", "2017-03-03"]
    rows = lambda *pairs: spark.createDataFrame(pairs, "n int, day string")
    stored = lambda: sorted(map(tuple, spark.read.schema("n int, day string").parquet(out).collect()))
    replace_days(rows((1, days[0]), (2, days[1]), (3, days[2])), out, "day", days)
    broken = rows((4, days[0]), (0, days[1])).repartition(2).selectExpr(
        "IF(n = 0, raise_error('broken'), n) AS n", "day")
    with pytest.raises(Exception, match="broken"):
        replace_days(broken, out, "day", days[:2])
    assert stored() == [(1, days[0]), (2, days[1]), (3, days[2])]
    seen = spark.sparkContext.accumulator(0)

    def count(n):
        seen.add(1)
        return n

    replace_days(rows((5, days[0])).select(F.udf(count, "int")("n").alias("n"), "day"), out, "day", days[:2])
    assert stored() == [(3, days[2]), (5, days[0])] and seen.value == 1
