"""Plan shape of the headline aggregations over the Parquet log: one scan
with pruned columns and pushed filters, one shuffle, no join, no Python."""

from cohortlab import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_day_features_is_one_scan_one_shuffle(spark, sf001):
    plan = _plan(jobs.user_day_features(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "prevnickname" not in read_schema and "mycash" not in read_schema
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(channeluserid)" in pushed and "IsNotNull(now_2)" in pushed


def test_retention_features_push_the_day_range_into_the_scan(spark, sf001):
    plan = _plan(jobs.retention_features(spark, sf001))
    log_scan = [line for line in plan.split("\n") if "game_log" in line and "FileScan" in line][0]
    assert "GreaterThanOrEqual(now_2" in log_scan and "LessThan(now_2" in log_scan
    assert "Python" not in plan


def test_cohort_events_filter_before_the_join(spark, sf001):
    df = jobs.cohort_events(spark, sf001)
    df.collect()  # the plan is final once it has run
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert "Python" not in plan
    # no account here has rows for several tasks, so the search for such accounts drops out
    assert plan.count("FileScan parquet") == 2
    assert "Not(EqualTo(logid,101))" in plan or "NOT logid#" in plan or "Not(In(logid" in plan
