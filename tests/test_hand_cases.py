"""Hand-worked cases for the retention and first-purchase jobs: boundaries,
nulls, case variants and ties. The ids and rows are made up for the test."""

import datetime as dt

from cohortlab.functions.catalog import REGISTER
from cohortlab.functions.schemas import USER_CURRENCY_SCHEMA
from cohortlab.operators import currency as cur
from cohortlab.operators import events as ev
from cohortlab.operators import purchase as pur
from cohortlab.operators import users as us
from cohortlab.plans import retention as ret
from tests.builders import log_frame, user_frame


def test_retention_dataset_hand_case(spark):
    users = user_frame(spark, [
        ("u1", "2017-02-01", "2017-02-04 00:00:00"),
        ("u2", "2017-02-01", "2017-02-03 23:59:59"),
        ("u3", "2017-02-10", None),
        ("u4", "2017-02-02", "2017-02-01 23:00:00"),
        ("u5", "2017-02-11", "2017-02-20 00:00:00"),
    ])
    log = log_frame(spark, [
        dict(channeluserid="U1", now_2="2017-02-01 09:00:00", logid=4, logdetailid=1, usecash=100, usepoint=5, itemidx=7),
        dict(channeluserid="U1", now_2="2017-02-01 10:00:00", logid=4, logdetailid=1, usecash=50),
        dict(channeluserid="u1", now_2="2017-02-01 11:00:00", logid=1, logdetailid=2),
        dict(channeluserid="U1", now_2="2017-02-02 09:00:00", logid=4, logdetailid=1, usecash=999, usepoint=9, itemidx=7),
        dict(channeluserid="U2", now_2="2017-02-01 09:00:00", logid=5, logdetailid=1, usecash=30, usepoint=0),
        dict(channeluserid="U3", now_2="2017-02-10 23:59:59", logid=3, logdetailid=2),
        dict(channeluserid=None, now_2="2017-02-01 09:00:00", logid=1, logdetailid=2),
    ])
    out = ret.retention_dataset(log, users, "2017-02-01", "2017-02-10")
    got = {r["user_id"]: r.asDict() for r in out.collect()}
    assert set(got) == {"u1", "u2", "u3", "u4"}
    u1 = got["u1"]
    assert (u1["buy_item_usepoint"], u1["num_buy_itemidx"], u1["buy_item_usecash"],
            u1["num_login"], u1["num_play"], u1["lifetime_days"], u1["survival"]) == (5, 1, 150, 1, 0, 3, 1)
    assert (got["u2"]["lifetime_days"], got["u2"]["survival"], got["u2"]["buy_item_usecash"]) == (2, 0, 0)
    assert (got["u3"]["lifetime_days"], got["u3"]["survival"]) == (0, 0)
    assert (got["u4"]["lifetime_days"], got["u4"]["survival"]) == (-1, 0)
    unfilled = {r["user_id"]: r for r in ret.retention_features(log, users, "2017-02-01", "2017-02-10").collect()}
    assert unfilled["u3"]["num_play"] == 0 and unfilled["u2"]["num_play"] is None
    assert unfilled["u3"]["lifetime_days"] is None


PURCHASE_ROWS = [
    ("a", "2017-02-10 23:00:00", 1, 1), ("a", "2017-02-11 01:00:00", 3, 2),
    ("a", "2017-02-12 01:00:00", 3, 2), ("a", "2017-02-13 23:59:59", 2, 1),
    ("a", "2017-02-13 23:59:59", 4, 1), ("a", "2017-02-20 10:00:00", 2, 1),
    ("b", "2017-02-10 23:00:00", 1, 1), ("b", "2017-02-14 00:00:00", 2, 1),
    ("c", "2017-02-11 08:00:00", 1, 1), ("c", "2017-02-10 08:00:00", 10, 100),
    ("c", "2017-02-11 09:00:00", 101, 1), ("c", "2017-02-14 23:00:00", 3, 2),
    ("c", "2017-02-15 00:00:00", 3, 2),
    ("d", "2017-02-10 08:00:00", 1, 1), ("d", "2017-02-10 08:00:00", 2, 1),
    ("e", "2017-02-10 08:00:00", 3, 2),
    ("f", "2017-02-10 08:00:00", 1, 1), ("f", "2017-02-10 09:00:00", 6, 100),
    ("f", "2017-02-10 10:00:00", 2, 1),
]


def _purchase_log(spark):
    return log_frame(spark, [dict(channeluserid=u, now_2=t, logid=l, logdetailid=d)
                             for u, t, l, d in PURCHASE_ROWS])


def test_purchase_behavior_hand_case(spark):
    frames = pur.purchase_groups(_purchase_log(spark))
    got = {r["code"]: (r["buyer_mean"], r["non_buyer_mean"])
           for r in pur.compare_profiles(frames.buyer_events, frames.non_buyer_events).collect()}
    assert got == {"1-1": (1.0, 1.0), "3-2": (2.0, 1.0), "6-100": (1.0, None)}
    labeled = pur.purchase_labels(_purchase_log(spark))
    single = {r["code"]: (r["buyer_mean"], r["non_buyer_mean"]) for r in pur.profiles_by_label(labeled).collect()}
    assert single == got
    assert sorted(r["user_id"] for r in labeled.where("buy = 1").select("user_id").distinct().collect()) == ["a", "f"]
    classes = {r["user_id"]: r["class"] for r in pur.purchase_classes(frames.status).collect()}
    assert classes == {"a": "buyer", "b": "late_buyer", "c": "non_buyer", "d": "buyer", "f": "buyer"}


def test_purchase_dataset_wide_hand_case(spark):
    frames = pur.purchase_groups(_purchase_log(spark))
    labeled = pur.labeled_events(frames.buyer_events, frames.non_buyer_events)
    vocab = pur.code_vocabulary(labeled)
    assert vocab == ["1-1", "10-100", "3-2", "6-100"]
    wide = pur.wide_counts(pur.labeled_code_counts(labeled), vocab)
    assert wide.columns == ["user_id", "e_1_1", "e_10_100", "e_3_2", "e_6_100", "buy"]
    got = sorted(tuple(r) for r in wide.collect())
    assert got == [("a", 1, 0, 2, 0, 1), ("c", 1, 1, 1, 0, 0), ("f", 1, 0, 0, 1, 1)]
    maps = {r["user_id"]: r["code_counts"] for r in
            pur.code_count_maps(pur.labeled_code_counts(labeled)).collect()}
    assert maps["a"] == {"1-1": 1, "3-2": 2}


def test_wide_counts_ignore_codes_outside_vocabulary(spark):
    counts = spark.createDataFrame([("x", 1, "1-1", 2), ("x", 1, "99-9", 5), ("y", 0, "99-9", 1)],
                                   "user_id string, buy int, code string, n long")
    got = sorted(tuple(r) for r in pur.wide_counts(counts, ["1-1", "3-2"]).collect())
    assert got == [("x", 2, 0, 1), ("y", 0, 0, 0)]


def test_user_table_dedup_ties_and_case(spark):
    users = user_frame(spark, [
        ("KKA", "2017-03-01", "2017-03-02 00:00:00", "2017-03-05 00:00:00"),
        ("kka", "2017-03-02", None, "2017-03-05 00:00:00"),
        ("kka", "2017-02-01", "2017-03-09 00:00:00", "2017-03-01 00:00:00"),
        ("kkb", "not-a-date", None, "2017-03-01 00:00:00"),
    ])
    got = {r["user_id"]: r for r in us.user_table_dedup(users).collect()}
    assert got["kka"]["signup_date"] == dt.date(2017, 3, 1)
    assert got["kka"]["last_login"] == dt.datetime(2017, 3, 2)
    assert got["kkb"]["signup_date"] is None
    lifetimes = {r["user_id"]: r["lifetime_days"] for r in us.user_lifetime(us.user_table_dedup(users)).collect()}
    assert lifetimes == {"kka": 1, "kkb": None}


def test_day_retention_of_cohorts(spark):
    day, register = (lambda n: dt.date(2017, 3, n)), "-".join(map(str, REGISTER))
    events = [("a", register, 1), ("a", "9-9", 1), ("a", "9-9", 3), ("a", "9-9", 3),  # a repeated row
              ("b", register, 1), ("b", "9-9", 5),  # active after the last day only
              ("c", register, 4), ("c", "9-9", 2),  # active before registering
              ("d", "9-9", 2)]  # never registered
    frame = spark.createDataFrame([(u, code, day(n)) for u, code, n in events],
                                  "user_id string, code string, event_date date")
    got = {tuple(r) for r in ev.cohort_day_retention(frame, "2017-03-01", "2017-03-04").collect()}
    assert got == {(day(1), 0, 2, 2, 1.0), (day(1), 1, 2, 0, 0.0), (day(1), 2, 2, 1, 0.5),
                   (day(1), 3, 2, 0, 0.0), (day(4), 0, 1, 1, 1.0)}


def test_cash_reconciliation_hand_case(spark):
    buy = lambda user, time, cash, **more: dict(channeluserid=user, now_2=time, logid=2, logdetailid=1, usecash=cash, **more)
    log = log_frame(spark, [
        buy("A", "2017-03-01 10:00:00", 50), buy("a", "2017-03-01 10:00:00", 50, hh="11"),  # delivered again
        buy("a", "2017-03-01 23:59:59", 20), buy("a", "2017-03-02 00:00:00", 5), buy("b", "2017-03-01 09:00:00", None),
        buy(None, "2017-03-01 09:00:00", 9), buy("c", None, 9)])
    charges = spark.createDataFrame([
        ("2017-03-01", "A", 0, 0, 60, 0, 0), ("2017-03-01", "a", 0, 0, 60, 0, 0), ("2017-03-01", "a", 1, 0, 10, 0, 0),
        ("2017-03-01", "d", 0, 0, 7, 0, 0), ("not a date", "d", 0, 0, 7, 0, 0), ("2017-03-02", "d", 0, 0, None, 0, 0)],
        USER_CURRENCY_SCHEMA)
    got = {tuple(r) for r in cur.cash_reconciliation(log, charges).collect()}
    assert got == {(dt.date(2017, 3, 1), "a", 70, 70, 0), (dt.date(2017, 3, 2), "a", 5, 0, 5),
                   (dt.date(2017, 3, 1), "d", 0, 7, -7)}
