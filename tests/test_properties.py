"""Property tests on random small logs (made up for the test): the daily
features equal a pandas brute force, and the first-purchase groups
partition the registered accounts."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlab.functions.catalog import FEATURES
from cohortlab.operators import features as feat
from cohortlab.operators import purchase as pur
from tests.builders import log_frame

CODES = [(4, 1), (10, 100), (3, 2), (3, 5), (1, 2), (1, 1), (2, 1), (120, 1), (101, 1), (5, 1)]

row = st.fixed_dictionaries({
    "channeluserid": st.sampled_from(["KKa", "kka", "kkB", "kkb", None]),
    "code": st.sampled_from(CODES + [(None, 2), (3, None)]),
    "minute": st.integers(0, 4 * 24 * 60),
    "usecash": st.one_of(st.none(), st.integers(0, 50)),
    "usepoint": st.one_of(st.none(), st.integers(0, 9)),
    "itemidx": st.one_of(st.none(), st.integers(1, 5)),
    "result": st.one_of(st.none(), st.integers(0, 1)),
    "socialtype": st.one_of(st.none(), st.integers(1, 3)),
    "r_key": st.one_of(st.none(), st.just("r")),
})


def _rows(draw):
    out = []
    for r in draw:
        when = dt.datetime(2017, 3, 1) + dt.timedelta(minutes=r["minute"])
        out.append(dict(channeluserid=r["channeluserid"], logid=r["code"][0], logdetailid=r["code"][1],
                        now_2=when, usecash=r["usecash"], usepoint=r["usepoint"], itemidx=r["itemidx"],
                        result=r["result"], socialtype=r["socialtype"], r_key=r["r_key"]))
    return out


def _brute_features(rows):
    df = pd.DataFrame(rows)
    df = df[df.channeluserid.notna() & df.now_2.notna()]
    out = {}
    for _, r in df.iterrows():
        key = (r.now_2.date(), r.channeluserid.lower())
        code = (r.logid, r.logdetailid)
        if not any(code == f.code for f in FEATURES):
            continue
        acc = out.setdefault(key, {f.name: 0 for f in FEATURES})
        for f in FEATURES:
            if code == f.code:
                v = r.get(f.column) if f.column != "now_2" else r.now_2
                if v is not None and not pd.isna(v):
                    acc[f.name] += int(v) if f.kind == "sum" else 1
    return {k: tuple(v[f.name] for f in FEATURES) for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=30))
def test_daily_features_equal_brute_force(spark, draw):
    rows = _rows(draw)
    got = {(r["event_date"], r["user_id"]): tuple(r[f.name] for f in FEATURES)
           for r in feat.user_day_features(log_frame(spark, rows)).collect()}
    assert got == _brute_features(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=30))
def test_purchase_classes_partition_registered_accounts(spark, draw):
    log = log_frame(spark, _rows(draw))
    frames = pur.purchase_groups(log)
    regs = {r["user_id"] for r in frames.regs.collect()}
    classes = {r["user_id"]: r["class"] for r in pur.purchase_classes(frames.status).collect()}
    assert set(classes) == regs
    labeled = pur.purchase_labels(log)
    buyers = {r["user_id"] for r in labeled.where("buy = 1").select("user_id").distinct().collect()}
    others = {r["user_id"] for r in labeled.where("buy = 0").select("user_id").distinct().collect()}
    assert buyers <= {u for u, c in classes.items() if c == "buyer"}
    assert others <= {u for u, c in classes.items() if c == "non_buyer"}
