"""Hand-worked cases for model reports, new-account scores and the retention
table with balances. The ids and rows are made up for the test."""

import math

import numpy as np
from pyspark.sql import functions as F

from cohortlab.functions.schemas import USER_CURRENCY_SCHEMA
from cohortlab.models import metrics
from cohortlab.models.network import Network
from cohortlab.plans import modeling
from cohortlab.plans import retention as ret
from tests.builders import log_frame, user_frame


def _event(user, time, log_id, detail_id, **payload):
    return dict(channeluserid=user, now_2=time, logid=log_id, logdetailid=detail_id, **payload)


def test_held_out_report(spark):
    rows = spark.createDataFrame([(1, 1, 0.5), (0, 1, 0.25), (0, 0, 1.0), (1, 1, 1.0)],
                                 "prediction int, label int, own double")
    report = metrics.held_out_report(rows, "prediction", "label", F.col("own")).first()
    assert (report.n, report.accuracy, report.majority_share) == (4, 0.75, 0.75)
    assert math.isclose(report.log_loss, 3 * math.log(2) / 4, abs_tol=1e-12)
    assert tuple(metrics.held_out_report(rows.limit(0), "prediction", "label", F.col("own")).first()) == (
        0, None, None, None)


def test_new_accounts_are_scored_on_events_before_their_purchase(spark):
    log = log_frame(spark, [_event("OLD", "2017-03-05 10:00:00", 1, 2)])
    later = log_frame(spark, [
        _event("old", "2017-04-01 10:00:00", 1, 1),
        _event("A", "2017-04-01 10:00:00", 1, 1), _event("a", "2017-04-01 11:00:00", 3, 2),
        _event("a", "2017-04-04 23:00:00", 3, 2), _event("a", "2017-04-05 00:00:00", 3, 2),
        _event("a", "2017-04-02 11:00:00", 130, 1), _event("a", "2017-04-02 11:00:00", 101, 1),
        _event("b", "2017-04-01 10:00:00", 2, 1), _event("b", "2017-04-01 10:00:00", 1, 1),
        _event("c", "2017-04-01 10:00:00", 3, 2)])
    net = Network([np.array([[0.0], [1.0]])], [np.array([-1.0])])
    net.meta = {"vocabulary": ["1-1", "3-2"]}
    got = {r.user_id: r for r in modeling.score_new_accounts(log, later, net).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].known_events, got["a"].ignored_events, got["a"].prediction) == (3, 1, 1)
    assert math.isclose(got["a"].probability, 1 / (1 + math.exp(-1)))
    assert (got["b"].known_events, got["b"].ignored_events, got["b"].prediction) == (0, 0, 0)


def test_models_outlive_the_application_folder(spark):
    path = modeling.default_model_dir(spark, "/warehouse/", "m")
    assert path == modeling.default_model_dir(spark, "/warehouse", "m")
    assert spark.sparkContext.applicationId not in path
    assert not path.startswith(spark.sparkContext._jsc.sc().getCheckpointDir().get())


def test_balances_of_the_signup_day_join_the_retention_table(spark):
    users = user_frame(spark, [("u1", "2017-03-01", "2017-03-09 00:00:00"), ("u2", "2017-03-02", None)])
    log = log_frame(spark, [_event("U1", "2017-03-01 09:00:00", 1, 2)])
    currency = spark.createDataFrame(
        [tuple({"datedt": d, "channeluserid": u, "mycash": m, "mypoint": 1, "chargecash": c, "usecash": 2,
                "usepoint": None}[f] for f in USER_CURRENCY_SCHEMA.fieldNames())
         for d, u, m, c in [("2017-03-01", "u1", 5, 10), ("2017-03-01", "U1", 5, 10),
                            ("2017-03-01", "u1", 7, 10), ("2017-03-02", "u1", 99, 99)]], USER_CURRENCY_SCHEMA)
    table = ret.retention_currency_dataset(log, users, currency, "2017-03-01", "2017-03-10")
    got = {r.user_id: (r.num_login, r.mycash, r.mypoint, r.chargecash, r.usecash, r.usepoint, r.survival)
           for r in table.collect()}
    assert got == {"u1": (1, 7, 1, 20, 4, 0, 1), "u2": (0, 0, 0, 0, 0, 0, 0)}
    behavior = {r.feature: tuple(r)[1:] for r in ret.retention_behavior(table).collect()}
    assert len(behavior) == 14
    assert behavior["num_login"] == (1.0, 0.0, 1.0, 0.0)
    lost = ret.retention_behavior(table.where("survival = 0")).first()
    assert lost.retained_mean is None and lost.lost_mean == 0
