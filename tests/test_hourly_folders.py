"""Hourly folder trees built by the test: a missing hour, a folder whose file
lacks payload columns, a late row filed under the next day. Covers the strict
and tolerant scans, both layouts, the restartable ingest and the streams."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlab.functions.schemas import GAME_LOG_SCHEMA, LOG_CONTENT_COLUMNS
from cohortlab.operators import events as ev
from cohortlab.operators import features as feat
from cohortlab.sources import hourly
from cohortlab.streaming import hourly as streams

MISSING = ("2017-03-01", "05")
THIN = ("2017-03-01", "07")


def _rows_for(day, hour):
    base = dt.datetime.fromisoformat(f"{day} {hour}:00:00")
    rows = [
        dict(channeluserid=f"KK{hour}A", logid=3, logdetailid=2, now_2=base + dt.timedelta(minutes=5),
             result=1, mypoint=10),
        dict(channeluserid=f"kk{hour}a", logid=4, logdetailid=1, now_2=base + dt.timedelta(minutes=9),
             usecash=int(hour) + 1, usepoint=2, itemidx=5),
        dict(channeluserid=f"kk{day[-1]}{hour}", logid=1, logdetailid=1, now_2=base + dt.timedelta(minutes=1)),
    ]
    if (day, hour) == ("2017-03-02", "00"):
        # filed late: the event happened on the previous day
        rows.append(dict(channeluserid="kklate", logid=4, logdetailid=1,
                         now_2=dt.datetime(2017, 3, 1, 23, 30), usecash=7, usepoint=1, itemidx=1))
        rows.append(dict(channeluserid="KK1" + "00", logid=1, logdetailid=1,
                         now_2=dt.datetime(2017, 2, 28, 23, 0)))
    return rows


def _write_hour(root, day, hour, layout, rows, thin=False):
    folder = (os.path.join(root, f"dt={day}", f"hh={hour}") if layout == "hive"
              else os.path.join(root, day, hour))
    os.makedirs(folder, exist_ok=True)
    cols = ["channeluserid", "logid", "logdetailid", "now_2"] if thin else LOG_CONTENT_COLUMNS
    types = {"channeluserid": pa.string(), "logid": pa.int32(), "logdetailid": pa.int32(),
             "now_2": pa.timestamp("us")}
    arrays = {}
    for c in cols:
        t = types.get(c, pa.string() if c in ("r_key", "hashed_talk_user_id", "prevnickname",
                                               "updatenickname", "prevequipitems",
                                               "updateequipitems") else pa.int64())
        arrays[c] = pa.array([r.get(c) for r in rows], type=t)
    pq.write_table(pa.table(arrays), os.path.join(folder, "part-0.parquet"))


def build_tree(layout="hive", days=("2017-03-01", "2017-03-02")):
    root = tempfile.mkdtemp(prefix="hourly-tree-")
    all_rows = []
    for day in days:
        for h in range(24):
            hour = f"{h:02d}"
            if (day, hour) == MISSING:
                continue
            rows = _rows_for(day, hour)
            _write_hour(root, day, hour, layout, rows, thin=(day, hour) == THIN)
            for r in rows:
                r = dict(r, dt=day, hh=hour)
                if (day, hour) == THIN:
                    r = {k: v for k, v in r.items() if k in ("channeluserid", "logid", "logdetailid",
                                                             "now_2", "dt", "hh")}
                all_rows.append(r)
    return root, all_rows


def test_strict_scan_names_missing_hours(spark):
    root, _ = build_tree()
    with pytest.raises(hourly.MissingHoursError) as err:
        hourly.scan_hourly_logs(spark, root, "2017-03-01", "2017-03-02", mode="strict")
    assert err.value.hours == [MISSING]
    assert "2017-03-01 05" in str(err.value)


@pytest.mark.parametrize("layout", ["hive", "plain"])
def test_tolerant_scan_reads_folder_days_with_nulls_for_absent_columns(spark, layout):
    root, rows = build_tree(layout)
    scan = hourly.scan_hourly_logs(spark, root, "2017-03-02", "2017-03-02", mode="tolerant",
                                   layout=layout)
    assert scan.absent_hours == []
    assert scan.frame.count() == sum(1 for r in rows if r["dt"] == "2017-03-02")
    late = scan.frame.where("channeluserid = 'kklate'").collect()
    assert late[0]["dt"] == "2017-03-02" and late[0]["hh"] == "00"
    first = hourly.scan_hourly_logs(spark, root, "2017-03-01", "2017-03-01", mode="tolerant",
                                    layout=layout)
    assert first.absent_hours == [MISSING]
    thin = first.frame.where("hh = '07'").collect()
    assert thin and all(r["usecash"] is None and r["result"] is None for r in thin)
    assert first.frame.columns[-2:] == ["dt", "hh"]


def test_ingest_rerun_and_resume_keep_each_row_once(spark):
    root, rows = build_tree()
    table = tempfile.mkdtemp(prefix="ingest-") + "/log"
    report = hourly.ingest_hourly_logs(spark, root, table, "2017-03-01", "2017-03-01")
    assert report.days_written == ["2017-03-01"] and report.empty_hours == [MISSING]
    # resume after a stop: day one is kept, day two is added
    report = hourly.ingest_hourly_logs(spark, root, table, "2017-03-01", "2017-03-02")
    assert report.days_written == ["2017-03-02"] and report.days_skipped == ["2017-03-01"]
    assert hourly.read_ingested(spark, table).count() == len(rows)
    # reading the range again replaces each day
    hourly.ingest_hourly_logs(spark, root, table, "2017-03-01", "2017-03-02", resume=False)
    out = hourly.read_ingested(spark, table)
    assert out.count() == len(rows)
    late = out.where("channeluserid = 'kklate'").first()
    assert late["dt"] == "2017-03-02" and late["event_date"] == dt.date(2017, 3, 1)


def test_hours_that_arrive_later_are_loaded(spark):
    root, rows = build_tree()
    source = tempfile.mkdtemp(prefix="late-src-")
    table = tempfile.mkdtemp(prefix="late-") + "/log"
    day = os.path.join(source, "dt=2017-03-02")
    os.mkdir(day)
    hours = sorted(os.listdir(os.path.join(root, "dt=2017-03-02")))
    for part in (hours[:12], hours[12:]):
        for hour in part:
            os.symlink(os.path.join(root, "dt=2017-03-02", hour), os.path.join(day, hour))
        hourly.ingest_hourly_logs(spark, source, table, "2017-03-02", "2017-03-02")
    assert hourly.read_ingested(spark, table).count() == sum(r["dt"] == "2017-03-02" for r in rows)
    assert hourly.ingest_hourly_logs(spark, source, table, "2017-03-02", "2017-03-02").days_written == []


def test_hours_do_not_depend_on_the_session_zone(spark):
    from cohortlab.functions.columns import hour_of
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        time = spark.sql("SELECT timestamp_ntz'2017-03-12 02:30:00' AS t")
        assert time.select(hour_of("t").cast("string")).first()[0] == "2017-03-12 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_restart_and_match_batch(spark):
    full_root, _ = build_tree()
    source = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    # the first day arrives, then the second (with its late rows)
    os.symlink(os.path.join(full_root, "dt=2017-03-01"), os.path.join(source, "dt=2017-03-01"))
    first_feats = streams.maintain_user_day_features(spark, source, state + "/f", 10)
    first_regs = streams.maintain_registrations(spark, source, state + "/r", 10)
    day_one = hourly.scan_hourly_logs(spark, full_root, "2017-03-01", "2017-03-01", "tolerant").frame
    assert _sorted(first_feats) == _sorted(feat.user_day_features(day_one))
    assert _sorted(first_regs) == _sorted(ev.registrations(day_one))
    os.symlink(os.path.join(full_root, "dt=2017-03-02"), os.path.join(source, "dt=2017-03-02"))
    feats = streams.maintain_user_day_features(spark, source, state + "/f", 10)
    regs = streams.maintain_registrations(spark, source, state + "/r", 10)
    counts = streams.maintain_hourly_event_counts(spark, source, state + "/h", 25)
    dau = streams.maintain_daily_active_users(spark, source, state + "/d", 25)
    everything = hourly.scan_hourly_logs(spark, full_root, "2017-03-01", "2017-03-02", "tolerant").frame
    assert _sorted(feats) == _sorted(feat.user_day_features(everything))
    assert _sorted(regs) == _sorted(ev.registrations(everything))
    assert _sorted(counts) == _sorted(ev.hourly_event_counts(everything))
    assert _sorted(dau) == _sorted(ev.daily_active_users(ev.behavior_events(everything)))
    # the late, earlier registration replaced the one seen first
    assert [r for r in regs.collect() if r["user_id"] == "kk100"][0]["reg_ts"] == dt.datetime(2017, 2, 28, 23)
    # running again with nothing new changes nothing
    again = streams.maintain_user_day_features(spark, source, state + "/f", 10)
    assert _sorted(again) == _sorted(feats)


def test_a_batch_that_runs_again_changes_nothing(spark):
    root, rows = build_tree()
    state = tempfile.mkdtemp(prefix="stream-replay-")
    before = _sorted(streams.maintain_hourly_event_counts(spark, root, state, 12))
    commits = f"{state}/checkpoint/commits"  # the query stopped before noting its last batch
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert _sorted(streams.maintain_hourly_event_counts(spark, root, state, 12)) == before


def test_streams_without_files_are_empty_tables(spark):
    source, state = tempfile.mkdtemp(prefix="stream-none-"), tempfile.mkdtemp(prefix="stream-none-")
    for name, job, batch in [("f", streams.maintain_user_day_features, feat.user_day_features),
                             ("h", streams.maintain_hourly_event_counts, ev.hourly_event_counts),
                             ("r", streams.maintain_registrations, ev.registrations),
                             ("d", streams.maintain_daily_active_users,
                              lambda log: ev.daily_active_users(ev.behavior_events(log)))]:
        found = job(spark, source, f"{state}/{name}")
        assert found.count() == 0 and found.dtypes == batch(spark.createDataFrame([], GAME_LOG_SCHEMA)).dtypes
