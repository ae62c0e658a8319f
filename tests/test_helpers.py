"""Date ranges and the single-grouping
feature table against its join-chain form."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlab.operators import features as feat
from cohortlab.sources import dates, hourly, tables


def test_date_spine_edges(spark):
    assert dates.date_spine(spark, "2017-02-01", 3, 3).count() == 0
    assert dates.date_spine(spark, "2017-02-01", 5, 2).count() == 0
    rows = dates.date_spine(spark, "2016-02-27", -1, 4).orderBy("day").collect()
    assert [r["day_iso"] for r in rows] == ["2016-02-26", "2016-02-27", "2016-02-28", "2016-02-29",
                                           "2016-03-01"]
    assert rows[3]["day_compact"] == "20160229"
    month_end = dates.date_spine(spark, dt.date(2017, 1, 31), 0, 2).orderBy("day").collect()
    assert [r["day"] for r in month_end] == [dt.date(2017, 1, 31), dt.date(2017, 2, 1)]
    assert dates.hour_spine(spark, "2017-03-01", "2017-03-02").count() == 48


def test_single_grouping_equals_join_chain(spark, odd):
    log = tables.game_log(spark, odd)
    chain = feat.merge_summaries(feat.per_type_summaries(log))
    single = feat.user_day_features(log)
    assert sorted(map(tuple, chain.collect())) == sorted(map(tuple, single.collect()))


def test_corrupt_file_raises_unless_ignored(spark, tmp_path):
    folder = tmp_path / "dt=2017-03-01" / "hh=00"
    folder.mkdir(parents=True)
    pq.write_table(pa.table({"channeluserid": ["a"], "logid": pa.array([1], pa.int32()),
                             "logdetailid": pa.array([2], pa.int32()),
                             "now_2": pa.array([dt.datetime(2017, 3, 1)], pa.timestamp("us"))}),
                   folder / "good.parquet")
    (folder / "bad.parquet").write_bytes(b"made-up bytes, not parquet")  # corrupted on purpose
    with pytest.raises(Exception):
        hourly.scan_hourly_logs(spark, str(tmp_path), "2017-03-01", "2017-03-01", "tolerant").frame.count()
    scan = hourly.scan_hourly_logs(spark, str(tmp_path), "2017-03-01", "2017-03-01", "tolerant",
                                   ignore_corrupt=True)
    assert scan.frame.count() == 1
