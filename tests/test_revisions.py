"""Averages that are loaded hour by hour, with late reports; all reports are made up for the tests."""

import datetime as dt
import os

import pytest

from roadtime.operators.windows import sliding_avg_speed
from roadtime.plans.revisions import completed_loads, current_averages, load_all_hours, load_hour, revision_log

SCHEMA = "arrival_ts timestamp, time_s long, vid long, speed int"
HOUR = 3600


def at(hour, second=0):
    return dt.datetime.fromtimestamp(hour * HOUR + second, dt.timezone.utc)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def reports(spark):
    return spark.createDataFrame([
        (at(10), 0, 1, 20), (at(10, 5), 30, 1, 40), (at(10, 9), 30, 2, None),
        (at(11), 10, 1, 30),     # leaves the average of 30 as it is
        (at(13), 20, 1, 90),     # three hours late: corrects it to 45
        (at(13, 3599), 10_000, 3, 7)], SCHEMA)


def test_log_holds_new_and_corrected_averages(spark, scratch, reports):
    load_all_hours(reports, scratch)
    log = [(r.load_hour.astimezone(dt.timezone.utc).hour, r.window_ts_ms, r.vid, r.avg_speed) for r in revision_log(spark, scratch).where("vid = 1").collect()]
    assert sorted(log) == [(10, 29_999, 1, 20.0), (10, 89_999, 1, 30.0), (10, 149_999, 1, 30.0),
                           (11, 29_999, 1, 25.0), (13, 29_999, 1, pytest.approx(140 / 3)), (13, 89_999, 1, 45.0), (13, 149_999, 1, 45.0)]
    assert rows(current_averages(spark, scratch)) == rows(sliding_avg_speed(reports))


def test_loading_again_changes_nothing(spark, scratch, reports):
    load_all_hours(reports, scratch)
    log, table, loads = rows(revision_log(spark, scratch)), rows(current_averages(spark, scratch)), completed_loads(spark, scratch)
    load_all_hours(reports.union(reports), scratch)
    load_hour(reports, 11 * HOUR, scratch)
    assert (rows(revision_log(spark, scratch)), rows(current_averages(spark, scratch)), completed_loads(spark, scratch)) == (log, table, loads)
    with pytest.raises(ValueError, match="later hour"):
        load_hour(reports, 12 * HOUR, scratch)


def test_a_load_that_failed_is_done_again(spark, scratch, reports):
    load_hour(reports, 10 * HOUR, scratch)
    os.makedirs(f"{scratch}/load={11 * HOUR}-failed/window_hour=0")
    with open(f"{scratch}/load={11 * HOUR}-failed/window_hour=0/part-0.parquet", "w", encoding="ascii") as file:
        file.write("cut short")
    load_all_hours(reports, scratch)
    assert rows(current_averages(spark, scratch)) == rows(sliding_avg_speed(reports))


def test_nothing_loaded(spark, scratch, reports):
    load_all_hours(reports.limit(0), scratch)
    assert current_averages(spark, scratch).count() == revision_log(spark, scratch).count() == 0
