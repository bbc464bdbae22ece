"""Small feeds worked out by hand: what waiting for late reports costs, and which gateway holds time back."""

import pytest
from pyspark.sql import functions as F

from roadtime.plans.delays import delay_tradeoff
from roadtime.plans.gateways import gateway_watermarks

REPORTS = "report_id long, arrival_s long, time_s long, vid long, speed int"
LINES = "line_id long, file_id long, line_no int, line string"
FILES = "file_id long, gateway string, modified_ts timestamp, path string"


def feed(spark, rows):
    return spark.createDataFrame(rows, REPORTS).withColumn("arrival_ts", F.timestamp_seconds("arrival_s")).drop("arrival_s")


@pytest.mark.parametrize("buckets", [1, 3])
def test_longer_waits_find_more_alerts_and_hold_them_back(spark, buckets):
    reports = feed(spark, [
        (1, 0, 0, 1, 40), (2, 0, 0, 3, 22), (3, 101, 105, 2, 50),
        (4, 102, 100, 1, 5),     # an alert, 5 s late
        (5, 103, 80, 3, 10),     # 25 s late; with it, the mean of vehicle 3 is too low for an alert
        (6, 111, 110, 3, 5), (7, 160, 151, 2, 50)])
    found = delay_tradeoff(reports, (0, 5, 60, 120), buckets).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1, 0.0), (5, 2, 0, 1, 0.0), (60, 1, 0, 0, 58.0), (120, 1, 0, 0, None)]


def test_no_reports_give_no_alerts(spark):
    assert [tuple(r) for r in delay_tradeoff(feed(spark, []), (0, 60)).collect()] == [(0, 0, 0, 0, None), (60, 0, 0, 0, None)]


def delivered(spark, files):
    """Tables of lines and files from (gateway, event times) in order of delivery; a null time is a malformed line."""
    lines = [(100 * k + n, k, n, "broken" if t is None else f"0,{t},7,50,1,1,0,3,900") for k, (_, times) in enumerate(files) for n, t in enumerate(times)]
    catalog = spark.createDataFrame([(k, gateway, None, f"{k}.txt") for k, (gateway, _) in enumerate(files)], FILES)
    return spark.createDataFrame(lines, LINES), catalog.withColumn("modified_ts", F.timestamp_seconds(F.expr("file_id div 2")))


@pytest.mark.parametrize("buckets", [1, 3])
def test_slowest_gateway_sets_the_watermark(spark, buckets):
    lines, files = delivered(spark, [("A", [10, 20]), ("B", [15, 12]), ("A", [30, 14]), ("B", [16, 40, None]), ("B", []), ("A", [40])])
    found = sorted(tuple(r) for r in gateway_watermarks(lines, files, buckets).collect())
    assert found == [(0, "A", None, None, None, 0, 0), (1, "B", 15, "B", 5, 0, 2), (2, "A", 15, "B", 15, 1, 1),
                     (3, "B", 30, "A", 10, 0, 1), (4, "B", 30, "A", 10, 0, 0), (5, "A", 40, "A", 0, 0, 0)]


def test_a_gateway_without_valid_lines_holds_everything_back(spark):
    lines, files = delivered(spark, [("A", [10]), ("a", [None]), ("A", [5, 20])])
    found = sorted(tuple(r) for r in gateway_watermarks(lines, files).collect())
    assert found == [(0, "A", None, None, None, 0, 0), (1, "a", None, None, None, 0, 0), (2, "A", None, None, None, 0, 1)]


def test_no_files_give_no_rows(spark):
    lines, files = delivered(spark, [("A", [10])])
    assert gateway_watermarks(lines.limit(0), files.limit(0)).count() == 0
