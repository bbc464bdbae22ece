"""Spans of hours answered from stored summaries, against all reports at once."""

from collections import defaultdict

from pyspark.sql import functions as F

from roadtime.plans.disorder import disorder_audit
from roadtime.plans.summaries import feed_spans, store_summaries, summarize_hours


def check(reports, found, lengths):
    """Exact counts, and estimates within their bounds."""
    hour = (F.unix_seconds("arrival_ts") / 3600).cast("long")
    rows, late = defaultdict(list), defaultdict(list)
    for r in reports.select(hour.alias("h"), "vid").collect():
        rows[r.h].append(r.vid)
    for r in disorder_audit(reports).select(hour.alias("h"), "lateness_s").collect():
        late[r.h].append(r.lateness_s)
    assert {(r.last_hour.timestamp() // 3600, r.hours) for r in found} == {(h, n) for h in rows for n in lengths}
    for r in found:
        span = range(int(r.last_hour.timestamp() // 3600) - r.hours + 1, int(r.last_hour.timestamp() // 3600) + 1)
        vehicles, behind = [v for h in span for v in rows.get(h, [])], sorted(x for h in span for x in late.get(h, []))
        assert (r.reports, r.late_reports) == (len(vehicles), len(behind))
        distinct = len(set(vehicles))
        assert abs(r.vehicles - distinct) <= max(1, 0.05 * distinct)
        if not behind:
            assert r.lateness_p99_s is None
            continue
        ranks = [k for k, x in enumerate(behind, 1) if x == r.lateness_p99_s]
        slack = 0.005 * len(behind) + 1
        assert ranks and ranks[0] - slack <= 0.99 * len(behind) <= ranks[-1] + slack


def test_spans_of_the_report_table(spark, data_root, scratch):
    for folder in ("sf0.01", "odd"):
        reports = spark.read.parquet(f"{data_root}/{folder}/position_reports.parquet")
        store_summaries(summarize_hours(reports), f"{scratch}/{folder}")
        check(reports, feed_spans(spark, f"{scratch}/{folder}", (1, 2, 24)).collect(), (1, 2, 24))


def test_loading_an_hour_again_replaces_its_summary(spark, data_root, scratch):
    reports = spark.read.parquet(f"{data_root}/sf0.001/position_reports.parquet")
    store_summaries(summarize_hours(reports.where("vid % 2 = 0")), scratch + "/hours")
    for _ in range(2):
        store_summaries(summarize_hours(reports), scratch + "/hours")
    check(reports, feed_spans(spark, scratch + "/hours").collect(), (1, 3, 24))
