"""Incidents and unjudged reports of a stream, worked out by hand; all reports are made up for the tests."""

import pytest

from roadtime.streaming.incidents import live_incidents, unjudged_reports
from roadtime.streaming.runner import run_to_end, start_to_files
from roadtime.streaming.source import typed_report_stream

SCHEMA = "report_id long, time_s long, vid long, speed int"


def stream_rows(spark, folder, batches, build, salts):
    """The rows after all batches, one file each, with a stop and a restart in the middle."""
    for k, batch in enumerate(batches):
        table = spark.createDataFrame(batch, SCHEMA)
        table.coalesce(1).write.parquet(f"{folder}/in/{k}")
        if k in (len(batches) // 2, len(batches) - 1):
            stream = typed_report_stream(spark, f"{folder}/in/*", table.schema)
            run_to_end(start_to_files(build(stream, salts=salts), f"{folder}/out", f"{folder}/checkpoint", partitions=2))
    return sorted(tuple(r) for r in spark.read.parquet(f"{folder}/out").collect())


@pytest.mark.parametrize("salts", [1, 3])
def test_incidents_with_copies_and_disorder(spark, scratch, salts):
    fast = [(n, t, 1, 60) for n, t in enumerate((0, 10, 20, 61, 62, 63, 64, 65, 66))]
    batches = [
        fast[:5],
        [(20, 100, 1, 5), *fast[5:], fast[0]],               # reports behind a later one, and a copy
        [(22, 160, 1, 9), (21, 140, 1, 0), (20, 100, 1, 5)],  # 160 comes before 140; a copy of the first alert
        [(23, 221, 1, 50), (24, 1500, -1, 0)],
    ]
    found = stream_rows(spark, scratch, batches, live_incidents, salts)
    assert [r[:4] for r in found] == [(1, 100, 160, 3)]
    assert found[0][4] > 10_000  # the vehicle stood still
    # A copy that counted would lower the means; two alerts 61 s apart are two incidents.
    apart = [fast, [(20, 100, 1, 5), (21, 161, 1, 9)], [(22, 1500, -1, 0)]]
    assert [r[:4] for r in stream_rows(spark, f"{scratch}/apart", apart, live_incidents, salts)] == [(1, 100, 100, 1), (1, 161, 161, 1)]


@pytest.mark.parametrize("salts", [1, 3])
def test_reports_without_a_recent_average(spark, scratch, salts):
    batches = [
        [(1, 0, 1, 50), (2, 29, 1, 50), (3, 30, 1, 40)],                     # the first window ends at 30
        [(4, 89, 1, 30), (5, 89, 1, 30), (6, 100, 2, None), (7, 100, 2, 9)],
        [(8, 700, 1, 20), (8, 700, 1, 20), (9, 760, 1, 20)],                 # back after silence, delivered twice
        [(10, 2000, -1, 0)],
    ]
    assert stream_rows(spark, scratch, batches, unjudged_reports, salts) == [(1, 0, 1, 50), (2, 29, 1, 50), (7, 100, 2, 9), (8, 700, 1, 20), (8, 700, 1, 20)]


def test_reports_of_a_minute_share_one_row_of_state(spark, scratch):
    reports = spark.createDataFrame([(n, n % 60, 1, 50) for n in range(600)] + [(600, 2000, -1, 0)], SCHEMA)
    reports.coalesce(1).write.parquet(f"{scratch}/in")
    stream = unjudged_reports(typed_report_stream(spark, f"{scratch}/in", reports.schema))
    query = start_to_files(stream, f"{scratch}/out", f"{scratch}/checkpoint", partitions=2, count_state=True)
    run_to_end(query)
    held = [sum(operator.numRowsTotal for operator in p.stateOperators) for p in query.recentProgress]
    assert 0 < max(held) < 20
    # The first window ends at 30, and the reports from then on have its average.
    assert spark.read.parquet(f"{scratch}/out").count() == 300


def test_only_slow_reports_are_remembered_twice(spark, scratch):
    # Minutes with one report each keep the averages few; all but the last report are fast.
    reports = spark.createDataFrame([(n, n % 60, 1, 50) for n in range(600)] + [(600, 100, 1, 5), (601, 2000, -1, 0)], SCHEMA)
    reports.coalesce(1).write.parquet(f"{scratch}/in")
    stream = live_incidents(typed_report_stream(spark, f"{scratch}/in", reports.schema))
    query = start_to_files(stream, f"{scratch}/out", f"{scratch}/checkpoint", partitions=2, count_state=True)
    run_to_end(query)
    held = [sum(operator.numRowsTotal for operator in p.stateOperators) for p in query.recentProgress]
    assert 600 < max(held) < 700
    assert [r[:4] for r in spark.read.parquet(f"{scratch}/out").collect()] == [(1, 100, 100, 1)]
