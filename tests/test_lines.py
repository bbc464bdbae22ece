"""Line validation, reasons, reading text files and the fail-fast scan."""

import os

import pytest
from pyspark.sql import functions as F

VALID = [
    "0,7,3,41,0,1,0,2,10600",
    " 0,7,3,41,0,1,0,2,10600\t",
    "0,7,3,41,0,1,0,2,10600,junk,,",
    "2,7,3,-1,0,1,0,2,10600",
    "0,+7,3,41,0,1,0,2,10600",
    "0,7,3,41,0,1,0,2,10600\r",
    "0,9223372036854775807,2147483647,41,0,1,0,2,10600",
]
INVALID = [
    ("0,7,3,41,0,1,0,2", "too_few_tokens"),
    ("0,7,3, 41,0,1,0,2,10600", "bad_token"),
    ("0,7,3,41.0,0,1,0,2,10600", "bad_token"),
    ("0,7,2147483648,41,0,1,0,2,10600", "out_of_range"),
    ("0,9223372036854775808,3,41,0,1,0,2,10600", "out_of_range"),
    ("0,7,,41,0,1,0,2,10600", "bad_token"),
    ("", "blank"),
    (" \t\r", "blank"),
    ("0,٧,3,41,0,1,0,2,10600", "bad_token"),
    ("0;7;3;41;0;1;0;2;10600", "too_few_tokens"),
]


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_ingest_text_files(spark, scratch):
    from roadtime.jobs import ingest_report_files
    _write(scratch, "in/a.csv", b"0,1,1,1,0,0,0,0,0\nbad\n")
    _write(scratch, "in/b.csv", b"0,2,1,1,0,0,0,0,0\n")
    got = ingest_report_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted((r.line, r.is_valid, r.time_s) for r in got.collect()) == [
        ("0,1,1,1,0,0,0,0,0", True, 1), ("0,2,1,1,0,0,0,0,0", True, 2), ("bad", False, None)]
    bad = spark.read.parquet(f"{scratch}/out/status=quarantine").collect()
    assert [(os.path.basename(r.path), r.line_no, r.reason) for r in bad] == [("a.csv", 2, "too_few_tokens")]


def test_written_alerts_are_read_back(spark, scratch):
    from roadtime.plans.lines import brake_alerts_from_lines
    lines = [("f", 1, "0,10,7,40,0,1,0,2,10600"), ("f", 2, "0,70,7,5,0,1,0,2,10600")]
    got = brake_alerts_from_lines(spark.createDataFrame(lines, "path string, line_no int, line string"), output_path=f"{scratch}/alerts")
    assert all(f"{scratch}/alerts" in f for f in got.inputFiles()) and got.inputFiles()


def test_extreme_times_change_no_alert(spark):
    from roadtime.plans.lines import brake_alerts_from_lines, hardest_brake_from_lines
    plain = ["0,10,7,40,0,1,0,2,10600", "0,70,7,5,0,1,0,2,10600"]
    extreme = [f"0,{t},7,5,0,1,0,2,10600" for t in (2**63 - 1, -(2**63))]
    for job in (brake_alerts_from_lines, hardest_brake_from_lines):
        got = [sorted(map(tuple, job(spark.createDataFrame([("f", n, x) for n, x in enumerate(lines)], "path string, line_no int, line string")).collect()))
               for lines in (plain, plain + extreme)]
        assert got[0] == got[1] and got[0]


def test_traced_job_checks_each_line_once(spark, scratch):
    """Four taps, a sort and a join use the reports; the lines are made up for the test."""
    from roadtime.plans.lines import disorder_traces
    from roadtime.sinks.trace import read_trace_run
    texts = ["0,70,7,5,0,1,0,2,10600", "0,10,7,40,0,1,0,2,10600", "0,10,7,40,0,1,0,2,10600", "", None, "0,10,7", "0,90,8,33,0,1,0,2,10600"]
    seen, kept = spark.sparkContext.accumulator(0), len(spark.sparkContext._jsc.getPersistentRDDs())

    def delivered(line):
        seen.add(1)
        return line

    lines = spark.createDataFrame([("f", n, x) for n, x in enumerate(texts)], "path string, line_no int, line string")
    alerts = disorder_traces(lines.withColumn("line", F.udf(delivered)("line")), scratch)
    assert seen.value == len(texts)

    got = {tap: [] for tap in ("input", "essential", "average", "alert")}
    for r in read_trace_run(spark, f"{scratch}/run=0").collect():
        got[r.tap].append(r.line)
    assert sorted(got["input"]) == sorted(f"timestamp: {t}000 -- Report{{time_s={t}, type=0, vid={v}, speed={s}, xway=0, lane=1, dir=0, seg=2, pos=10600}}"
                                          for t, v, s in [(70, 7, 5), (10, 7, 40), (10, 7, 40), (90, 8, 33)])
    assert len(got["essential"]) == 4
    assert sorted(got["average"]) == [f"timestamp: {ms} -- Average{{window_ts_ms={ms}, vid=7, avg_speed={avg}}}" for ms, avg in [(29999, "40.0"), (89999, "28.333334")]]
    assert got["alert"] == ["timestamp: 70000 -- Joined{time_s=70, vid=7, speed=5, avg_speed=40.0}"]
    assert [tuple(r) for r in alerts.collect()] == [(70, 7, 5, 40.0)]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept
