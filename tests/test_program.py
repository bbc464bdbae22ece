"""The streaming program on text files, with a restart; all report lines are made up for the tests."""

import os

from fixtures import EDGE_CASES, TWO_VEHICLES, reports
from roadtime.plans.alerts import hardest_brake_batch, joined_reports
from roadtime.sinks.trace import trace_lines
from roadtime.streaming.program import program_traces, start_program
from roadtime.streaming.runner import run_to_end


def test_traces_equal_the_batch_jobs(spark, scratch):
    times = sorted(TWO_VEHICLES + EDGE_CASES)
    lines = [f"0,{t},{v},{s},3,1,1,17,90000" for t, v, s in times]
    lines.insert(3, "0,5,x,1")
    lines.insert(12, "")
    watched, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(watched)
    chunks = [lines[:9], lines[9:16], lines[16:], ["0,99999,-1,0,0,0,0,0,0"]]

    def run(checkpoint, files_per_batch):
        for query in start_program(spark, watched, out, f"{scratch}/{checkpoint}", files_per_batch, salts=3, partitions=2):
            run_to_end(query)
        return sorted(tuple(r) for r in program_traces(spark, out, f"{scratch}/{checkpoint}").collect())

    for k, chunk in enumerate(chunks):
        with open(f"{watched}/{k}.csv", "w", encoding="ascii") as file:
            file.write("\n".join(chunk) + "\n")
        os.utime(f"{watched}/{k}.csv", (1_000_000 + k, 1_000_000 + k))
        if k in (1, 3):  # a stop and a restart in between
            found = run("checkpoint", 1)

    table = reports(spark, times)
    expected = [("join", r.line) for r in trace_lines(joined_reports(table), "Joined", ("time_s", "vid", "speed", "avg_speed")).collect()]
    winners = hardest_brake_batch(table)
    expected += [("hardest", r.line) for r in trace_lines(winners, "Brake", ("window_ts_ms", "vid", "brake_factor"), winners.window_ts_ms).collect()]
    assert found == sorted(expected)
    assert sorted((r.line, r.reason) for r in spark.read.json(f"{out}/quarantine").collect()) == [("", "blank"), ("0,5,x,1", "too_few_tokens")]

    # Another checkpoint starts another run, reads all files at once and keeps the first run's lines.
    assert run("second", 10) == found
    assert sorted(os.listdir(f"{out}/join")) == sorted(os.listdir(f"{out}/hardest")) == ["run=0", "run=1"]
