"""Physical plans: pruned scans, pushed filters, no Python, no Cartesian products."""

import pytest

from roadtime import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


BATCH = ["hardest_brake_batch", "brake_alerts_job", "disorder_audit", "late_data_avg", "strict_brake_alerts",
         "lost_brake_alerts", "ingest_report_lines", "disorder_audit_lines", "watermark_delay_sweep"]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cartesian(spark, data_root, name):
    text = formatted(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in text, bad


def test_flagship_prunes_and_pushes_down(spark, data_root):
    text = formatted(jobs.hardest_brake_batch(spark, f"{data_root}/sf0.001"))
    assert "LessThan(speed,10)" in text
    assert "ReadSchema: struct<time_s:bigint,vid:bigint,speed:int>" in text
    assert "BroadcastNestedLoopJoin" not in text


def test_arrival_window_is_partitioned(spark, data_root):
    text = formatted(jobs.disorder_audit(spark, f"{data_root}/sf0.001"))
    # The running maximum over raw rows is partitioned by arrival bucket; only the
    # one-row-per-bucket carry table is ordered without a partition.
    assert "windowspecdefinition(bucket" in text
    assert "ReadSchema: struct<report_id:bigint,arrival_ts:timestamp,time_s:bigint,vid:bigint,speed:int>" in text


def test_flagship_shuffles_each_input_once(spark, data_root):
    """Without broadcast: reports, sums, averages and the per-period winners shuffle once each.

    The averages' own shuffle lets a hot vehicle be split between tasks.
    """
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.hardest_brake_batch(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in text
    assert text.count("Exchange hashpartitioning") == 4
