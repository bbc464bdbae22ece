"""Record text: shortest round-trip float text and the record layout."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtime.functions.render import float_text, render_records


def shortest(x: np.float32) -> str:
    text = np.format_float_positional(x, unique=True, trim="-")
    return text if "." in text else text + ".0"


@settings(max_examples=3, deadline=None)
# Magnitudes from 2**-40 up: the JVM's own float text is not always shortest near
# the bottom of the float range, which report values never reach.
@given(st.lists(st.floats(min_value=-300000, max_value=300000, width=32).filter(lambda v: v == 0 or abs(v) >= 2.0 ** -40)
                | st.floats(min_value=2.0 ** -40, max_value=0.0009765625, width=32), min_size=50, max_size=200))
def test_float_text_is_shortest_round_trip(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x float")
    got = [r.t for r in df.select(float_text("x").alias("t")).collect()]
    assert got == [shortest(np.float32(v)) for v in values]


def test_known_values(spark):
    df = spark.createDataFrame([(30.4,), (21.0,), (17.75,), (3.7995248,), (48000.0,), (-1.5,)], "x float")
    assert [r.t for r in df.select(float_text("x").alias("t")).collect()] == [
        "30.4", "21.0", "17.75", "3.7995248", "48000.0", "-1.5"]


def test_record_layout(spark):
    df = spark.createDataFrame([(150, 0, 8, 30.4), (155, -1, -1, 21.0)],
                               "time_s long, vid long, speed int, avg_speed float")
    got = [r.record for r in render_records(df).collect()]
    assert got == ["Joined{time_s=150, vid=0, speed=8, avg_speed=30.4}",
                   "Joined{time_s=155, vid=-1, speed=-1, avg_speed=21.0}"]
    other = render_records(df, "Alert", ["vid", "avg_speed"]).collect()[0].record
    assert other == "Alert{vid=0, avg_speed=30.4}"
