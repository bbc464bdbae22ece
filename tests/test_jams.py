"""Traffic jams against a search on the same cells; all reports are made up for the tests."""

import random
from collections import defaultdict

from roadtime.operators.groups import linked_groups
from roadtime.plans.jams import traffic_jams

SCHEMA = "type int, time_s long, vid long, speed int, xway int, dir int, seg int"


def search(rows):
    """The same jams, by walking from cell to cell."""
    cells = defaultdict(list)
    for type_, time_s, vid, speed, xway, dir_, seg in rows:
        if type_ == 0 and None not in (speed, xway, dir_, seg) and speed >= 0:
            cells[xway, dir_, time_s // 300, seg].append((vid, speed))
    left = {c for c, held in cells.items() if len({v for v, _ in held}) >= 2 and sum(s for _, s in held) / len(held) < 40}
    jams = []
    while left:
        jam, edge = set(), [left.pop()]
        while edge:
            x, d, p, s = cell = edge.pop()
            jam.add(cell)
            for near in ((x, d, p + 1, s), (x, d, p - 1, s), (x, d, p, s + 1), (x, d, p, s - 1)):
                if near in left:
                    left.remove(near)
                    edge.append(near)
        x, d, p, s = min(jam)
        segments = [c[3] for c in jam]
        jams.append((x, d, p * 300, s, (max(c[2] for c in jam) + 1) * 300, min(segments), max(segments), len(jam), len({v for c in jam for v, _ in cells[c]})))
    return sorted(jams)


def test_jams_equal_a_search(spark):
    rng = random.Random(9)
    rows = [(rng.choice([0, 0, 0, 2]), rng.randint(-600, 5_000), rng.randint(1, 30), rng.choice([None, -1, 0, 20, 30, 45, 60]), rng.choice([0, 1, None]), rng.randint(0, 1), rng.randint(0, 12))
            for _ in range(2_500)]
    jams = search(rows)
    assert len(jams) > 20 and max(j[7] for j in jams) >= 8
    assert sorted(tuple(r) for r in traffic_jams(spark.createDataFrame(rows, SCHEMA)).collect()) == jams
    assert traffic_jams(spark.createDataFrame([], SCHEMA)).collect() == []


def test_jams_of_the_report_table(spark, data_root):
    for folder in ("sf0.001", "odd"):
        reports = spark.read.parquet(f"{data_root}/{folder}/position_reports.parquet").select(*(c.split()[0] for c in SCHEMA.split(", ")))
        assert sorted(tuple(r) for r in traffic_jams(reports).collect()) == search([tuple(r) for r in reports.collect()])


def test_long_chains_and_stars(spark):
    nodes = list(range(300))
    random.Random(2).shuffle(nodes)
    links = list(zip(nodes, nodes[1:])) + [(1000, k) for k in range(1001, 1200)] + [(5, 5)]
    found = {r.node: r.first for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(300), 0) | dict.fromkeys(range(1000, 1200), 1000)
