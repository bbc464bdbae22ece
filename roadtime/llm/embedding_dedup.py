"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by the reference points nearest to it, in order.  Close vectors
have mostly the same nearest points, so each vector is entered in inverted lists keyed
by pairs of its nearest points, and vectors that share a pair are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadtime.llm.common import slices, stored, table
from roadtime.llm.components import connected_components

PIVOTS, NEAREST = 96, 6
#: Vectors compared with one another at once; longer lists are cut into blocks and every two blocks meet.
BLOCK = 1024


def _units(column: pa.Array) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for null or zero vectors and ones with null or non-finite components."""
    out = []
    for value in column.to_pylist():
        x = np.array([np.nan if v is None else v for v in value], np.float64) if value else np.zeros(1)
        top = np.abs(x).max()
        usable = np.isfinite(x).all() and top > 0
        x = x / top if usable else x
        out.append(x / np.linalg.norm(x) if usable else None)
    return out


def _index(pivots: np.ndarray, nearest: int):
    """Each usable vector with its nearest reference points, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            rows = [(i, x) for i, x in zip(batch.column(0).to_pylist(), _units(batch.column(1)), strict=True)
                    if x is not None and i is not None]
            ids, units, order = [i for i, _ in rows], [x for _, x in rows], []
            for x in units:
                close = pivots[:, :len(x)] @ x if len(x) <= pivots.shape[1] else pivots @ x[:pivots.shape[1]]
                order.append(np.argsort(-close, kind="stable")[:nearest].astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([x.tobytes() for x in units], pa.binary()),
                                              pa.array(order, pa.list_(pa.int32()))], names=["vec_id", "unit", "points"])

    return run


def _compared(threshold: float, total: int):
    """Links between the two blocks of a group: how many each vector has, and the smallest vector they join it to."""
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        ids, copies, side = (group.column(n).to_numpy() for n in ("id", "copies", "side"))
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        points = np.array(group.column("points").to_pylist())
        units = group.column("unit").to_pylist()
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        same = group.column("one")[0].as_py() == group.column("two")[0].as_py()
        for width in {len(u) for u in units}:
            left = np.array([k for k in range(len(ids)) if len(units[k]) == width and side[k] == 0], np.int64)
            right = left if same else np.array([k for k in range(len(ids)) if len(units[k]) == width and side[k] == 1], np.int64)
            if not len(left) or not len(right):
                continue
            a, b = (np.frombuffer(b"".join(units[k] for k in part)).reshape(len(part), -1) for part in (left, right))
            near = a @ b.T >= threshold
            if same:
                np.fill_diagonal(near, False)
            # A pair belongs to the smallest pair of reference points that both have; with one point there is one list.
            i, j = np.nonzero(near)
            for at in range(0, len(i) if total > 1 else 0, 100_000):
                x, y = i[at:at + 100_000], j[at:at + 100_000]
                shared = np.where((points[left[x]][:, :, None] == points[right[y]][:, None, :]).any(axis=2), points[left[x]], total)
                shared.sort(axis=1)
                other = (shared[:, 0] != low) | (shared[:, 1] != high)
                near[x[other], y[other]] = False
            links[left] += near @ copies[right]
            if not same:
                links[right] += near.T @ copies[left]
            i, j = np.nonzero(near)
            while len(i):
                joined = np.minimum(root[left[i]], root[right[j]])
                before = root.copy()
                np.minimum.at(root, left[i], joined)
                np.minimum.at(root, right[j], joined)
                if (before == root).all():
                    break
        found = links > 0
        return pa.table([ids[found], links[found], root[found]], schema=schema)

    return run


def reference_points(vectors: DataFrame, pivots: int, threshold: float) -> np.ndarray:
    """Up to ``pivots`` unit vectors of the greatest length, fixed by a hash, no two with a cosine of ``threshold`` or more.

    So neither copies nor near copies use up the points, however many there are.
    """
    hashed = vectors.where("vec_id is not null").select(F.xxhash64("embedding").alias("hash"), "embedding")
    first = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(4 * pivots).collect()]
    sample = hashed.where(F.col("hash").isin(first)).dropDuplicates(["hash"]).orderBy("hash").collect()
    units = [u for u in _units(pa.array([r.embedding for r in sample], pa.list_(pa.float64()))) if u is not None]
    width, points = max(map(len, units), default=1), []
    for unit in units:
        if len(unit) == width and len(points) < pivots and all(unit @ p < threshold for p in points):
            points.append(unit)
    return np.array(points or [np.zeros(width)])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, pivots: int = PIVOTS, nearest: int = NEAREST,
                           block: int = BLOCK) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks it.
    The reference points are a sample of ``pivots`` vectors, fixed by a hash; all vectors
    are indexed.  Links are found when two vectors share two of their ``nearest`` points.

    Equal vectors are folded before anything is compared.  Long lists are cut into
    blocks, and every two blocks are one small task that returns counts and one root
    per vector instead of pairs.  Null, zero and non-finite vectors link with nothing,
    and so do vectors of different lengths.  Repeated rows of a ``vec_id`` are one
    vector; other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    points = reference_points(vectors, pivots, threshold)
    indexed = stored(vectors.mapInArrow(_index(points, nearest), "vec_id long, unit binary, points array<int>").dropDuplicates(["vec_id"]), "indexed-vectors")
    folded = stored(indexed.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("points").alias("points")), "distinct-vectors")
    pairs = F.array(*(F.struct(F.least(F.col("points")[i], F.col("points")[j]).alias("low"), F.greatest(F.col("points")[i], F.col("points")[j]).alias("high"))
                      for i, j in combinations(range(min(nearest, len(points))), 2)))
    if len(points) < 2:
        pairs = F.array(F.struct(F.lit(0).alias("low"), F.lit(1).alias("high")))
    listed = folded.select("id", F.explode(pairs).alias("list")).select("id", "list.*")
    sizes = stored(listed.groupBy("low", "high").agg(F.count("*").alias("members")).where("members > 1"), "list-sizes")
    blocks = F.ceil(F.col("members") / block).cast("int")
    placed = listed.join(sizes, ["low", "high"]).select("id", "low", "high", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"))
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, F.col("own")).alias("one"), F.greatest(k, F.col("own")).alias("two"), (k < F.col("own")).cast("int").alias("side")))
    tasks = placed.select("id", "low", "high", F.explode(met).alias("m")).select("id", "low", "high", "m.*").join(folded, "id")
    found = tasks.groupBy("low", "high", "one", "two").applyInArrow(_compared(threshold, len(points)), "id long, links long, root long")
    found = stored(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_unit = (folded.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
                .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    linked = stored(indexed.select("vec_id", "unit").join(stored(per_unit, "unit-links"), "unit").select(F.col("vec_id").alias("id"), "n_links", "component"), "linked-vectors")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over the whole ``embeddings`` table."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
