"""Properties of the skew-safe operators against straightforward versions."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark.operators.clustering import Grid, dbscan, points_near_clusters
from fleetspark.operators.ranking import exact_medians, nearest_rank_quantiles
from fleetspark.operators.sequence import with_previous
from fleetspark.testing import collect, diff_rows


def _random_events(spark, n=400, seed=3):
    rng = random.Random(seed)
    start = datetime(2025, 9, 1)
    rows = []
    for i in range(n):
        key = rng.choice(["A", "A", "A", "B", "C", None])
        t = None if rng.random() < 0.05 else start + timedelta(minutes=rng.randint(0, 60 * 72))
        value = None if rng.random() < 0.1 else float(rng.randint(0, 1000))
        rows.append((key, t, i, value))
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, row long, v double")


@pytest.mark.parametrize("piece_rows", [None, 20, 3])
def test_previous_row_equals_plain_lag(spark, piece_rows):
    df = _random_events(spark)
    got = with_previous(df, key="k", order=("t", "row"), values=("v", "t"), prefix="p_", piece_rows=piece_rows).select(
        "row", "p_v", "p_t", "has_previous"
    )
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "row")
    want = df.select(
        "row", F.lag("v").over(w).alias("p_v"), F.lag("t").over(w).alias("p_t"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("has_previous"),
    )
    x, y = diff_rows(collect(got), collect(want))
    assert not x and not y


def test_medians_and_quantiles_equal_sorted_lists(spark):
    df = _random_events(spark, n=600, seed=5).where(F.col("k").isNotNull())
    rows = collect(df.select("k", "v"))
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    medians = dict(collect(exact_medians(df, "k", "v")))
    quants = {r[0]: r[1:] for r in collect(nearest_rank_quantiles(df, "k", "v", {"q25": 0.25, "q75": 0.75}))}
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert medians[k] == (vs[(n - 1) // 2] + vs[n // 2]) / 2
        def pos(q):
            return int(math.floor((n - 1) * q + 0.5))

        assert quants[k] == (vs[pos(0.25)], vs[pos(0.75)])


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _brute_dbscan(points, eps, min_points):
    n = len(points)
    nbr = [[j for j in range(n) if _haversine(points[i][1:], points[j][1:]) <= eps] for i in range(n)]
    core = [len(x) >= min_points for x in nbr]
    label = {}
    for i in range(n):
        if core[i] and i not in label:
            stack, comp = [i], []
            label[i] = None
            while stack:
                u = stack.pop()
                comp.append(u)
                for v in nbr[u]:
                    if core[v] and v not in label:
                        label[v] = None
                        stack.append(v)
            cid = min(points[u][0] for u in comp)
            for u in comp:
                label[u] = cid
    out = []
    for i in range(n):
        if core[i]:
            out.append((points[i][0], points[i][1], points[i][2], label[i], True))
        else:
            best = min(
                ((_haversine(points[i][1:], points[j][1:]), label[j]) for j in nbr[i] if core[j]),
                default=None,
            )
            if best:
                out.append((points[i][0], points[i][1], points[i][2], best[1], False))
    return out


def test_dbscan_equals_brute_force(spark):
    rng = random.Random(11)
    points = []
    row = 0
    # Made-up positions: two dense blobs, a thin chain, repeated positions and noise.
    for centre in ((5.90, -73.50), (5.905, -73.507)):
        for _ in range(60):
            points.append((row, centre[0] + rng.gauss(0, 0.0008), centre[1] + rng.gauss(0, 0.0008)))
            row += 1
    for i in range(40):
        points.append((row, 5.95 + i * 0.0012, -73.55))
        row += 1
    for _ in range(15):
        points.append((row, 5.96, -73.60))
        row += 1
    for _ in range(40):
        points.append((row, 5.8 + rng.random() * 0.2, -73.7 + rng.random() * 0.2))
        row += 1
    df = spark.createDataFrame(points, "source_row long, latitude double, longitude double")
    got = collect(dbscan(df, eps_km=0.3, min_points=10))
    x, y = diff_rows(got, _brute_dbscan(points, 0.3, 10))
    assert not x and not y, (x[:3], y[:3])


def test_dbscan_across_the_date_line_and_at_the_pole(spark):
    rng = random.Random(5)
    # Made-up positions: around 180 degrees, around the pole, and one outlier near it.
    points = [(i, 10 + rng.gauss(0, 0.001), rng.choice([-180, 180]) * 1.0) for i in range(20)]
    points += [(i, 10 + rng.gauss(0, 0.001), (180 + rng.gauss(0, 0.002) + 180) % 360 - 180) for i in range(20, 80)]
    points += [(i, 90 - abs(rng.gauss(0, 0.002)), rng.uniform(-180, 180)) for i in range(80, 130)]
    points += [(130, 90.0, 0.0), (131, 89.9, 3.0), (132, 5.0, -73.0)]
    df = spark.createDataFrame(points, "source_row long, latitude double, longitude double")
    x, y = diff_rows(collect(dbscan(df, eps_km=0.3, min_points=10)), _brute_dbscan(points, 0.3, 10))
    assert not x and not y, (x[:3], y[:3])


def test_points_near_clusters_across_the_date_line_and_at_the_pole(spark):
    clustered = spark.createDataFrame([(10.0, 180.0, 1), (90.0, 0.0, 2), (10.0, 170.0, 3)], "latitude double, longitude double, cluster_id long")
    # Made-up positions.
    at = [("A", 10.0, -179.995), ("B", 89.995, 120.0), ("C", 10.0, 170.02), ("D", None, 1.0)]
    positions = spark.createDataFrame(at, "vehicle_id string, latitude double, longitude double")
    got = {(r.vehicle_id, r.cluster_id) for r in points_near_clusters(positions, clustered, 1.0).collect()}
    assert got == {("A", 1), ("B", 2)}


def test_one_outlier_does_not_widen_the_search_of_others(spark):
    points = spark.createDataFrame([(5.0, -73.0), (89.9, 0.0)], "latitude double, longitude double")
    grid = Grid(0.15)
    cells = grid.with_neighbours(grid.located(points), 0.3, "latitude", "latitude", "east", "east")
    assert cells.where("latitude = 5.0").count() <= 36


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    rng = random.Random(2)
    values = [rng.random() for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double").repartition(16)
    before = {k: spark.conf.get(k) for k in ("spark.sql.exchange.reuse", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.exchange.reuse", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        got = nearest_rank_quantiles(df, "g", "v", {"q1": 0.25, "q2": 0.5}).first()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    ordered = sorted(values)
    assert (got.q1, got.q2) == (ordered[round(4999 * 0.25)], ordered[2500])


def test_long_chain_of_cells_joins_in_few_rounds(spark):
    """Made-up positions: 600 spots in a row, each next to the following one, numbered at random."""
    order = random.Random(5).sample(range(600), 600)
    spots = spark.createDataFrame([(n, -12.0 + 0.002 * at) for at, n in enumerate(order)], "spot int, latitude double")
    points = spots.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(9)))).selectExpr("spot * 10 + copy AS source_row", "latitude", "-77D AS longitude")
    spark.sparkContext.setJobGroup("chain", "one chain")
    clustered = dbscan(points)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [tuple(r) for r in clustered.groupBy("cluster_id", "is_core").count().collect()] == [(0, True, 6000)]
    assert jobs < 300
