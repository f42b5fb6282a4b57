"""Density clustering (DBSCAN) of late-delivery positions into coverage gaps.

Definitions: distances are haversine (radius 6371 km); a point's neighbours are the
points within ``eps_km``, itself included; a core point has at least ``min_points``
neighbours; clusters are connected components of core points linked within ``eps_km``;
a non-core point within ``eps_km`` of a core joins the cluster of its nearest core (ties to
the smaller cluster id). A cluster's id is the smallest ``source_row`` of its cores.

Plan, chosen so that no step emits all pairs of a dense group:

1. Equal positions collapse into weighted *sites*.
2. Sites fall into grid *cells* of about ``eps/2`` km (see :class:`Grid`), so two sites of
   one cell are always within eps.
   A cell of total weight >= ``min_points`` therefore holds only core points, with no
   distance computed at all.
3. Sites of the remaining *sparse* cells (fewer than ``min_points`` points each) are
   compared with the sites of the neighbouring cells. Every compared pair has a sparse
   side, so the work grows linearly with the data.
4. Core cells are the nodes of a graph (all cores in a cell are linked). Two neighbouring
   core cells are linked if some pair of their cores is within eps. One core of each cell is
   compared first, which links most cells of a dense area.
5. Only neighbouring cells that are still in different components are looked at closely. Their
   cores are summarised per sub-cell (side ``eps/16``, eight per cell side) by a bounding box:
   sub-cell pairs whose largest possible distance is within eps link their components outright,
   pairs whose smallest possible distance exceeds eps are dropped, and only the remaining
   sub-cell pairs are checked site by site.
6. Non-core sites pick their nearest core among the pairs of step 3.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetspark.operators.components import connected_components
from fleetspark.session import ensure_checkpoint_dir

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0
# Slack on distance bounds computed in a local plane; far above the planar error at
# sub-kilometre scales, far below any distance that matters.
BOUND_MARGIN_KM = 1e-3
SUBCELLS = 8
# Nearer to a pole than this, a local plane is no measure of distances.
PLANAR_BELOW_LATITUDE = 80.0


@dataclass(frozen=True)
class Grid:
    """Cells of about ``side_km`` on the globe: rows of equal height, each cut into as many
    cells as its widest parallel holds, counted eastwards from -180 degrees.

    Rows near a pole have few cells, and the last cell of a row borders on its first.
    """

    side_km: float

    @property
    def height(self) -> float:
        return self.side_km / KM_PER_DEGREE

    def cells_in(self, row: Column) -> Column:
        """Number of cells in a row; none is wider than ``side_km``."""
        widest = F.least(F.abs(row), F.abs(row + 1)) * self.height
        around = 360.0 * KM_PER_DEGREE * F.cos(F.radians(F.least(widest, F.lit(90.0))))
        return F.greatest(F.lit(1), F.ceil(around / self.side_km)).cast("long")

    def located(self, points: DataFrame) -> DataFrame:
        """Add the cell (``ci``, ``cj``) and ``east``, the longitude from -180 degrees on."""
        return (
            points.withColumn("east", F.pmod(F.col("longitude") + 180.0, F.lit(360.0)))
            .withColumn("ci", F.floor(F.col("latitude") / self.height))
            .withColumn("cj", F.pmod(F.floor(F.col("east") * self.cells_in(F.col("ci")) / 360.0), self.cells_in(F.col("ci"))))
        )

    def with_neighbours(self, areas: DataFrame, within_km: float, south: str, north: str, west: str, east: str) -> DataFrame:
        """Repeat each row for every cell (``ni``, ``nj``) that holds points within reach of
        the area between the given columns (``west`` and ``east`` count from -180 degrees)."""
        reach = within_km / KM_PER_DEGREE * 1.0001
        furthest = F.greatest(F.abs(south), F.abs(north))
        # How far the circle around a point stretches in longitude; round a pole, everywhere.
        stretch = F.when(furthest + reach >= 90.0, F.lit(360.0)).otherwise(
            F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(furthest)))))
        )
        rows = F.sequence(F.floor((F.col(south) - reach) / self.height), F.floor((F.col(north) + reach) / self.height))
        by_row = areas.withColumn("_stretch", stretch).withColumn("ni", F.explode(rows)).withColumn("_cells", self.cells_in(F.col("ni")))
        first = F.floor((F.col(west) - F.col("_stretch")) * F.col("_cells") / 360.0)
        last = F.floor((F.col(east) + F.col("_stretch")) * F.col("_cells") / 360.0)
        # A range that goes all round the row names each of its cells once.
        last = F.least(last, first + F.col("_cells") - 1)
        return by_row.withColumn("_nj", F.explode(F.sequence(first, last))).withColumn("nj", F.pmod("_nj", "_cells")).drop("_stretch", "_cells", "_nj")


def _planar(lat: F.Column, lon: F.Column, ref_lat: F.Column):
    """Local plane coordinates in km around ``ref_lat``."""
    return lat * KM_PER_DEGREE, lon * KM_PER_DEGREE * F.cos(F.radians(ref_lat))


def _with_component(rows: DataFrame, components: DataFrame, node: str, name: str) -> DataFrame:
    """Add the component of ``node``, which is the node itself where nothing is linked to it."""
    found = components.select(F.col("node").alias(node), F.col("component").alias("_found"))
    return rows.join(found, node, "left").withColumn(name, F.coalesce("_found", node)).drop("_found")


def dbscan(points: DataFrame, eps_km: float = 0.3, min_points: int = 10) -> DataFrame:
    """Cluster ``points`` (source_row, latitude, longitude); one row per clustered point:
    source_row, latitude, longitude, cluster_id, is_core."""
    sites = points.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("weight"), F.min("source_row").alias("first_row")
    )
    grid = Grid(eps_km / 2.0)
    ensure_checkpoint_dir(points.sparkSession)
    sites = grid.located(sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())).checkpoint()

    cells = sites.groupBy("ci", "cj").agg(F.sum("weight").alias("cell_weight"))
    dense = cells.where(F.col("cell_weight") >= min_points).select("ci", "cj", F.lit(True).alias("dense"))
    sites = sites.join(dense, ["ci", "cj"], "left").withColumn("dense", F.coalesce("dense", F.lit(False)))

    # Step 3: pairs with a sparse-cell site on the left, any site within eps on the right.
    sparse = sites.where(~F.col("dense"))
    left = grid.with_neighbours(
        sparse.select(F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"), "east"),
        eps_km, "a_lat", "a_lat", "east", "east",
    )
    right = sites.select(
        F.col("ci").alias("ni"), F.col("cj").alias("nj"),
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), "weight",
    )
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    near = (
        left.join(right, ["ni", "nj"])
        .withColumn("d", dist)
        .where(F.col("d") <= eps_km)
        .select("a_lat", "a_lon", "b_lat", "b_lon", "weight", "d")
    )
    sparse_counts = near.groupBy("a_lat", "a_lon").agg(F.sum("weight").alias("neighbours"))
    sites = sites.join(
        sparse_counts,
        (sites["latitude"] == sparse_counts["a_lat"]) & (sites["longitude"] == sparse_counts["a_lon"]),
        "left",
    ).withColumn(
        "is_core", F.col("dense") | (F.coalesce(F.col("neighbours"), F.lit(0)) >= min_points)
    ).drop("a_lat", "a_lon", "neighbours").checkpoint()
    near = near.checkpoint()
    cores = sites.where("is_core")

    # Step 4: core cells and the links between them.
    node = F.concat_ws(":", F.col("ci").cast("string"), F.col("cj").cast("string"))
    cells = cores.groupBy("ci", "cj").agg(
        F.min("first_row").alias("label"), F.min(F.struct("latitude", "longitude")).alias("any"),
        F.min("latitude").alias("lat0"), F.max("latitude").alias("lat1"),
        F.min("east").alias("lon0"), F.max("east").alias("lon1"),
    ).withColumn("node", node).checkpoint()
    near_cells = (
        grid.with_neighbours(cells.select("node", "any", "lat0", "lat1", "lon0", "lon1"), eps_km, "lat0", "lat1", "lon0", "lon1")
        .join(cells.select(F.col("ci").alias("ni"), F.col("cj").alias("nj"), F.col("node").alias("other"), F.col("any").alias("_any")), ["ni", "nj"])
        .where(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"),
            (haversine_km(F.col("any.latitude"), F.col("any.longitude"), F.col("_any.latitude"), F.col("_any.longitude")) <= eps_km).alias("linked"),
        )
        .groupBy("a", "b").agg(F.max("linked").alias("linked")).checkpoint()
    )
    components = connected_components(near_cells.where("linked").select("a", "b"))

    # Neighbouring cells still apart: compare their sub-cells, then the sites of those in doubt.
    apart = _with_component(_with_component(near_cells.where(~F.col("linked")), components, "a", "part_a"), components, "b", "part_b")
    apart = apart.where(F.col("part_a") != F.col("part_b")).select("a", "b", "part_a", "part_b").checkpoint()
    sub = (
        cores.withColumn("node", node)
        .join(apart.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
        .withColumn("si", F.floor(F.col("latitude") / (grid.height / SUBCELLS)))
        .withColumn("sj", F.floor(F.col("east") * grid.cells_in(F.col("ci")) * SUBCELLS / 360.0))
        .select("node", "si", "sj", "latitude", "longitude", "east").checkpoint()
    )
    boxes = sub.groupBy("node", "si", "sj").agg(
        F.min("latitude").alias("lat0"), F.max("latitude").alias("lat1"),
        F.min("east").alias("lon0"), F.max("east").alias("lon1"),
    )
    other_boxes = boxes.select(
        F.col("node").alias("b"), F.col("si").alias("bsi"), F.col("sj").alias("bsj"),
        F.col("lat0").alias("blat0"), F.col("lat1").alias("blat1"),
        F.col("lon0").alias("blon0"), F.col("lon1").alias("blon1"),
    )
    pairs = apart.join(boxes.withColumnRenamed("node", "a"), "a").join(other_boxes, "b")
    # Boxes on both sides of 180 degrees are laid next to each other.
    turn = 360.0 * F.round((F.col("lon0") - F.col("blon0")) / 360.0)
    pairs = pairs.withColumn("_turn", turn).withColumn("blon0", F.col("blon0") + F.col("_turn")).withColumn("blon1", F.col("blon1") + F.col("_turn"))
    flat = F.greatest(F.abs("lat0"), F.abs("lat1")) < PLANAR_BELOW_LATITUDE
    ref = (F.col("lat0") + F.col("blat1")) / 2
    y0, x0 = _planar(F.col("lat0"), F.col("lon0"), ref)
    y1, x1 = _planar(F.col("lat1"), F.col("lon1"), ref)
    by0, bx0 = _planar(F.col("blat0"), F.col("blon0"), ref)
    by1, bx1 = _planar(F.col("blat1"), F.col("blon1"), ref)
    gap_y = F.greatest(F.lit(0.0), by0 - y1, y0 - by1)
    gap_x = F.greatest(F.lit(0.0), bx0 - x1, x0 - bx1)
    span_y = F.greatest(by1 - y0, y1 - by0)
    span_x = F.greatest(bx1 - x0, x1 - bx0)
    bounded = pairs.select(
        "a", "b", "part_a", "part_b", "si", "sj", "bsi", "bsj",
        F.when(flat, F.sqrt(gap_y * gap_y + gap_x * gap_x)).otherwise(0.0).alias("lo"),
        F.when(flat, F.sqrt(span_y * span_y + span_x * span_x)).otherwise(float("inf")).alias("hi"),
    ).where(F.col("lo") <= eps_km + BOUND_MARGIN_KM).checkpoint()
    sure = F.col("hi") <= eps_km - BOUND_MARGIN_KM
    sa = sub.select(F.col("node").alias("a"), "si", "sj", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    sb = sub.select(
        F.col("node").alias("b"), F.col("si").alias("bsi"), F.col("sj").alias("bsj"),
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
    )
    checked = bounded.where(~sure).join(sa, ["a", "si", "sj"]).join(sb, ["b", "bsi", "bsj"]).where(dist <= eps_km)
    joined = connected_components(
        bounded.where(sure).select("part_a", "part_b").unionByName(checked.select("part_a", "part_b")).toDF("a", "b")
    )
    parts = _with_component(_with_component(cells.select("node", "label"), components, "node", "part"), joined, "part", "whole").checkpoint()
    smallest = parts.groupBy("whole").agg(F.min("label").alias("cluster_id"))

    cluster_of_cell = parts.join(smallest, "whole").select(F.col("node").alias("_cell"), "cluster_id")
    core_sites = cores.withColumn("_cell", node).join(cluster_of_cell, "_cell").select(
        "latitude", "longitude", "cluster_id", F.lit(True).alias("is_core")
    )

    # Step 6: non-core sites join the cluster of their nearest core.
    core_keys = core_sites.select(
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), "cluster_id"
    )
    noncore = sites.where(~F.col("is_core")).select(
        F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon")
    )
    border = (
        near.join(noncore, ["a_lat", "a_lon"], "left_semi")
        .join(core_keys, ["b_lat", "b_lon"])
        .groupBy("a_lat", "a_lon")
        .agg(F.min(F.struct("d", "cluster_id")).alias("_best"))
        .select(
            F.col("a_lat").alias("latitude"), F.col("a_lon").alias("longitude"),
            F.col("_best.cluster_id").alias("cluster_id"), F.lit(False).alias("is_core"),
        )
    )
    labelled_sites = core_sites.unionByName(border).checkpoint()
    return points.join(labelled_sites, ["latitude", "longitude"]).select(
        "source_row", "latitude", "longitude", "cluster_id", "is_core"
    )


def points_near_clusters(
    positions: DataFrame, clustered: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """(vehicle_id, cluster_id, distance_km): smallest distance from each position to each
    cluster within ``radius_km``. Positions meet cluster points through a grid join on
    cells of side ``radius_km``, so only nearby pairs are compared."""
    grid = Grid(radius_km)
    pts = grid.located(clustered.select("latitude", "longitude", "cluster_id").distinct()).select(
        F.col("ci").alias("ni"), F.col("cj").alias("nj"),
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), "cluster_id",
    )
    known = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    vehicles = grid.with_neighbours(grid.located(known), radius_km, "latitude", "latitude", "east", "east")
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("b_lat"), F.col("b_lon"))
    return (
        vehicles.join(pts, ["ni", "nj"])
        .withColumn("distance_km", d)
        .where(F.col("distance_km") <= radius_km)
        .groupBy("vehicle_id", "cluster_id")
        .agg(F.min("distance_km").alias("distance_km"))
    )
