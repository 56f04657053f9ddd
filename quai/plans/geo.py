"""Geographic queries over station points (field 0, 'lat, lon' in degrees)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quai.plans.stations import placed_stations
from quai.sources.tables import STATION_TEXT, cut_lineage, read_table

#: Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_000.0
#: Degrees by which the mean of unchanged points may differ between two runs, as
#: Spark adds partial sums in any order. One point changing cluster moves it further.
CENTRE_AT_REST = 1e-12


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def _cells(df: DataFrame, size_m: float) -> DataFrame:
    """Cell of each point in a grid of ``size_m`` cubes over Earth-centred coordinates.

    Two points within ``size_m`` along the sphere are within ``size_m`` in a
    straight line, so they fall in the same or adjacent cells, at any latitude.
    """
    phi, lam = F.radians("lat"), F.radians("lon")
    xyz = {"_x": F.cos(phi) * F.cos(lam), "_y": F.cos(phi) * F.sin(lam), "_z": F.sin(phi)}
    return df.withColumns({f"c{k}": F.floor(v * F.lit(EARTH_RADIUS_M / size_m)) for k, v in xyz.items()})


def walking_transfers(spark: SparkSession, root: str, radius_m: float = 100.0) -> DataFrame:
    """Pairs of stations of different line codes and zones within ``radius_m`` of each other.

    A grid join: each station is sent to its own cell and the 13 neighbouring
    cells that come after it, so every pair of nearby stations meets exactly
    once (same-cell pairs twice, one of which is dropped); the exact
    distance is then checked and each pair is written in (station_id,
    line_id) order.
    """
    st = placed_stations(read_table(spark, root, STATION_TEXT), ["station_id", "zone_id", "line_id"])
    st = cut_lineage(_cells(st.where(F.col("zone_id") != ""), radius_m))
    offsets = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if (i, j, k) >= (0, 0, 0)]
    shifted = F.explode(F.array(*[F.struct((F.col("c_x") + i).alias("c_x"), (F.col("c_y") + j).alias("c_y"),
                                           (F.col("c_z") + k).alias("c_z"), F.lit((i, j, k) == (0, 0, 0)).alias("own"))
                                  for i, j, k in offsets]))
    a = st.select(F.struct(F.col("station_id").alias("s"), F.col("line_id").alias("l"), F.col("zone_id").alias("z"),
                           "lat", "lon").alias("a"), shifted.alias("cell")).select("a", "cell.*")
    b = st.select(F.struct(F.col("station_id").alias("s"), F.col("line_id").alias("l"), F.col("zone_id").alias("z"),
                           "lat", "lon").alias("b"), "c_x", "c_y", "c_z")
    pairs = a.join(b, ["c_x", "c_y", "c_z"]).where(
        (F.col("a.l") != F.col("b.l")) & (F.col("a.z") != F.col("b.z"))
        & (~F.col("own") | (F.struct("a.s", "a.l") < F.struct("b.s", "b.l"))))
    d = haversine_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    near = pairs.withColumn("distance_m", d).where(F.col("distance_m") <= radius_m).select(
        F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"), "distance_m")
    return near.select(F.col("x.s").alias("station_a"), F.col("x.l").alias("line_a"), F.col("x.z").alias("zone_a"),
                       F.col("y.s").alias("station_b"), F.col("y.l").alias("line_b"), F.col("y.z").alias("zone_b"),
                       "distance_m")


def _assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Nearest centre by squared lat/lon difference, ties to the lower number."""
    square = lambda c: c * c
    d2 = F.array(*[square(F.col("lat") - a) + square(F.col("lon") - o) for a, o in centres])
    return points.withColumn("_d", d2).withColumn(
        "cluster", (F.array_position("_d", F.array_min("_d")) - 1).cast("int")).withColumn(
        "_dist", F.array_min("_d")).drop("_d")


def kmeans_fixed_point(points: DataFrame, k: int, seed: int = 1, max_rounds: int = 500) -> DataFrame:
    """k-means on (lat, lon) run to a Lloyd fixed point with no empty cluster.

    Spark ML's k-means runs until its centres rest. Rounds of assign-to-nearest
    and centre-to-mean then confirm that, or go on until no centre moves by more
    than ``CENTRE_AT_REST``. An emptied cluster is re-seeded at the place farthest
    from its centre, so there must be ``k`` different places. Only the ``k``
    centres come back to the driver each round.
    """
    centres = [(0.0, 0.0)]
    if k > 1:
        vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="_v").transform(points)
        model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=10_000, tol=1e-9).fit(vec)
        centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while len(centres) < k:
        centres.append(centres[-1])
    for _ in range(max_rounds):
        assigned = _assign(points, centres)
        means = {r["cluster"]: (r["lat"], r["lon"]) for r in
                 assigned.groupBy("cluster").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).collect()}
        new = [means.get(i) for i in range(k)]
        empty = [i for i, c in enumerate(new) if c is None]
        if empty:
            places = assigned.select("_dist", "lat", "lon").distinct()
            far = places.orderBy(F.col("_dist").desc(), "lat", "lon").limit(len(empty)).collect()
            for i, r in zip(empty, far):
                new[i] = (r["lat"], r["lon"])
        elif all(abs(x - y) <= CENTRE_AT_REST for c, old in zip(new, centres) for x, y in zip(c, old)):
            return assigned.drop("_dist")
        centres = new
    raise RuntimeError(f"cluster centres still move after {max_rounds} rounds")


def station_clusters(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Stations grouped into ``k`` geographic clusters (fewer when they have fewer places)."""
    st = cut_lineage(placed_stations(read_table(spark, root, STATION_TEXT), ["station_id"]))
    n = st.select("lat", "lon").distinct().count()
    if n == 0:
        return st.select("station_id", "lat", "lon", F.lit(0).alias("cluster"))
    return kmeans_fixed_point(st, min(k, n)).select("station_id", "lat", "lon", "cluster")
