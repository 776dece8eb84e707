"""K-means clustering of pickup locations."""

from collections.abc import Sequence
from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, desc, expr, floor, struct

from farehouse.files.scratch import materialize
from farehouse.operators.frames import explode_records, create_local_dataframe
from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.selection import DEFAULT_SEED

Point = tuple[float, float]

# All in degrees: a pickup's maximum offset from the median location, the maximum centroid shift at
# convergence, and the size of the grid cells used to fit the initial centroids.
CITY_RADIUS_DEGREES = 0.5
CONVERGENCE_TOLERANCE = 0.0005
_GRID_CELL_DEGREES = 0.001

_RESULT_SCHEMA = (
    "cluster_id int, centre_lat double, centre_lng double,"
    " pickup_count long, squared_distance double"
)


def cluster_pickups(
    silver_df: DataFrame, num_clusters: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each cluster's centroid, pickup count and sum of squared distances.

    MLlib runs most iterations on at most a million weighted grid cells. The centroids are then
    refined on individual pickups until convergence, which usually takes one pass.
    """
    points = _filter_city_pickups(silver_df)
    centroids = _fit_initial_centroids(points, num_clusters, seed)
    while centroids:
        assigned_df = _assign_clusters(points, centroids)
        stats_df = assigned_df.groupBy("cluster_id").agg(
            struct(avg("lat"), avg("lng")).alias("mean"),
            F.count("*").alias("pickups"),
            F.sum("squared_distance").alias("spread"),
        )
        stats = sorted(stats_df.collect())
        extra_centroids = _find_farthest_points(assigned_df, num_clusters - len(stats))
        if not extra_centroids and all(
            dist(centroids[row.cluster_id], row.mean) <= CONVERGENCE_TOLERANCE
            for row in stats
        ):
            result_rows = [
                (cluster_id, *centroids[row.cluster_id], row.pickups, row.spread)
                for cluster_id, row in enumerate(stats)
            ]
            return create_local_dataframe(
                silver_df.sparkSession, result_rows, _RESULT_SCHEMA
            )
        centroids = [tuple(row.mean) for row in stats] + extra_centroids
    return create_local_dataframe(silver_df.sparkSession, [], _RESULT_SCHEMA)


def _filter_city_pickups(silver_df: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lng`` for pickups near the median location, excluding GPS outliers."""
    points = silver_df.selectExpr("pickup_latitude AS lat", "pickup_longitude AS lng")
    coords_df = points.select(
        explode_records({"axis": axis, "value": points[axis]} for axis in range(2))
    )
    medians_df = exact_quantiles(
        coords_df,
        "value",
        {"median": 0.5},
        ["axis"],
        block_width=_GRID_CELL_DEGREES / 10,
    )
    for row in medians_df.collect():
        points = points.filter(
            F.abs(points[row.axis] - row.median) <= CITY_RADIUS_DEGREES
        )
    return points


def _fit_initial_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[Point]:
    cells_df = materialize(
        points.groupBy(
            floor(col("lat") / _GRID_CELL_DEGREES),
            floor(col("lng") / _GRID_CELL_DEGREES),
        )
        .agg(array(avg("lat"), avg("lng")).alias("mean"), F.count("*").alias("pickups"))
        .select("mean", "pickups")
    )
    first_cells = cells_df.take(num_clusters + 1)
    if len(first_cells) <= num_clusters or num_clusters == 1:
        return [tuple(cell.mean) for cell in first_cells[:num_clusters]]
    kmeans = KMeans(
        k=num_clusters,
        weightCol="pickups",
        seed=seed,
        tol=CONVERGENCE_TOLERANCE / 2,
        maxIter=100,
    )
    model = kmeans.fit(cells_df.withColumn("features", array_to_vector(col("mean"))))
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Assign each point to its nearest centroid, breaking ties by lowest ``cluster_id``."""
    deltas = [(f"(lat - {lat!r}D)", f"(lng - {lng!r}D)") for lat, lng in centroids]
    distances = ", ".join(f"{dlat} * {dlat} + {dlng} * {dlng}" for dlat, dlng in deltas)
    return (
        points.withColumn("distances", expr(f"array({distances})"))
        .withColumn("squared_distance", array_min("distances"))
        .withColumn(
            "cluster_id", expr("array_position(distances, squared_distance) - 1")
        )
    )


def _find_farthest_points(assigned_df: DataFrame, count: int) -> list[Point]:
    """Return up to ``count`` points to seed new clusters, each the farthest from its own centroid.

    Clusters with only one distinct pickup location cannot be split and are skipped.
    """
    if not count:
        return []
    point = struct("lat", "lng")
    splittable_df = (
        assigned_df.groupBy("cluster_id")
        .agg(
            F.max(struct("squared_distance", "lat", "lng")).alias("farthest"),
            (F.min(point) != F.max(point)).alias("divisible"),
        )
        .filter("divisible")
    )
    return [
        row.farthest[1:] for row in splittable_df.orderBy(desc("farthest")).take(count)
    ]
