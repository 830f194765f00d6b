"""Customer tiers: k-means clustering on each customer's order count and revenue.

Each iteration of Lloyd's algorithm is one aggregation that returns a row per cluster. Centroids are
initialized from the data's mean and standard deviation, so the tiers are deterministic, whereas MLlib's
random initialization depends on the partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_as_dollars
from tillhouse.reports.sales import get_completed_with_amounts
from tillhouse.workspace import materialize

TIER_COUNT = 3

_FEATURES = ("log_revenue", "log_orders")
_CONVERGENCE_TOLERANCE = 0.005
_MAX_STEPS = 200

# Round centroids to this many decimals so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 12

Point = tuple[float, ...]


def build_purchase_features(orders: DataFrame) -> DataFrame:
    """Compute log1p of each customer's order count and revenue, over completed orders with a positive amount."""
    paid_cents = F.when(F.col("cents") > 0, F.col("cents"))
    return (
        get_completed_with_amounts(orders.filter(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            F.log1p(F.count(paid_cents)).alias("log_orders"),
            F.log1p(sum_as_dollars(paid_cents)).alias("log_revenue"),
        )
        .filter(F.col("log_orders") > 0)
    )


def assign_tiers(features: DataFrame, num_tiers: int = TIER_COUNT) -> DataFrame:
    """Add a zero-based ``tier`` by ascending mean revenue. A tier is empty only with too few distinct points."""
    if num_tiers < 1:
        raise ValueError(f"tiers must be at least 1, not {num_tiers}")
    points = materialize(features, "behaviour")
    centroids, clusters = _fit_kmeans(points, num_tiers)
    ids_by_revenue = [row["cluster"] for row in sorted(clusters, key=_get_centroid)]
    tier = (
        F.array_position(
            F.lit(ids_by_revenue).cast("array<int>"), _nearest_centroid(centroids)
        )
        - 1
    )
    return points.withColumn("tier", tier.cast("int"))


def _fit_kmeans(points: DataFrame, k: int) -> tuple[list[Point], list[Row]]:
    """Iterate until the fraction of reassigned points is within tolerance; return centroids and cluster summaries."""
    centroids = _init_centroids(points, k)
    clusters = _summarize_clusters(points, centroids, centroids)
    for _ in range(_MAX_STEPS):
        means = {row["cluster"]: _get_centroid(row) for row in clusters}
        splittable = [row for row in clusters if row["low"] != row["high"]]
        if len(means) < k and splittable:
            centroids = [
                *means.values(),
                _find_farthest_point(points, list(means.values())),
            ]
            clusters = _summarize_clusters(points, centroids, centroids)
            continue
        new_centroids = [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
        new_clusters = _summarize_clusters(points, new_centroids, centroids)
        if sum(row["moved"] for row in new_clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row["size"] for row in clusters
        ):
            return centroids, clusters
        centroids, clusters = new_centroids, new_clusters
    raise RuntimeError(f"the tiers had not settled after {_MAX_STEPS} steps")


def _init_centroids(points: DataFrame, k: int) -> list[Point]:
    """Place ``k`` centroids along the diagonal through the mean, one standard deviation apart."""
    means, stddevs = points.agg(
        F.array(*[F.zeroifnull(F.avg(name)) for name in _FEATURES]),
        F.array(*[F.zeroifnull(F.stddev_pop(name)) for name in _FEATURES]),
    ).first()
    z_scores = [index - (k - 1) / 2 for index in range(k)]
    return [
        tuple(
            round(mean + z * stddev, _DECIMALS) for mean, stddev in zip(means, stddevs)
        )
        for z in z_scores
    ]


def _summarize_clusters(
    points: DataFrame, centroids: Sequence[Point], prev_centroids: Sequence[Point]
) -> list[Row]:
    """Collect statistics per non-empty cluster, including the number of points reassigned since ``prev_centroids``."""
    return (
        points.withColumn("cluster", _nearest_centroid(centroids))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != _nearest_centroid(prev_centroids)).alias(
                "moved"
            ),
            F.array(*map(F.avg, _FEATURES)).alias("mean"),
            F.array(*map(F.min, _FEATURES)).alias("low"),
            F.array(*map(F.max, _FEATURES)).alias("high"),
        )
        .collect()
    )


def _find_farthest_point(points: DataFrame, centroids: Sequence[Point]) -> Point:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster."""
    distance = F.array_min(_squared_distances(centroids))
    return tuple(points.orderBy(distance.desc(), *_FEATURES).select(*_FEATURES).first())


def _get_centroid(cluster: Row) -> Point:
    return tuple(round(value, _DECIMALS) for value in cluster["mean"])


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return an array column with the squared distance to each centroid."""

    def squared_distance(centroid: Point) -> Column:
        deltas = [F.col(name) - value for name, value in zip(_FEATURES, centroid)]
        return sum(delta * delta for delta in deltas)

    return F.array(*map(squared_distance, centroids))
