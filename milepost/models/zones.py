"""Cluster violation locations into patrol zones with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    inline,
    lit,
    struct,
)

from milepost.functions.geo import position
from milepost.scratch import materialize

Point = tuple[float, float]


def learn_zones(
    violations_df: DataFrame, num_zones: int = 12, seed: int = 0
) -> DataFrame:
    """Return zone centroids, numbered west to east, with the count of violations nearest to each.

    Fewer than ``num_zones`` zones are returned only if there are fewer distinct locations.
    """
    locations = violations_df.select(inline(array(position()))).dropna()
    locations = materialize(
        locations.groupBy("x", "y").agg(count("*").alias("violations"))
    )
    centroids = sorted(_fit_centroids(locations, num_zones, seed))

    centroid_array = array(*[struct(lit(x), lit(y)) for x, y in centroids])
    centroid_array = centroid_array.cast(
        "array<struct<centre_longitude:double,centre_latitude:double>>"
    )
    zones = violations_df.sparkSession.tvf.posexplode(centroid_array)
    zones = zones.select((col("pos") + 1).alias("zone"), "col.*")

    distances = locations.withColumn("distances", _squared_distances(centroids))
    nearest = array_position("distances", array_min("distances")).cast("int")
    counts = distances.groupBy(nearest.alias("zone")).agg(
        F.sum("violations").alias("violations")
    )
    return zones.join(counts, "zone", "left").fillna({"violations": 0})


def _fit_centroids(locations: DataFrame, num_zones: int, seed: int) -> list[Point]:
    first_rows = locations.head(num_zones + 1)
    if len(first_rows) <= num_zones:
        return [(row.x, row.y) for row in first_rows]
    features_df = locations.withColumn("features", array_to_vector(array("x", "y")))
    kmeans = KMeans(
        k=num_zones, seed=seed, weightCol="violations", maxIter=100, tol=1e-6
    )
    centroids = kmeans.fit(features_df).clusterCenters()
    if len(centroids) < num_zones:
        # Distant outliers can exhaust the k-means|| init steps before enough centroids are found.
        centroids = kmeans.setInitSteps(num_zones).fit(features_df).clusterCenters()
    return [(float(x), float(y)) for x, y in centroids]


def _squared_distances(centroids: list[Point]) -> Column:
    distances = [(col("x") - x) ** 2 + (col("y") - y) ** 2 for x, y in centroids]
    return array(*distances).cast("array<double>")
