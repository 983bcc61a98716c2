"""Cluster points into compact zones with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, lit, struct

from curbstop.functions.geo import length
from curbstop.sources.scratch import materialize_counting

Centre = tuple[float, float]

MAX_ITERATIONS = 20
CONVERGENCE_TOLERANCE_FT = 50.0


def assign_zones(points: DataFrame, n_zones: int) -> DataFrame:
    """Assign each point to its nearest centre, adding `zone_id`, `center_x` and `center_y`. `x` and `y` must be finite.

    No zone is empty, so there are fewer than `n_zones` only if there are fewer distinct points.
    """
    sites, n_sites = materialize_counting(
        points.groupBy("x", "y").agg(count(lit(1)).alias("weight")), "sites"
    )
    centres: list[Centre] = [(0.0, 0.0)]
    if n_sites > n_zones > 1:
        k_means = KMeans(
            k=n_zones,
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE_FT,
            seed=0,
        )
        model = k_means.fit(
            sites.withColumn("features", array_to_vector(array("x", "y")))
        )
        centres = [(float(x), float(y)) for x, y in model.clusterCenters()]
    if n_sites:
        centres = _replace_empty_zones(sites, centres, min(n_zones, n_sites))
    assigned = points.withColumn("zone", _nearest_centre(centres))
    return assigned.select(
        *points.columns, "zone.zone_id", "zone.center_x", "zone.center_y"
    )


def _nearest_centre(centres: list[Centre]) -> Column:
    return array_min(
        array(
            *(
                struct(
                    length(col("x") - x, col("y") - y).alias("distance"),
                    lit(zone_id).cast("bigint").alias("zone_id"),
                    lit(x).alias("center_x"),
                    lit(y).alias("center_y"),
                )
                for zone_id, (x, y) in enumerate(centres)
            )
        )
    )


def _replace_empty_zones(
    sites: DataFrame, centres: list[Centre], n_zones: int
) -> list[Centre]:
    """Drop any empty clusters left by k-means and replace them by splitting a zone at its farthest point.

    Each iteration collects one row per zone to the driver.
    """
    while True:
        farthest_point = F.max(struct("zone.distance", "x", "y")).alias("outermost")
        assigned = sites.withColumn("zone", _nearest_centre(centres))
        zones = (
            assigned.groupBy("zone.zone_id")
            .agg(count(lit(1)).alias("n_sites"), farthest_point)
            .collect()
        )
        centres = [centres[zone.zone_id] for zone in sorted(zones)]
        if len(centres) == n_zones:
            return centres
        _, x, y = max(zone.outermost for zone in zones if zone.n_sites > 1)
        centres.append((x, y))
