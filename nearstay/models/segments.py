"""K-means segmentation of homes by size, reviews and neighborhood."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double
from nearstay.models.price_model import partition_deterministically
from nearstay.models.scaling import SCALED_COLUMNS, assemble_features
from nearstay.session import run_concurrently
from nearstay.sources.workspace import materialize

# A fit has converged when at least this fraction of homes is assigned to the nearest centroid.
SETTLED_SHARE = 0.98

# A run stops once no centroid moves more than the tolerance. Tighter ones are tried only if the fit has not converged.
TOLERANCES = (1e-3, 1e-6, 1e-12)


def with_segments(
    homes: DataFrame, num_segments: int = 8, starts: int = 3
) -> DataFrame:
    """Add each home's k-means `segment` and its `squared_distance` from that segment's centroid.

    K-means can converge to a poor local optimum, so it runs with `starts` seeds and keeps the lowest cost.
    Raises `ArithmeticError` if the fit does not converge.
    """
    homes = materialize(homes)
    row_count = homes.count()
    if not row_count:
        return homes.selectExpr("*", "0 AS segment", "0D AS squared_distance")
    train_df = assemble_features(partition_deterministically(homes, row_count)).select(
        "features"
    )
    for tolerance in TOLERANCES:
        kmeans = partial(
            KMeans,
            k=num_segments,
            maxIter=2**31 - 1,
            tol=tolerance,
            predictionCol="segment",
        )
        models = run_concurrently(
            homes.sparkSession,
            (partial(kmeans(seed=seed).fit, train_df) for seed in range(starts)),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered_df = _with_distances(best_model.transform(assemble_features(homes)))
        if (
            clustered_df.filter("squared_distance <= least_distance").count()
            >= SETTLED_SHARE * row_count
        ):
            return clustered_df.selectExpr(
                *homes.columns, "segment", "squared_distance"
            )
    raise ArithmeticError("The segments did not settle.")


def _with_distances(clustered_df: DataFrame) -> DataFrame:
    """Add each home's squared distances to its assigned centroid and to the nearest centroid."""
    # Safe to collect: there is only one row per segment.
    centroids = (
        clustered_df.groupBy("segment").agg(*map(F.avg, SCALED_COLUMNS)).collect()
    )
    map_entries = (
        f"{segment}, {' + '.join(f'pow({name} - {double(value)}, 2)' for name, value in zip(SCALED_COLUMNS, centroid))}"
        for segment, *centroid in centroids
    )
    return clustered_df.selectExpr(
        "*", f"map({', '.join(map_entries)}) AS distances"
    ).selectExpr(
        "*",
        "distances[segment] AS squared_distance",
        "array_min(map_values(distances)) AS least_distance",
    )
