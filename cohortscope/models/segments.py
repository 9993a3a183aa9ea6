"""K-means patient segmentation by age, body mass index and blood pressure.

Training runs on deduplicated points, each weighted by its record count.
"""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.labels import decode
from cohortscope.models.features import Scaling, complete_cases
from cohortscope.operators.counts import tally
from cohortscope.runtime import limit_task_size, cached, materialize
from cohortscope.sources.output import OutputFolder

SEGMENT_FEATURES = ("age_years", "bmi", "ap_hi", "ap_lo")
# Convergence tolerance for centroid movement, in standard deviations.
TOLERANCE = 0.01


def find_segments(
    prepared: DataFrame,
    output_dir: str | None = None,
    n_segments: int = 5,
    seed: int = 1,
) -> OutputFolder:
    """Cluster the records with valid measurements. Segment 0 is the largest.

    Commits `members` (segment assignments) and `profiles` (sizes, and means in original units).
    """
    output = OutputFolder(prepared.sparkSession, output_dir)
    valid_df = complete_cases(prepared, ["row_pos"], SEGMENT_FEATURES)
    # MLlib caches over 100 bytes per point, and each task scans all its points every iteration.
    with limit_task_size(prepared), cached(valid_df) as points:
        clustered = _assign_clusters(points, n_segments, seed)
        profiles = materialize(_cluster_profiles(clustered))
        sorted_profiles = sorted(
            profiles.collect(), key=lambda row: (-row.n, row.cluster)
        )
        segment_ids = {
            row.cluster: rank for rank, row in enumerate(sorted_profiles)
        } or {0: 0}
        segment = decode(F.col("cluster"), segment_ids).alias("segment")
        output.publish(
            members=clustered.select("row_pos", segment),
            profiles=profiles.select(segment, "n", *SEGMENT_FEATURES),
        )
    return output


def _assign_clusters(points: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    scaling = Scaling.fit(points, SEGMENT_FEATURES)
    if not any(scaling.deviations.values()):
        return points.withColumn("cluster", F.lit(0))
    vector = scaling.vector(SEGMENT_FEATURES)
    # MLlib's block solver fails when there are fewer points than clusters.
    k_means = KMeans(k=n_clusters, tol=TOLERANCE, maxIter=100, seed=seed, solver="row")
    k_means.setWeightCol("count").setPredictionCol("cluster")
    model = k_means.fit(tally(points, SEGMENT_FEATURES).withColumn("features", vector))
    return model.transform(points.withColumn("features", vector))


def _cluster_profiles(clustered: DataFrame) -> DataFrame:
    means = (F.avg(name).alias(name) for name in SEGMENT_FEATURES)
    return clustered.groupBy("cluster").agg(F.count("*").alias("n"), *means)
