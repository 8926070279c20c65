"""K-means clustering, initialized and fitted on the full dataset.

Centroids are initialized with k-means|| (Bahmani et al., 2012) and updated until convergence. The
lowest-cost model from several runs is used. If there are fewer distinct points than requested
clusters, fewer clusters are produced.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INIT_ATTEMPTS = 8

# A run has converged once no centroid moves further than this in one iteration.
CONVERGENCE_TOLERANCE = 1e-4

_UNLIMITED_ITERATIONS = 2**31 - 1
_VECTOR_COLUMN = "_vector"


def with_clusters(
    points: DataFrame, feature_columns: list[str], k: int, name: str
) -> DataFrame:
    """Add each point's cluster id in [0, `k`) as column `name`. `points` should be materialized."""
    if k == 1 or points.isEmpty():
        return points.withColumn(name, F.lit(0))
    vectors = points.withColumn(
        _VECTOR_COLUMN, array_to_vector(F.array(*feature_columns))
    )
    k_means = KMeans(
        featuresCol=_VECTOR_COLUMN,
        predictionCol=name,
        k=k,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=_UNLIMITED_ITERATIONS,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    )
    models = (k_means.setSeed(seed).fit(vectors) for seed in range(INIT_ATTEMPTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop(_VECTOR_COLUMN)
