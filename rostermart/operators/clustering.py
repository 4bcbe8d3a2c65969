"""K-means clustering that is deterministic for a given input and seed."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from rostermart.session import run_concurrently
from rostermart.sources.scratch import materialize

DEFAULT_PARTITIONS = 4
NUM_KMEANS_RUNS = 3


def cluster(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    seed: int,
    output_col: str,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Add a zero-based cluster id as `output_col`, using the lowest-cost of several k-means runs.

    Centroid initialization samples each partition in row order. The distinct points are therefore
    repartitioned and sorted by value, so their layout is independent of input partitioning and size.
    """
    df = materialize(df, "points")
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    feature_vector = array_to_vector(array(*feature_cols))
    points_df = (
        df.groupBy(*feature_cols)
        .count()
        .repartition(num_partitions, *feature_cols)
        .sortWithinPartitions(*feature_cols)
        .withColumn("_point", feature_vector)
        .persist()
    )
    estimators = (
        KMeans(
            featuresCol="_point",
            weightCol="count",
            predictionCol=output_col,
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=200,
            tol=1e-6,
            seed=seed * NUM_KMEANS_RUNS + run_index,
        )
        for run_index in range(NUM_KMEANS_RUNS)
    )
    try:
        models = run_concurrently(
            df.sparkSession,
            *(partial(estimator.fit, points_df) for estimator in estimators),
        )
    finally:
        points_df.unpersist()
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    return best_model.transform(df.withColumn("_point", feature_vector)).drop("_point")
