"""Cluster questions into themes by their embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.vectors import distance
from spendmill.operators.neighbors import unit_vectors
from spendmill.sources.scratch import materialize


def cluster_questions(
    questions: DataFrame, num_clusters: int = 24, seed: int = 0
) -> DataFrame:
    """Run k-means on the valid, normalized embeddings and return cluster_id, distance to centroid and cluster_size."""
    vectors = materialize(unit_vectors(questions, "question_id")).withColumn(
        "features", array_to_vector("vector")
    )
    if vectors.isEmpty():
        assignments = vectors.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
        )
        assignments = k_means.fit(vectors).transform(vectors)

    # The model's centroids lag its final assignments by one iteration, so recompute them from the members.
    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        F.count("*").alias("cluster_size"),
    )
    # There is only one centroid per cluster, so the table is small enough to broadcast.
    members = assignments.join(F.broadcast(centroids), "cluster_id")
    centroid_distance = distance(F.col("vector"), F.col("centre"))
    return members.select(
        "question_id", "cluster_id", centroid_distance.alias("distance"), "cluster_size"
    )
