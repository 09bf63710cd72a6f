"""Topic clustering of search queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.operators.cells import train_cells
from askloom.session import materialize


def cluster_topics(searches: DataFrame, n_topics: int = 20) -> DataFrame:
    """Cluster searches into topics. Each must have a valid ``vector`` in the same embedding ``space``.

    Returns each search's ``topic_id``, ``topic_size`` and ``typical_query``, which is the query
    nearest to the topic's centroid. The broadcast side has at most ``n_topics`` rows.
    """
    clusters = train_cells(materialize(searches), lambda _: F.lit(n_topics))
    assignments = clusters.members.withColumnRenamed("cell_id", "topic_id")
    topics = assignments.groupBy("topic_id").agg(
        F.count("*").alias("topic_size"),
        F.min_by("query_text", F.struct("distance", "search_id")).alias(
            "typical_query"
        ),
    )
    return assignments.join(F.broadcast(topics), "topic_id").select(
        "search_id", *topics.columns
    )
