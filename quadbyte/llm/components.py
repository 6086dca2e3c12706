"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadbyte.parallel.joins import LookupTable
from quadbyte.workspace import materialize_with_metrics, release_unused_resources


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``doc_id, class_id`` for every node except the smallest in each component.

    ``input_edges`` has two id columns; self-loops, duplicates and edges with a null are ignored.
    In each iteration, every node picks its smallest neighbor as its parent, that edge is shortcut
    to the grandparent, and all other edges move to their endpoints' parents (Liu and Tarjan, 2019).
    The edge count never grows, paths halve, and each component ends as a star on its smallest id.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    next_edges = input_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges, (num_changed,) = materialize_with_metrics(next_edges, F.count("*"))
    while num_changed:
        release_unused_resources(input_edges.sparkSession)
        parent_df = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        parents = LookupTable(parent_df, ["node"])
        joined = parents.join_to(
            edges.select("high", "low", F.col("high").alias("node"))
        )
        joined = joined.select(
            "high", "low", F.col("parent").alias("own"), F.col("low").alias("node")
        )
        joined = parents.join_to(joined, "left")

        src = F.when(F.col("low") == F.col("own"), F.col("high")).otherwise(
            F.col("own")
        )
        dst = F.coalesce("parent", "low")
        changed = (src != F.col("high")) | (dst != F.col("low"))
        next_edges = joined.filter(src != dst).groupBy(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        next_edges = next_edges.agg(F.bool_or(changed).alias("changed"))
        edges, (num_changed,) = materialize_with_metrics(
            next_edges, F.count_if("changed")
        )
    return edges.select(F.col("high").alias("doc_id"), F.col("low").alias("class_id"))
