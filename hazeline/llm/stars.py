"""Connected components using only built-in functions, for nodes of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by the edges ``a``-``b`` with its ``component``, the lowest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every component is a star. Paths shorten geometrically and the edge count never grows. The minimum
    neighbour of a high-degree node is computed by partial aggregation and materialized before it is joined back,
    which lets adaptive query execution split the skewed join.
    """
    links = _materialize_distinct_edges(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    )
    while not _is_star_forest(links):
        joined = links.join(
            _min_neighbours(links).withColumnRenamed("high", "low"), "low", "left"
        )
        links = _materialize_distinct_edges(
            joined.select("high", F.coalesce("lowest", "low").alias("low"))
        )
        minima = _min_neighbours(links)
        links = _materialize_distinct_edges(
            links.join(minima, "high")
            .select("low", "lowest")
            .union(minima)
            .toDF("high", "low")
        )
    return links.toDF("node", "component").union(links.select("low", "low").distinct())


def _materialize_distinct_edges(links: DataFrame) -> DataFrame:
    return materialize(links.filter("high != low").distinct())


def _min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("high").agg(F.min("low").alias("lowest")))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a star's centre or a leaf of exactly one centre."""
    endpoints = links.select("high").union(links.select("low").distinct())
    return endpoints.groupBy("high").count().filter("count > 1").isEmpty()
