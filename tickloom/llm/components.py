"""Join-based connected components for skewed graphs, where one node may have most of the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tickloom.llm.tables import enable_skew_join
from tickloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root `node` in `links` with its `root`, the smallest id in its component.

    `links` has two id columns, in either order. Edges are directed from the larger id to the
    smaller. In each iteration a node keeps only its smallest parent, links its other parents to
    that one, and moves to its grandparent (pointer jumping), until every component is a star.
    Adjacency lists are never collected: a high-degree node is only a key in partial aggregations
    and in joins that adaptive query execution can split. Each iteration is materialized to the
    shared directory.
    """
    id_cols = links.columns
    edges = links.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = materialize(
        edges.filter("node != parent").withColumn("moved", lit(True)), "links"
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_rewire_edges(edges.drop("moved")), "links")
    return edges.select("node", col("parent").alias("root"))


def _rewire_edges(edges: DataFrame) -> DataFrame:
    min_parents = enable_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )
    grandparents = min_parents.toDF("parent", "grandparent")
    is_min_parent = col("parent") == col("smallest")
    rewired = (
        edges.join(min_parents, "node")
        .join(grandparents, "parent", "left")
        .select(
            when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
            when(is_min_parent, coalesce("grandparent", "parent"))
            .otherwise(col("smallest"))
            .alias("parent"),
            (~is_min_parent | col("grandparent").isNotNull()).alias("moved"),
        )
    )
    return rewired.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
