"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.window import Window

from rosterflow.operators.joins import salt_bucket
from rosterflow.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with a ``component``, identified by one of its nodes.

    Each iteration maps every node to its lowest-ranked neighbour or itself, then drops self-loops.
    This removes a steady fraction of the graph regardless of topology, so long chains converge in a
    logarithmic number of shrinking iterations. Each iteration is materialized to shared storage. A
    node's edges are salted by the opposite endpoint to spread high-degree nodes over many tasks.
    """
    edges = materialize(edges)
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges, len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = _deduplicate_salted_nodes(mappings.pop()).select("node", "component")
    for mapping in reversed(mappings):
        labels = _follow(mapping, labels)
    return materialize(labels)


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to its representative, with one row per distinct ``salt`` of the node and its neighbours."""
    # Natural ordering collapses a star centred on its smallest node in one iteration. Later iterations
    # use hash ordering, since a chain of ascending ids would otherwise shrink by only one node each time.
    rank = xxhash64(lit(iteration), "other") if iteration else lit(0)
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
        .groupBy("node", salt_bucket("other").alias("salt"))
        .agg(F.min(struct(rank, "other")).alias("first"))
        .select(
            "node",
            "salt",
            F.min("first").over(Window.partitionBy("node"))["other"].alias("component"),
        )
    )


def _deduplicate_salted_nodes(mapping: DataFrame) -> DataFrame:
    return mapping.filter(col("salt") == salt_bucket("node"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.select(
            "a", "b", salt_bucket("b").alias("a_salt"), salt_bucket("a").alias("b_salt")
        )
        .join(mapping.toDF("a", "a_salt", "new_a"), ["a", "a_salt"])
        .join(mapping.toDF("b", "b_salt", "new_b"), ["b", "b_salt"])
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _follow(mapping: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Propagate component labels from an iteration's representatives back to the nodes mapped to them."""
    salted_labels = (
        mapping.select("node", "salt")
        .join(next_labels, "node")
        .toDF("component", "salt", "final")
    )
    return (
        _deduplicate_salted_nodes(mapping)
        .join(salted_labels, ["component", "salt"], "left")
        .selectExpr("node", "coalesce(final, component) AS component")
    )
