"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame

from millwatch.operators.frames import aggregate, broadcast_if_small, explode_cases
from millwatch.storage.scratch import Stage, materialize, staging_area

_EDGE_DIRECTIONS = [{"node": "high", "other": "low"}, {"node": "low", "other": "high"}]


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    node_stats = aggregate(
        explode_cases(edges, [], _EDGE_DIRECTIONS),
        ["node"],
        lowest="min(other)",
        degree="count(*)",
    )
    return node_stats.where("lowest < node AND degree > 1").count() == 0


def _find_min_neighbours(edges: DataFrame, join_key: str, stage: Stage) -> DataFrame:
    """Return the minimum neighbour of each `high` node.

    The result is staged because Spark cannot split skewed join keys when the join reads directly
    from an aggregate.
    """
    return broadcast_if_small(
        stage(aggregate(edges, ["high"], root="min(low)").toDF(join_key, "root"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root` (the minimum id). Root nodes are omitted.

    `edges` has two id columns. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so long chains converge in few
    iterations. Each step is a partial aggregate and a join, so nodes of any degree are supported.
    """
    non_loop_edges = edges.toDF("a", "b").where("a <> b")
    with staging_area(edges.sparkSession) as stage:
        edges = stage(
            non_loop_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        )
        while not _has_converged(edges):
            large_star = edges.join(
                _find_min_neighbours(edges, "low", stage), "low", "left"
            ).selectExpr("high", "coalesce(root, low) AS low")
            small_star = large_star.join(
                _find_min_neighbours(large_star, "high", stage), "high"
            ).selectExpr("if(low = root, high, low) AS high", "root AS low")
            edges = stage(small_star.distinct())
        return materialize(edges.toDF("node", "root"))
