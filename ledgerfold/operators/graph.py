"""Connected components and nearest origins in an undirected graph.

Edges are rows with the columns ``a`` and ``b``, both text or both numbers. Every iteration is
written to the shared folder, so plans stay short and a lost executor costs only its running tasks.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    row_number,
    struct,
    xxhash64,
)

from ledgerfold.operators import graph_tasks
from ledgerfold.operators.frames import union_by_name
from ledgerfold.operators.skew import (
    find_hot_keys,
    salted_join_with_hot_keys,
    salted_join,
)
from ledgerfold.workspace import materialize

# The task functions travel with the job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)

# A node with at most this many neighbours can be bypassed with no more shortcuts than it has links.
_THIN_DEGREE = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Each ``node`` of ``edges`` with its ``component``, named after one of its nodes.

    Every task contracts its share of the edges to their roots. A node that got different roots in
    different tasks links these roots, and those links are the next, smaller graph. Roots are chosen
    by a hash that changes each time, so even a long chain needs only logarithmically many levels.
    """
    levels, edge_count = [], edges.count()
    while edge_count or not levels:
        level = materialize(_contract(edges, edge_count, seed=len(levels)))
        levels.append(level.select("node", "component"))
        linked_roots = level.selectExpr("component AS a", "explode(roots) AS b").where(
            "a != b"
        )
        edges = linked_roots.distinct()
        edge_count = linked_roots.count()

    components = levels.pop()
    for level in reversed(levels):
        merged_into = components.toDF("component", "merged_into")
        components = salted_join(
            level, merged_into, ["component"], "node", "left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return components


def _contract(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Each node with the ``roots`` it got, one per portion of edges, and the smallest of them."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranks = {f"{end}_rank": xxhash64(lit(seed), end) for end in "ab"}
    return (
        _symmetrize_edges(edges)
        # This brings a node's neighbours together, but splits those of a hub over several tasks.
        .hint("rebalance", "a")
        # The more edges a task sees, the more it contracts. So each is given about a full portion.
        .coalesce(2 * edge_count // graph_tasks.EDGES_AT_ONCE + 1)
        # A task that has to be run again then cuts the same portions, and finds the same roots.
        .sortWithinPartitions("a", "b")
        .withColumns(ranks)
        .mapInArrow(graph_tasks.find_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(F.min("root").alias("component"), collect_set("root").alias("roots"))
    )


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Each reachable ``node`` with its ``distance`` from the nearest origin, and that ``origin``.

    ``origins`` gives some nodes an ``origin`` of any sortable type; of equally near ones the
    smallest wins. Each step passes the improved routes on, and also bypasses a share of the nodes
    with few neighbours. Chains and trees thus take logarithmically many steps instead of one per
    link. The bypassed nodes get their routes afterwards, in reverse order.
    """
    links = materialize(
        _symmetrize_edges(edges.where("a != b")).distinct().withColumn("length", lit(1))
    )
    starts = origins.groupBy("node").agg(F.min("origin").alias("origin"))
    routes = materialize(starts.selectExpr("*", "0 AS distance", "true AS is_improved"))
    hubs, bypassed = find_hot_keys(links, ["a"]), []
    while not (links.isEmpty() or routes.where("is_improved").isEmpty()):
        links, removed = _bypass_thin_nodes(links, seed=len(bypassed))
        routes = _propagate_routes(
            routes, routes.where("is_improved"), union_by_name([links, removed]), hubs
        )
        bypassed.append(removed)
    for removed in reversed(bypassed):
        routes = _propagate_routes(
            routes, routes, removed.selectExpr("b AS a", "a AS b", "length"), hubs
        )
    return routes.select("node", "distance", "origin")


def _bypass_thin_nodes(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """The links with shortcuts in place of some thin nodes, and the links that led from those."""
    # Every task keeps only the first few links of a node before they are shuffled, so a hub costs
    # no more than any other node.
    of_node = Window.partitionBy("a")
    own = (
        links.withColumn("place", row_number().over(of_node.orderBy("b")))
        .where(col("place") <= _THIN_DEGREE + 1)
        .withColumn("degree", count("*").over(of_node))
        .where(col("degree") <= _THIN_DEGREE)
        .select("a", "b", "length")
    )
    # Of two thin neighbours only one may go at a time; a hash decides which.
    yields = xxhash64(lit(seed), "b") >= xxhash64(lit(seed), "a")
    waiting = own.where(yields).select(col("b").alias("a")).distinct()
    removed = materialize(own.join(waiting, "a", "left_anti"))
    shortcuts = (
        removed.alias("one")
        .join(removed.alias("other"), "a")
        .where("one.b != other.b")
        .selectExpr("one.b AS a", "other.b AS b", "one.length + other.length AS length")
    )
    kept = links.join(_symmetrize_edges(removed), ["a", "b"], "left_anti")
    shortest = (
        union_by_name([kept, shortcuts])
        .groupBy("a", "b")
        .agg(F.min("length").alias("length"))
    )
    return materialize(shortest), removed


def _propagate_routes(
    routes: DataFrame, senders: DataFrame, links: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Each node's best route after ``senders`` have offered theirs along ``links``."""
    offers = salted_join_with_hot_keys(
        links, senders.withColumnRenamed("node", "a"), hubs, "b"
    ).selectExpr(
        "b AS node", "distance + length AS distance", "origin", "true AS is_improved"
    )
    best = F.min(struct("distance", "origin", "is_improved")).alias("best")
    candidates = union_by_name([routes.withColumn("is_improved", lit(False)), offers])
    return materialize(candidates.groupBy("node").agg(best).select("node", "best.*"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
