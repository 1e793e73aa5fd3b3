"""Graph algorithms that run to completion regardless of path length or node degree.

Each iteration is materialized to shared storage, which truncates lineage and limits
recomputation after an executor failure to the current iteration.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from txnwatch.functions.columns import explode_structs, record
from txnwatch.primitives.lanes import SaltedRows, join_group_summary, salt_bitmask
from txnwatch.session import cached
from txnwatch.storage import materialize, create_temp_directory


@contextmanager
def prepared_links(links: DataFrame) -> Iterator[SaltedRows]:
    """Salt, partition, sort and cache ``(node, target)`` edges for repeated joins on ``node``."""
    materialized = materialize(links)
    salted = SaltedRows(materialized, "node", by="target")
    partitioned = salted.rows.repartition(
        max(materialized.rdd.getNumPartitions(), 1), *salted.address
    )
    with cached(partitioned.sortWithinPartitions(*salted.address)) as salted.rows:
        yield salted


class TraversalSteps:
    """The materialized results of each traversal step, partitioned by ``hops`` starting at 0."""

    def __init__(self, first: DataFrame):
        self._reader = first.sparkSession.read.schema(first.schema)
        self._folder = create_temp_directory(first.sparkSession, "steps")
        self._hops = count()
        self.add(first)

    def add(self, df: DataFrame) -> None:
        path = f"{self._folder}/hops={next(self._hops)}"
        df.write.parquet(path)
        self.last = self._reader.parquet(path)

    @property
    def all(self) -> DataFrame:
        return self._reader.parquet(self._folder)


def breadth_first_search(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(node, origin, hops)`` for every node reachable from ``start_nodes``.

    ``start_nodes`` must hold distinct ``(node, origin)`` rows. Each node is assigned to its
    nearest origin, with ties broken by the smallest origin.
    """
    steps = TraversalSteps(start_nodes)
    with prepared_links(links) as salted_edges:
        while not steps.last.isEmpty():
            neighbors = (
                salted_edges.join(steps.last)
                .groupBy(col("target").alias("node"))
                .agg(F.min("origin").alias("origin"))
            )
            steps.add(neighbors.join(steps.all, "node", "left_anti"))
    return steps.all


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the node or neighbor with the lowest seeded hash."""

    def sort_key(node_col: str) -> Column:
        return record(draw=xxhash64(node_col, lit(seed)), node=col(node_col))

    symmetric_edges = explode_structs(
        record(node=col(src_col), other=col(dst_col))
        for src_col, dst_col in (("a", "b"), ("b", "a"))
    )
    leader = F.min(least(sort_key("node"), sort_key("other")))["node"]
    return (
        links.select(symmetric_edges)
        .groupBy("node")
        .agg(leader.alias("leader"), salt_bitmask("other"))
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_leaders = leaders.withColumnsRenamed(
            {"node": endpoint, "leader": f"leader_{endpoint}"}
        )
        links = join_group_summary(
            links, endpoint_leaders, [endpoint], by=other_endpoint
        )
    return to_undirected_edges(links, "leader_a", "leader_b")


def to_undirected_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges ``a < b`` between two columns, dropping nulls and self-loops."""
    endpoints = [
        least(src_col, dst_col).alias("a"),
        greatest(src_col, dst_col).alias("b"),
    ]
    return df.filter(col(src_col) != col(dst_col)).select(endpoints).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labeling each component with an arbitrary member node.

    ``links`` must be the materialized output of ``to_undirected_edges``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): nodes with the same leader are
    merged, so the graph shrinks geometrically and the number of iterations is logarithmic even
    for a long path. Each seed is used for two iterations, the number needed to contract a star.
    """
    leader_mappings = []
    while not leader_mappings or not links.isEmpty():
        leader_mappings.append(
            materialize(_elect_leaders(links, seed=len(leader_mappings) // 2))
        )
        links = materialize(_contract_edges(links, leader_mappings[-1]))

    components = leader_mappings.pop().select("node", col("leader").alias("component"))
    for leaders in reversed(leader_mappings):
        components = (
            SaltedRows(leaders, "leader", by="node")
            .join(components.withColumnRenamed("node", "leader"), "left")
            .select("node", coalesce("component", "leader").alias("component"))
        )
    return materialize(components)


def personalized_pagerank(
    links: DataFrame, sources: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, score)`` contributions that sum to each node's personalized PageRank.

    The ``share`` weights of a node's outgoing edges must sum to 1. Mass that is not propagated
    (the teleport probability and the scores of dangling nodes) is split evenly across ``sources``.
    """
    source_count = max(sources.count(), 1)
    scores = sources.select("node", lit(1 / source_count).alias("score"))
    with prepared_links(links) as salted_edges:
        for _ in range(iterations):
            propagated = materialize(
                salted_edges.join(scores)
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("score") * col("share") * damping).alias("score"))
            )
            teleport_mass = 1 - coalesce(
                propagated.agg(F.sum("score")).scalar(), lit(0.0)
            )
            scores = propagated.unionByName(
                sources.withColumn("score", teleport_mass / source_count)
            )
    return scores
