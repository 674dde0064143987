"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours. This removes
a constant fraction of the nodes regardless of graph shape, so a path of a million edges needs only
tens of iterations. High-degree nodes are safe because neighbours are only aggregated with `min`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.scratch import materialize, workspace

EDGES_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) labels for undirected edges (`a`, `b`) of numeric or string ids.

    `component` is the id of one node in the component. Nodes with only self-loops are omitted.
    """
    with workspace(edges.sparkSession) as checkpoint:
        remaining_edges = checkpoint(
            edges.filter(F.col("a") != F.col("b")).select("a", "b")
        )
        leader_mappings = []
        while n_files := math.ceil(remaining_edges.count() / EDGES_PER_FILE):
            # Using a seed twice fully contracts a star graph; a new seed would only halve it.
            leaders = checkpoint(
                _choose_leaders(
                    remaining_edges, seed=len(leader_mappings) // 2
                ).repartition(n_files)
            )
            remaining_edges = checkpoint(
                _contract_edges(remaining_edges, leaders).repartition(n_files)
            )
            leader_mappings.append(leaders)

        labels = (leader_mappings.pop() if leader_mappings else remaining_edges).toDF(
            "node", "component"
        )
        for leaders in reversed(leader_mappings):
            joined_df = leaders.join(
                labels.withColumnRenamed("node", "leader"), "leader", "left"
            )
            labels = joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return materialize(labels)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("ticket"),
            F.col(node_col).alias("leader"),
        )

    min_hash_candidate = F.least(build_candidate("a"), build_candidate("b")).alias(
        "winner"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_candidate
    )
    return endpoints.groupBy("node").agg(F.min("winner")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    leader_cols = ("a_leader", "b_leader")
    contracted_edges = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return contracted_edges.filter(F.col("a") != F.col("b")).distinct()
