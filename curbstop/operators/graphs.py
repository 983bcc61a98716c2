"""Graph algorithms built on iterative joins. Each takes O(log n) iterations and materializes every iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from curbstop.operators.joins import lookup_join
from curbstop.sources.scratch import Scratch, get_result_scratch


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return one row per `node` with its `component`, given undirected edges (`a`, `b`).

    The component ID is an arbitrary node of that component. Nodes may be of any orderable type. Only the result
    stays materialized, in `scratch` if provided and otherwise in `get_result_scratch()`.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each node picks the node with the lowest hash among itself and its neighbours as leader, and nodes with the same
    leader merge. Each new hash seed shrinks the graph by a constant factor, regardless of topology. A seed is used
    for two iterations, because in the second a hub has the lowest hash in its neighbourhood and absorbs all of it.
    """
    with Scratch() as leaders_scratch:
        leader_dfs, current_scratch = [], Scratch()
        edges, n_edges = current_scratch.materialize_counting(
            edges.select("a", "b"), "links"
        )
        while n_edges or not leader_dfs:
            leader_dfs.append(
                leaders_scratch.materialize(
                    _choose_leaders(edges, seed=len(leader_dfs) // 2), "leaders"
                )
            )
            previous_scratch, current_scratch = current_scratch, Scratch()
            edges, n_edges = current_scratch.materialize_counting(
                _contract_edges(edges, leader_dfs[-1]), "links"
            )
            previous_scratch.clear()
        current_scratch.clear()
        labels = leader_dfs.pop().withColumnRenamed("leader", "component")
        for leaders in reversed(leader_dfs):
            labelled = lookup_join(
                leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
            )
            labels = labelled.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return (scratch or get_result_scratch()).materialize(labels, "components")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_node("a"), hash_node("b")).alias("ticket"),
    )
    return candidates.groupBy("node").agg(F.min("ticket")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    leader_cols = ("leader_a", "leader_b")
    cross_edges = edges.filter(~equal_null(*leader_cols))
    return cross_edges.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    ).distinct()


def rank_chains(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Rank nodes along directed edges (`source`, `target`), where in-degree and out-degree are at most 1.

    Such edges form paths and cycles. Returns one row per `node` with its `head`, the `hops` from the head and
    `is_ring`. The head of a cycle is its smallest node. The result is materialized as in `connected_components`.

    Uses pointer doubling: each node tracks the smallest of the `stride` nodes ending at itself, and `beyond` points
    to the node preceding them. A node converges when it reaches a converged node or sees its smallest node again.
    """
    endpoints = edges.select(
        inline(
            array(
                struct(col("target").alias("node"), col("source").alias("beyond")),
                struct(col("source").alias("node"), lit(None).alias("beyond")),
            )
        )
    )
    nodes = (
        endpoints.groupBy("node")
        .agg(F.max("beyond").alias("beyond"))
        .withColumns(
            {"head": col("node"), "hops": lit(0).cast("bigint"), "is_ring": lit(False)}
        )
    )
    is_active = col("beyond").isNotNull()
    stride, previous_scratch = 1, Scratch()
    while True:
        current_scratch = Scratch()
        nodes, n_active = current_scratch.materialize_counting(
            nodes, "chains", is_active
        )
        previous_scratch.clear()
        if not n_active:
            (scratch or get_result_scratch()).adopt(current_scratch)
            return nodes.drop("beyond")
        nodes = nodes.filter(~is_active).unionByName(_jump_pointers(nodes, stride))
        stride = stride * 2
        previous_scratch = current_scratch


def _jump_pointers(nodes: DataFrame, stride: int) -> DataFrame:
    cycle_detected = col("far.head") == col("near.head")
    should_update = ~cycle_detected & (
        col("far.beyond").isNull() | (col("far.head") < col("near.head"))
    )
    return (
        nodes.alias("near")
        .join(nodes.alias("far"), col("near.beyond") == col("far.node"))
        .select(
            "near.node",
            when(~cycle_detected, col("far.beyond")).alias("beyond"),
            when(should_update, col("far.head"))
            .otherwise(col("near.head"))
            .alias("head"),
            when(should_update, col("far.hops") + stride)
            .otherwise(col("near.hops"))
            .alias("hops"),
            (cycle_detected | col("far.is_ring")).alias("is_ring"),
        )
    )
