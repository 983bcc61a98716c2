"""Detect data quality issues that span multiple records and are best corrected together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from curbstop.functions.geo import is_valid_point
from curbstop.operators.graphs import connected_components, rank_chains
from curbstop.operators.joins import lookup_join
from curbstop.operators.spatial import cluster_within
from curbstop.plans import matching
from curbstop.plans.changes import is_active
from curbstop.plans.cleaning import IDENTIFIERS, unpivot_identifiers
from curbstop.sources.scratch import materialize


def find_identifier_conflict_groups(pairs: DataFrame) -> DataFrame:
    """Group the identifiers in (radio, register) pairs into connected components, excluding one-to-one pairs.

    Nearly all pairs are one-to-one. A pair belongs to a larger component if and only if it shares an identifier
    with another pair, so only those pairs are added to the graph.
    """
    distinct_pairs = materialize(
        pairs.filter("radio != '' and register != ''").select(*IDENTIFIERS).distinct(),
        "pairs",
    )
    endpoints = unpivot_identifiers(distinct_pairs, *IDENTIFIERS)
    shared_ids = (
        endpoints.groupBy("kind", "identifier").count().filter(col("count") > 1)
    )
    nodes = (
        struct(lit(kind).alias("kind"), col(kind).alias("identifier"))
        for kind in IDENTIFIERS
    )
    edges = (
        lookup_join(endpoints, shared_ids, ["kind", "identifier"], "left_semi")
        .select(*nodes)
        .toDF("a", "b")
    )
    members = connected_components(edges).select("node.*", "component")
    is_radio = col("kind") == "radio"
    groups = members.groupBy("component").agg(
        F.min(when(is_radio, col("identifier"))).alias("group_id"),
        count_if(is_radio).alias("n_radios"),
        count_if(~is_radio).alias("n_registers"),
    )
    return lookup_join(members, groups, ["component"], "inner").drop("component")


def find_radio_swap_chains(mismatches: DataFrame) -> DataFrame:
    """Find chains of misassigned radios: service A links to B if a device has A's radio and B's register.

    Such a device partially matches both services, so the edges are derived from partial matches alone.
    """

    def select_services(outcome: str, alias: str) -> DataFrame:
        partial_matches = mismatches.filter(col("outcome") == outcome)
        return partial_matches.select(
            "device_radio", struct("register", "service_id").alias(alias)
        )

    radio_matches = select_services(matching.WRONG_REGISTER, "source")
    edges = radio_matches.join(
        select_services(matching.WRONG_RADIO, "target"), "device_radio"
    )
    ranked = rank_chains(edges).select(
        "node.*", col("head.register").alias("chain_id"), "hops", "is_ring"
    )
    chain_sizes = ranked.groupBy("chain_id").agg(count(lit(1)).alias("chain_size"))
    chains = lookup_join(ranked, chain_sizes, ["chain_id"], "inner")
    return chains.select(
        "register", "service_id", "chain_id", "hops", "chain_size", "is_ring"
    )


def cluster_nearby_points(layer: DataFrame, radius: float) -> DataFrame:
    """Cluster active layer rows by transitively linking points at most `radius` apart, excluding singletons."""
    points = layer.filter(is_active() & is_valid_point("x", "y")).select(
        "object_id", "service_id", "x", "y"
    )
    clustered = cluster_within(points, radius).drop("x", "y")
    groups = clustered.groupBy("cluster").agg(
        F.min("object_id").alias("group_id"),
        count(lit(1)).alias("group_size"),
        count_distinct("service_id").alias("n_services"),
    )
    return lookup_join(
        clustered, groups.filter(col("group_size") > 1), ["cluster"], "inner"
    ).drop("cluster")
