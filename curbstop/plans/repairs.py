"""Plan corrections to billing radios and registers so that more services match a device.

A service that shares one identifier with an unmatched device needs only one correction: copying the device's
other identifier. When several services are candidates for a device, the single best candidate is accepted. Ties
are deferred, because a competing service may still match another device; unresolved ties are left for manual
review. Services with a duplicate id are excluded, since they fail cleaning regardless of their identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, when

from curbstop.operators.graphs import rank_chains
from curbstop.operators.joins import anti_join, lookup_join
from curbstop.operators.keys import filter_unique_keys
from curbstop.operators.tables import (
    explode_records,
    union_all,
    union_labelled,
    prefix_columns,
)
from curbstop.plans.cleaning import IDENTIFIERS, unpivot_identifiers
from curbstop.sources.scratch import Scratch, materialize

COPY = "copy_from_device"
RELEASE = "release"

# Service extract columns used by the repair plan.
EVIDENCE_COLUMNS = ("service_id", "meter_number", *IDENTIFIERS, "install_date")

_IDENTIFIER_COLUMNS = list(IDENTIFIERS)


def build_repair_plan(services: DataFrame, clean_devices: DataFrame) -> DataFrame:
    """Return one row per correction, with the service, meter, `field`, `old_value` and `new_value`.

    `correction` is 'copy_from_device', or 'release' for an identifier that must be cleared because it belongs
    to the device of `for_service_id` and would keep that service in quarantine. `step` gives the dependency order:
    step 2 corrections are unambiguous only after those of step 1. Copies without `same_install_day` (matching
    install dates in billing and on the device) should be reviewed.
    """
    unique_services = materialize(
        filter_unique_keys(services.select(*EVIDENCE_COLUMNS), "service_id"), "services"
    )
    unmatched_devices = anti_join(clean_devices, services, _IDENTIFIER_COLUMNS).select(
        *IDENTIFIERS, "device_install_date"
    )
    # Identifiers are recorded per meter, so a meter shared by two services cannot be corrected for just one of them.
    repairable = filter_unique_keys(
        unique_services.join(clean_devices, _IDENTIFIER_COLUMNS, "left_anti"),
        "meter_number",
    ).dropna(subset="meter_number")
    accepted = _resolve_matches(
        _build_match_candidates(
            repairable, prefix_columns(unmatched_devices, "device_", IDENTIFIERS)
        )
    )

    copies = accepted.select(
        "step",
        "service_id",
        "meter_number",
        "field",
        _get_field_value("").alias("old_value"),
        _get_field_value("device_").alias("new_value"),
        col("service_id").alias("for_service_id"),
        "same_install_day",
    )
    return union_labelled(
        "correction",
        {
            COPY: copies,
            RELEASE: _find_identifiers_to_release(
                unique_services, clean_devices, accepted
            ),
        },
    )


def _get_field_value(prefix: str) -> Column:
    return when(col("field") == "radio", col(f"{prefix}radio")).otherwise(
        col(f"{prefix}register")
    )


def _build_match_candidates(services: DataFrame, devices: DataFrame) -> DataFrame:
    """Return up to two candidate matches per service, with the `field` to correct and a `doubt` cost (lower is better).

    A matching install date has the most weight. Next, a register match outranks a radio match, because registers
    are built into the meter while radios get swapped.
    """
    service_identifiers = unpivot_identifiers(services, *services.columns)
    candidates = service_identifiers.join(
        unpivot_identifiers(devices, *devices.columns, prefix="device_"),
        ["kind", "identifier"],
    )
    same_install_day = col("install_date").cast("date") == col(
        "device_install_date"
    ).cast("date")
    is_radio_match = col("kind") == "radio"
    cost = when(same_install_day, 0).when(~same_install_day, 4).otherwise(
        2
    ) + is_radio_match.cast("int")
    field = when(is_radio_match, "register").otherwise("radio")
    return candidates.select(
        *(
            "service_id",
            "meter_number",
            *IDENTIFIERS,
            "device_radio",
            "device_register",
        ),
        field.alias("field"),
        same_install_day.alias("same_install_day"),
        cost.alias("doubt"),
    )


def _resolve_matches(candidates: DataFrame) -> DataFrame:
    """Accept matches until no device has a unique best candidate. Each iteration also propagates implied matches."""
    with Scratch() as scratch:
        candidates = scratch.materialize(candidates, "claims")
        candidate = struct(*candidates.columns)
        accepted_batches, step = [], 1
        while True:
            best_candidates = scratch.materialize(
                _get_best_candidates(candidates), "best-claims"
            )
            unambiguous = best_candidates.filter(col("n_rivals") == 1).select("first.*")
            best_per_meter = (
                unambiguous.groupBy("meter_number")
                .agg(min_by(candidate, "doubt").alias("claim"))
                .select("claim.*")
            )
            best_per_meter = best_per_meter.withColumn("step", lit(step).cast("bigint"))
            accepted, n_accepted = scratch.materialize_counting(
                best_per_meter, "grants"
            )
            if not n_accepted:
                return materialize(union_all([*accepted_batches, accepted]), "grants")
            edges = _build_implication_edges(
                best_candidates, accepted, candidates.columns
            )
            edges, n_seed_edges = scratch.materialize_counting(
                edges, "implications", col("granted")
            )
            if n_seed_edges:
                accepted = scratch.materialize(
                    accepted.unionByName(_propagate_matches(edges, step, scratch)),
                    "grants",
                )
                step = accepted.agg(F.max("step")).first()[0]
            accepted_batches.append(accepted)
            unresolved = anti_join(
                anti_join(candidates, accepted, ["meter_number"]),
                accepted,
                ["device_radio"],
            )
            candidates, step = scratch.materialize(unresolved, "claims"), step + 1


def _get_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the count (`n_rivals`) and the `first` and `last` of each device's lowest-cost candidates."""
    candidate = struct(*candidates.columns)
    cost_groups = candidates.groupBy("device_radio", "doubt").agg(
        count(lit(1)).alias("n_rivals"),
        F.min(candidate).alias("first"),
        F.max(candidate).alias("last"),
    )
    return (
        cost_groups.groupBy("device_radio")
        .agg(F.min(struct(*cost_groups.columns)).alias("best"))
        .select("best.*")
    )


def _build_implication_edges(
    best_candidates: DataFrame, accepted: DataFrame, columns: list[str]
) -> DataFrame:
    """Build edges from each candidate to the candidate that accepting it implies.

    Accepting a match removes its service from a two-way tie for another device, leaving that device to the competing
    service. The competitor must have no alternative: its other candidate must also be in a two-way tie.
    """
    tie_pairs = (
        {"claim": col(own), "rival": col(other)}
        for own, other in (("first", "last"), ("last", "first"))
    )
    tied = best_candidates.filter(col("n_rivals") == 2).select(
        explode_records(tie_pairs)
    )
    blocked_meters = (
        tied.groupBy(col("claim.meter_number").alias("locked"))
        .count()
        .filter(col("count") == 2)
    )
    eligible_ties = tied.join(
        blocked_meters, col("rival.meter_number") == col("locked"), "left_semi"
    )
    sources = union_labelled(
        "granted",
        {
            True: accepted.select(struct(*columns).alias("source")),
            False: tied.selectExpr("claim as source"),
        },
    )
    same_service = expr(
        "source.meter_number = claim.meter_number and source.device_radio != claim.device_radio"
    )
    return sources.join(eligible_ties, same_service).select(
        "granted", "source", col("rival").alias("target")
    )


def _propagate_matches(edges: DataFrame, step: int, scratch: Scratch) -> DataFrame:
    """Return candidates reachable from an accepted match. If two chains reach a service, use the one with fewer hops."""
    heads = edges.filter(col("granted")).select(col("source").alias("head"))
    reachable = lookup_join(
        rank_chains(edges, scratch).filter(col("hops") > 0),
        heads,
        ["head"],
        "left_semi",
    )
    nearest = reachable.groupBy("node.meter_number").agg(
        F.min(struct("hops", "node.doubt", "node")).alias("nearest")
    )
    return nearest.select("nearest.node.*", (col("nearest.hops") + step).alias("step"))


def _find_identifiers_to_release(
    services: DataFrame, clean_devices: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return identifiers of still-unmatched services that belong to another service's device after the corrections."""
    matched = filter_unique_keys(
        services.join(clean_devices, _IDENTIFIER_COLUMNS, "left_semi"), "radio"
    ).withColumn("step", lit(1))
    corrected = accepted.select(
        "service_id",
        "step",
        *(col(f"device_{name}").alias(name) for name in IDENTIFIERS),
    )
    owners = union_all([corrected, matched]).withColumnRenamed(
        "service_id", "for_service_id"
    )
    unmatched = services.join(clean_devices, _IDENTIFIER_COLUMNS, "left_anti").join(
        accepted, "meter_number", "left_anti"
    )
    unmatched_identifiers = unpivot_identifiers(unmatched, "service_id", "meter_number")
    conflicts = unmatched_identifiers.join(
        unpivot_identifiers(owners, "for_service_id", "step"), ["kind", "identifier"]
    )
    return conflicts.withColumnsRenamed({"kind": "field", "identifier": "old_value"})
