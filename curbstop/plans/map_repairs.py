"""Propose fixes for issues that the daily run only reports: unmatched ids, duplicate rows and invalid positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    lit,
    struct,
    when,
)

from curbstop.functions.geo import is_valid_point, is_suspect_position, is_point_set
from curbstop.functions.text import concat_flag_names
from curbstop.operators.joins import anti_join, lookup_join
from curbstop.operators.keys import first_per_key
from curbstop.operators.tables import explode_records
from curbstop.plans.changes import is_active
from curbstop.schemas import ATTRIBUTES
from curbstop.settings import ServiceArea
from curbstop.sources.scratch import materialize

# Alternate keys for identifying a service without its id.
MATCH_KEYS = {
    "place": ("location_id", "service_type", "sequence"),
    "meter_number": ("meter_number",),
    "radio": ("radio",),
    "register": ("register",),
}


def recover_service_ids(layer: DataFrame, services: DataFrame) -> DataFrame:
    """Match layer rows whose id is not in billing to billed services that are missing from the layer.

    A match key counts only if its value identifies exactly one such service, so placeholder values do not match. Each
    row gets the `proposed_service_id` with the most matching keys, listed in `evidence`. Ties produce no proposal.
    """
    unmatched_layer = anti_join(layer, services, ["service_id"])
    unmatched_services = anti_join(
        services.filter(col("service_id").isNotNull()), layer, ["service_id"]
    )
    unique_keys = (
        _unpivot_match_keys(unmatched_services, "service_id")
        .groupBy("clue", "value")
        .agg(
            F.min("service_id").alias("proposed_service_id"),
            F.max("service_id").alias("last"),
        )
        .filter("proposed_service_id = last")
    )
    match_count = col("n_clues")
    matched_key_names = concat_flag_names(
        {key_name: bool_or(col("clue") == key_name) for key_name in MATCH_KEYS}
    )
    return (
        lookup_join(
            _unpivot_match_keys(unmatched_layer, "object_id", "service_id"),
            unique_keys,
            ["clue", "value"],
            "inner",
        )
        .groupBy("object_id", "service_id", "proposed_service_id")
        .agg(count(lit(1)).alias("n_clues"), matched_key_names.alias("evidence"))
        .groupBy("object_id", "service_id")
        .agg(
            F.max(struct(match_count, "proposed_service_id", "evidence")).alias("best"),
            F.min(struct(-match_count, "proposed_service_id")).alias("rival"),
        )
        .filter("best.proposed_service_id = rival.proposed_service_id")
        .select("object_id", "service_id", "best.proposed_service_id", "best.evidence")
    )


def _unpivot_match_keys(df: DataFrame, *id_columns: str) -> DataFrame:
    def build_key(columns: tuple[str, ...]) -> Column:
        return concat(*(concat(col(name).cast("string"), lit("/")) for name in columns))

    unpivoted = df.select(
        *id_columns,
        explode_records(
            {"clue": key_name, "value": build_key(columns)}
            for key_name, columns in MATCH_KEYS.items()
        ),
    )
    return unpivoted.filter(col("value").isNotNull())


def resolve_layer_duplicates(
    layer_quarantine: DataFrame, services: DataFrame
) -> DataFrame:
    """Return each layer row with a duplicate id, its `n_differences` from billing and its service's `keep_object_id`.

    Prefer an active row, then one with a point, then the one with the fewest differences from billing, then the oldest.
    """
    duplicates = layer_quarantine.filter(col("service_id").isNotNull()).alias("copy")
    billed_services = first_per_key(services, "service_id").alias("billed")
    n_differences = sum(
        (~equal_null(f"copy.{name}", f"billed.{name}")).cast("bigint")
        for name in ATTRIBUTES
    )
    scored = lookup_join(
        duplicates, billed_services.withColumn("in_billing", lit(True)), ["service_id"]
    ).select(
        "service_id",
        "object_id",
        (~is_active()).alias("removed"),
        (~is_point_set("x", "y")).alias("unplaced"),
        when(col("in_billing"), n_differences).alias("n_differences"),
    )
    scored = materialize(scored, "duplicates")
    preferred_row = F.min(struct("removed", "unplaced", "n_differences", "object_id"))
    survivor_ids = scored.groupBy("service_id").agg(
        preferred_row["object_id"].alias("keep_object_id")
    )
    return lookup_join(scored, survivor_ids, ["service_id"]).drop("removed", "unplaced")


def repair_positions(suspect_devices: DataFrame, area: ServiceArea) -> DataFrame:
    """Add each suspect position's `fault`, plus repaired coordinates if an axis swap or sign flip puts it in `area`."""
    latitude = col("latitude")
    longitude = col("longitude")
    corrections = {
        "swapped": (longitude, latitude),
        "longitude_sign": (latitude, -longitude),
        "latitude_sign": (-latitude, longitude),
    }
    repairs = (
        when(
            ~is_suspect_position(new_lat, new_lon, area),
            struct(
                lit(fault).alias("fault"),
                new_lat.alias("repaired_latitude"),
                new_lon.alias("repaired_longitude"),
            ),
        )
        for fault, (new_lat, new_lon) in corrections.items()
    )
    fallback_fault = when(
        is_valid_point(latitude, longitude), "outside_area"
    ).otherwise("missing")
    return suspect_devices.withColumn("repair", coalesce(*repairs)).select(
        *("radio", "register", "longitude", "latitude"),
        coalesce("repair.fault", fallback_fault).alias("fault"),
        *("repair.repaired_longitude", "repair.repaired_latitude"),
    )
