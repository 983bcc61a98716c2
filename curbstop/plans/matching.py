"""Match billed services to devices on their two identifiers, radio and register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from curbstop.operators.keys import first_per_key
from curbstop.operators.tables import union_all, prefix_columns
from curbstop.plans.cleaning import IDENTIFIERS

EXACT = "exact"
WRONG_RADIO = "wrong_radio"
WRONG_REGISTER = "wrong_register"
BILLING_ORPHAN = "billing_orphan"
DEVICE_ORPHAN = "device_orphan"

DEVICE_DETAILS = ("device_install_date", "longitude", "latitude", "x", "y")
DEVICE_COLUMNS = ("device_radio", "device_register", *DEVICE_DETAILS)


def pair_by_radio(clean_billing: DataFrame, clean_devices: DataFrame) -> DataFrame:
    """Full outer join clean services and clean devices on radio. Each service and device appears exactly once."""
    devices = prefix_columns(clean_devices, "device_", IDENTIFIERS)
    return clean_billing.join(devices, col("radio") == col("device_radio"), "full")


def _has_same_register() -> Column:
    return col("register") == col("device_register")


def exact_matches(radio_pairs: DataFrame) -> DataFrame:
    """Return the pairs that match on both identifiers."""
    return radio_pairs.filter(_has_same_register())


def loose_ends(radio_pairs: DataFrame) -> DataFrame:
    """Return the rows that are not exact matches."""
    return radio_pairs.filter(~_has_same_register().eqNullSafe(True))


def mismatches(unmatched: DataFrame) -> DataFrame:
    """Return the partial matches and the orphans from both sides, labelled by `outcome`.

    Identifiers are unique within each clean source, so an exact match cannot be part of another pair and only the
    remaining rows are joined again, on register. A row can appear in one partial match of each type.
    """
    has_service = col("radio").isNotNull()
    has_device = col("device_radio").isNotNull()
    services = (
        unmatched.filter(has_service)
        .withColumn("_service_paired", has_device)
        .drop(*DEVICE_COLUMNS)
    )
    devices = unmatched.filter(has_device).select(
        *DEVICE_COLUMNS, has_service.alias("_device_paired")
    )
    outcome = (
        when(has_service & has_device, WRONG_RADIO)
        .when(~col("_service_paired"), BILLING_ORPHAN)
        .when(~col("_device_paired"), DEVICE_ORPHAN)
    )
    by_register = services.join(devices, _has_same_register(), "full").select(
        outcome.alias("outcome"), *unmatched.columns
    )
    by_radio = unmatched.filter(has_service & has_device).withColumn(
        "outcome", lit(WRONG_REGISTER)
    )
    return union_all([by_register.filter(col("outcome").isNotNull()), by_radio])


def find_billing_orphans(mismatched: DataFrame) -> DataFrame:
    """Return the clean services that match no clean device on either identifier."""
    return mismatched.filter(col("outcome") == BILLING_ORPHAN).drop(
        "outcome", *DEVICE_COLUMNS
    )


def find_device_orphans(mismatched: DataFrame) -> DataFrame:
    """Return the clean devices that match no clean service on either identifier."""
    return mismatched.filter(col("outcome") == DEVICE_ORPHAN).select(*DEVICE_COLUMNS)


def find_partial_matches(mismatched: DataFrame) -> DataFrame:
    """Return the pairs that match on exactly one identifier."""
    return mismatched.filter(col("outcome").isin(WRONG_RADIO, WRONG_REGISTER))


def left_join_devices(services: DataFrame, clean_devices: DataFrame) -> DataFrame:
    """Return one row per billed service id, including quarantined ones, left joined to devices on both identifiers."""
    devices = clean_devices.withColumn("has_device", lit(True))
    joined = first_per_key(services, "service_id").join(
        devices, list(IDENTIFIERS), "left"
    )
    return joined.select(
        *services.columns,
        *DEVICE_DETAILS,
        col("has_device").isNotNull().alias("has_device"),
    )


def left_matches_from_pairs(radio_pairs: DataFrame) -> DataFrame:
    """Derive the `left_join_devices` rows for clean services, which have unique ids and are already joined to devices."""
    device_details = (
        when(_has_same_register(), col(name)).alias(name) for name in DEVICE_DETAILS
    )
    service_columns = radio_pairs.drop(*DEVICE_COLUMNS).columns
    has_device = _has_same_register().eqNullSafe(True).alias("has_device")
    return radio_pairs.filter(col("radio").isNotNull()).select(
        *service_columns, *device_details, has_device
    )
