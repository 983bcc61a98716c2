"""Build the inventory of meters that are installed, in stock or have recent events, each in one of eleven classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    trim,
    when,
    xxhash64,
)

from curbstop.functions.dates import start_of_day, parse_split_date, decode_split_date
from curbstop.functions.text import empty_to_null, unpadded
from curbstop.operators.coercion import coerce_schema, deduplicate_and_coerce
from curbstop.operators.joins import (
    left_join_distinct,
    distinct_for_join,
    is_key_balanced,
    lookup_join,
)
from curbstop.operators.sieve import should_use_bloom_filter, build_bloom_filter
from curbstop.operators.tables import explode_records
from curbstop.plans import billing
from curbstop.plans.events import get_latest_event_per_meter
from curbstop.schemas import INVENTORY
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.scratch import materialize
from curbstop.sources.tables import Tables, open_tables

SOURCES = (
    "meter",
    "meter_purchase",
    "meter_attribute",
    "meter_event",
    "agreement",
    "code_lookup",
)

# Warehouse codes. A blank code means the meter is not in a warehouse.
NEW_STOCK_WAREHOUSE = "OP"
USED_STOCK_WAREHOUSE = "UW"
SCRAP_WAREHOUSES = ("SW", "WW")
AUDIT_WAREHOUSE = "AM"

# Inventory classes, in evaluation order.
AUDIT_METER = "AUDIT_METER"
NO_LOCATION_OR_WAREHOUSE = "NOT_INSTALLED/NO_WAREHOUSE"
PURGED_BUT_INSTALLED = "PURGED/INSTALLED"
PURGED_BUT_STOCKED = "PURGED/ACTIVE_WAREHOUSE"
SCRAPPED = "CLEAN-PURGED/SCRAPPED_INVENTORY"
INSTALLED_BUT_STOCKED = "ACTIVE/INSTALLED/WAREHOUSE"
INSTALLED = "CLEAN-ACTIVE/INSTALLED"
ACTIVE_BUT_SCRAPPED = "ACTIVE/INACTIVE_WAREHOUSE"
USED = "CLEAN-ACTIVE/USED_INVENTORY"
NEW = "CLEAN-ACTIVE/NEW_INVENTORY"
UNKNOWN = "UNKNOWN"

# The first group requires manual correction; the second is informational.
CLASSES_BY_GROUP = {
    "bad_data": (
        AUDIT_METER,
        NO_LOCATION_OR_WAREHOUSE,
        PURGED_BUT_INSTALLED,
        PURGED_BUT_STOCKED,
        INSTALLED_BUT_STOCKED,
        ACTIVE_BUT_SCRAPPED,
    ),
    "debug": (SCRAPPED, INSTALLED, USED, NEW, UNKNOWN),
}


def classify_meters(meter: DataFrame) -> DataFrame:
    """Add `meter_status` and the inventory class (`data_issue_type`) to meter rows, and trim the warehouse code.

    A null location or warehouse matches no condition on that column, so a meter with a null location is
    neither installed nor uninstalled.
    """
    warehouse = trim("warehouse_code")
    is_purged = billing.is_purged()
    is_installed = billing.is_installed()
    purged_class = (
        when(is_installed, PURGED_BUT_INSTALLED)
        .when(
            warehouse.isin(NEW_STOCK_WAREHOUSE, USED_STOCK_WAREHOUSE),
            PURGED_BUT_STOCKED,
        )
        .when(warehouse.isin(*SCRAP_WAREHOUSES), SCRAPPED)
        .otherwise(UNKNOWN)
    )
    active_class = (
        when(
            is_installed,
            when(warehouse != "", INSTALLED_BUT_STOCKED).otherwise(INSTALLED),
        )
        .when(warehouse.isin(*SCRAP_WAREHOUSES), ACTIVE_BUT_SCRAPPED)
        .when(warehouse == USED_STOCK_WAREHOUSE, USED)
        .when(warehouse == NEW_STOCK_WAREHOUSE, NEW)
        .otherwise(UNKNOWN)
    )
    meter_class = (
        when(warehouse == AUDIT_WAREHOUSE, AUDIT_METER)
        .when(~is_installed & (warehouse == ""), NO_LOCATION_OR_WAREHOUSE)
        .when(is_purged, purged_class)
        .otherwise(active_class)
    )
    status = when(is_purged, "PURGED").otherwise("ACTIVE")
    return meter.withColumns(
        {
            "warehouse_code": warehouse,
            "meter_status": status,
            "data_issue_type": meter_class,
        }
    )


def build_inventory_extract(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the inventory as of `settings.as_of`. Multiple join matches or tied events fan out a meter's rows."""
    sources = open_tables(tables, SOURCES)
    meters = classify_meters(sources["meter"]).select(
        *map(unpadded, ("meter_number", "service_type", "make_code", "style_code")),
        *("location_id", "sequence", "meter_service", "meter_size"),
        *("warehouse_code", "meter_status", "data_issue_type"),
        decode_split_date("install").alias("install_date"),
        decode_split_date("made").alias("manufacture_date"),
    )

    join_keys = ["meter_number"]
    is_balanced = is_key_balanced(
        unpadded("meter_number"), sources["meter"], sources["meter_purchase"]
    )
    # Location 0, shared by all uninstalled meters, is always a hot key. Join customers first, while rows are narrow,
    # unless that would skew the meter number. All later steps can then reuse one shuffle on meter number.
    customers = billing.get_active_customers(
        sources["agreement"], settings.as_of, settings.inventory_statuses
    )
    join_customers_first = is_balanced and is_key_balanced(
        "location_id", sources["agreement"]
    )
    if join_customers_first:
        meters = left_join_distinct(meters, customers, billing.SERVICE_KEY)
    df = lookup_join(
        distinct_for_join(meters, join_keys, is_balanced),
        get_latest_event_per_meter(sources["meter_event"]),
        join_keys,
        even=is_balanced,
    )
    df = df.filter(_is_in_scope(settings))
    df = lookup_join(
        df,
        billing.pivot_meter_attributes(sources["meter_attribute"]),
        join_keys,
        even=is_balanced,
    )
    df = billing.with_purchase_dates(
        df, sources["meter_purchase"], settings.purchase_century, is_balanced
    )
    if not join_customers_first:
        df = left_join_distinct(df, customers, billing.SERVICE_KEY)
    df = billing.decode(
        df, sources["code_lookup"], make_code="meter_make", style_code="meter_style"
    )

    output_columns = {
        "service_type": trim("service_type"),
        "service_id": when(billing.is_installed(), billing.meter_service_id()),
        "last_event_date": col("event_text"),
        "last_event_type": explode_outer("last_event_types"),
    }
    df = df.withColumns(output_columns)
    trimmed_number = trim("meter_number")
    if not (join_customers_first and should_use_bloom_filter(df)):
        return deduplicate_and_coerce(
            df.withColumn("meter_number", trimmed_number), INVENTORY
        )
    # Duplicates are already in the same partition, except for meter numbers that also occur with leading spaces.
    # Materialize before splitting, otherwise each branch would read and join all sources again.
    df = materialize(df.select(*INVENTORY).distinct(), "joined-meters")
    left_padded_rows = df.filter(col("meter_number").startswith(" "))
    needs_dedup = build_bloom_filter(left_padded_rows.select(xxhash64(trimmed_number)))(
        xxhash64(trimmed_number)
    )
    deduplicated = deduplicate_and_coerce(
        df.filter(needs_dedup).withColumn("meter_number", trimmed_number), INVENTORY
    )
    return deduplicated.unionByName(coerce_schema(df.filter(~needs_dedup), INVENTORY))


def _is_in_scope(settings: Settings) -> Column:
    """Return whether a meter is installed, is in stock or has an event after the cutoff.

    The event time is compared as a string, so a meter whose latest event has an invalid timestamp can still qualify.
    """
    has_recent_event = col("event_text") > f"{settings.event_cutoff:%Y-%m-%d %H:%M:%S}"
    return (
        billing.is_installed()
        | col("warehouse_code").isin(NEW_STOCK_WAREHOUSE, USED_STOCK_WAREHOUSE)
        | has_recent_event
    )


def count_by_class(inventory: DataFrame) -> DataFrame:
    """Return one row per class, including empty classes, with its `report_group` and `n_rows`."""
    class_counts = (
        {
            "data_issue_type": label,
            "report_group": group,
            "n_rows": count_if(col("data_issue_type") == label),
        }
        for group, labels in CLASSES_BY_GROUP.items()
        for label in labels
    )
    return inventory.agg(explode_records(class_counts))


def summarize_warehouse_stock(meter: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Count distinct valid new, used and installed meters by make and size, with the oldest manufacture date in stock.

    Meters in these three classes are always in the inventory, so the other inventory sources do not need to be read.
    """
    class_by_column = {"n_new": NEW, "n_used": USED, "n_installed": INSTALLED}
    meter_class = col("data_issue_type")
    valid_meters = (
        classify_meters(meter)
        .filter(meter_class.isin(*class_by_column.values()))
        .select(
            unpadded("make_code"),
            *(
                empty_to_null(trim(name)).alias(name)
                for name in ("meter_size", "meter_number")
            ),
            meter_class,
            when(
                meter_class != INSTALLED, start_of_day(parse_split_date("made"))
            ).alias("made"),
        )
    )
    per_meter = (
        billing.decode(valid_meters, code_lookup, make_code="meter_make")
        .groupBy(
            empty_to_null(col("meter_make")).alias("meter_make"),
            "meter_size",
            meter_class,
            "meter_number",
        )
        .agg(F.min("made").alias("made"))
    )
    return per_meter.groupBy("meter_make", "meter_size").agg(
        *(
            count(when(meter_class == label, col("meter_number"))).alias(name)
            for name, label in class_by_column.items()
        ),
        F.min("made").alias("oldest_stock_made"),
    )
