"""Data quality audits of billing records: values, referential integrity, agreements, inventory and history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbstop.jobs.workspace import Workspace
from curbstop.plans import audits, events, inventory, plausibility
from curbstop.plans.services import get_billed_identifiers
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.feed import MESSAGE, parse_lines

HISTORY_START = date(1994, 1, 1)


def conversion_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the values in each source field that type conversion silently turns into null.

    `n_blank` counts values that are blank in the source, `n_converted` those that parse successfully, and `n_lost`
    non-blank values that fail to parse.
    """
    return audits.count_conversion_failures(
        Workspace(spark, data_dir, settings).tables, settings
    )


def broken_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count foreign key violations between billing tables, which the extracts silently null out or skip.

    Of each child table's `n_rows`, `n_null` have a null key and `n_broken` reference a key missing from the parent
    table. `n_broken_keys` is the number of distinct missing keys.
    """
    return audits.count_foreign_key_violations(
        Workspace(spark, data_dir, settings).tables
    )


def overlapping_agreements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find overlapping agreements held by different customers for the same service.

    An overlap causes the service to be quarantined. It spans `overlap_start` (inclusive) to `overlap_end`
    (exclusive); null means unbounded.
    """
    return audits.find_overlapping_agreements(
        Workspace(spark, data_dir, settings).tables["agreement"], settings
    )


def unbilled_meters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find in-service meters not covered by any agreement, with the date the gap began."""
    return audits.find_unbilled_meters(
        *Workspace(spark, data_dir, settings).open("meter", "agreement"), settings
    )


def last_event_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find meters whose recorded location conflicts with their latest install or removal event.

    `conflict` is tied_events, installed_but_removed, shelved_but_installed or installed_without_event.
    """
    return audits.find_last_event_conflicts(
        *Workspace(spark, data_dir, settings).open("meter", "meter_event")
    )


def agreement_status_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find agreements whose status conflicts with their dates, which can leave the customer missing from the map.

    `conflict` is ends_before_start, running_but_ended, closed_but_running or unknown_status.
    """
    return plausibility.find_agreement_status_conflicts(
        Workspace(spark, data_dir, settings).tables["agreement"], settings
    )


def purchase_date_repairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find invalid purchase dates and suggest corrections where the century or digit order is wrong.

    `purchase_date` is the value shown in the inventory, and `fault` is earlier_century, month_first or unexplained.
    """
    meter, meter_purchase = Workspace(spark, data_dir, settings).open(
        "meter", "meter_purchase"
    )
    return plausibility.suggest_purchase_date_repairs(meter, meter_purchase, settings)


def duplicate_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find likely duplicate customers: the same name and location under multiple ids. `same_as` is the first id."""
    return plausibility.find_duplicate_customers(
        *Workspace(spark, data_dir, settings).open("agreement", "account_holder")
    )


def silent_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, min_days: int = 7
) -> DataFrame:
    """Find services whose radio still matches a feed record but has not transmitted for at least `min_days` days."""
    meter, attributes, lines = Workspace(spark, data_dir, settings).open(
        "meter", "meter_attribute", "device_feed"
    )
    services = get_billed_identifiers(meter, attributes)
    return plausibility.find_stale_devices(
        services, parse_lines(lines, MESSAGE), min_days, settings
    )


def warehouse_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare usable stock of new and used meters with installed counts, by make and size."""
    return inventory.summarize_warehouse_stock(
        *Workspace(spark, data_dir, settings).open("meter", "code_lookup")
    )


def meter_install_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each meter's installation periods from its install and removal events.

    An `ended_by` value of INSTALL means that the removal was never recorded.
    """
    return events.build_install_periods(
        Workspace(spark, data_dir, settings).tables["meter_event"]
    )


def services_by_month(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: date = HISTORY_START,
) -> DataFrame:
    """Count served locations and those with conflicting customers, by month.

    Counts are taken on the first of each month, up to the business date.
    """
    return audits.count_services_by_month(
        Workspace(spark, data_dir, settings).tables["agreement"], since, settings.as_of
    )
