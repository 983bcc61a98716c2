"""Run configuration. Every job takes one `Settings` instance."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from curbstop.sources.tables import Tables


@dataclass(frozen=True)
class ServiceArea:
    """Bounding box of plausible device positions, in degrees. Bounds are inclusive."""

    south: float = 35.63
    north: float = 35.91
    west: float = -78.97
    east: float = -78.72


@dataclass(frozen=True)
class LambertConformalConic:
    """An ellipsoidal Lambert conformal conic projection. The defaults are EPSG:2264, in US survey feet.

    Notation follows Snyder, "Map Projections: A Working Manual" (USGS, 1987), chapter 15.
    """

    eccentricity: float = 0.08181919104281579  # e
    cone_constant: float = 0.5771702552412842  # n
    radius_scale: float = 43235873.57465012  # a * F
    origin_radius: float = 30182963.233728487  # rho 0
    central_meridian: float = -79.0
    false_easting: float = 2000000.0
    false_northing: float = 0.0


@dataclass(frozen=True)
class Settings:
    """Job parameters, source overrides and output location.

    Attributes:
        as_of: Business date that determines which agreements are active. Defaults to the date of the sample
            tables; the CLI defaults to today.
        output_dir: Directory for reports and materialized tables. If unset, they are written to a scratch
            directory that exists for the lifetime of the Spark application.
        layer_export: Latest Parquet export of the map layer. Overrides the data directory's meter_layer.
        feed_files: Device feed CSV file or directory. Overrides device_feed, though streaming still needs the table.
        billing: Alternative source for the billing tables, such as a database. Overrides the data directory.
        service_statuses: Agreement statuses used to resolve a service's customer.
        inventory_statuses: Agreement statuses used to resolve an inventory row's customer.
        event_cutoff: A meter installed or removed after this time stays in the inventory.
        purchase_century: Base year added to the two-digit years in packed purchase dates.
        area: Service area bounds. Positions outside them are reported as suspect.
        projection: The map layer's coordinate system.
        missing_coordinate: Default x and y for a device without a position. If None, its service is
            reported instead of being added at the origin.
    """

    as_of: date = date(2024, 1, 15)
    output_dir: str | None = None
    layer_export: str | None = None
    feed_files: str | None = None
    billing: Tables | None = None
    service_statuses: tuple[str, ...] = ("A", "T")
    inventory_statuses: tuple[str, ...] = ("A",)
    event_cutoff: datetime = datetime(2022, 6, 1)
    purchase_century: int = 2000
    area: ServiceArea = ServiceArea()
    projection: LambertConformalConic = LambertConformalConic()
    missing_coordinate: float | None = 0.0


DEFAULTS = Settings()
