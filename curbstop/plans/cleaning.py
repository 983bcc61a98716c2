"""Join key validation for each source, plus validation and projection of device coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from curbstop.functions.geo import is_suspect_position, project_coordinates
from curbstop.operators.screening import NotEmptyCheck, Screen, UniqueCheck
from curbstop.operators.tables import explode_records
from curbstop.settings import DEFAULTS, Settings

IDENTIFIERS = ("radio", "register")

# Check for duplicate service ids first so that they are reported even if the rows have no equipment identifiers.
BILLING_VALIDATOR = Screen(
    UniqueCheck("service_id"), NotEmptyCheck(*IDENTIFIERS), UniqueCheck(*IDENTIFIERS)
)
DEVICE_VALIDATOR = Screen(NotEmptyCheck(*IDENTIFIERS), UniqueCheck(*IDENTIFIERS))
LAYER_VALIDATOR = Screen(NotEmptyCheck("service_id"), UniqueCheck("service_id"))


def unpivot_identifiers(df: DataFrame, *id_columns: str, prefix: str = "") -> DataFrame:
    """Unpivot radio and register into two rows, with the value in `identifier` and the column name in `kind`."""
    return df.select(
        *id_columns,
        explode_records(
            {"kind": kind, "identifier": col(prefix + kind)} for kind in IDENTIFIERS
        ),
    )


def has_suspect_position(settings: Settings = DEFAULTS) -> Column:
    """Return whether a device row's position is missing or outside the service area."""
    return is_suspect_position(col("latitude"), col("longitude"), settings.area)


def with_projected_coordinates(
    devices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add projected `x` and `y` coordinates to every device, including those with suspect positions."""
    x, y = project_coordinates(col("latitude"), col("longitude"), settings.projection)
    fill_value = lit(settings.missing_coordinate).cast("double")
    return devices.withColumns(
        {"x": coalesce(x, fill_value), "y": coalesce(y, fill_value)}
    )
