"""Schemas for the source tables and the intermediate tables passed between stages.

A schema is an ordered mapping of column names to Spark SQL type names.
"""

from __future__ import annotations

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _string_fields(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


def _date_part_fields(prefix: str) -> Schema:
    return {f"{prefix}_{part}": "int" for part in ("cc", "yy", "mm", "dd")}


# Layer statuses set by the pipeline. All others are set by staff.
STATUS_NEW = 0
STATUS_REMOVED = 2

# Billing attributes replicated to the layer, in comparison order.
ATTRIBUTES: Schema = {
    "meter_number": "string",
    "location_id": "bigint",
    "location_on_property": "string",
    "service_type": "string",
    "meter_size": "string",
    "sequence": "bigint",
    "address": "string",
    "cycle": "bigint",
    "install_date": "timestamp_ntz",
    "meter_make": "string",
    "radio": "string",
    "register": "string",
    "jurisdiction": "string",
    "rate_class": "string",
    "customer_name": "string",
}

AUDIT: Schema = {
    "created_user": "string",
    "created_date": "timestamp_ntz",
    "last_edited_user": "string",
    "last_edited_date": "timestamp_ntz",
}

POINT: Schema = {"x": "double", "y": "double"}

BILLED_SERVICE: Schema = {"service_id": "string", **ATTRIBUTES, "cycle_route": "string"}

SERVICE: Schema = {**BILLED_SERVICE, "masked_meter_number": "string"}

INVENTORY: Schema = {
    "meter_number": "string",
    "customer_id": "bigint",
    "location_id": "bigint",
    "service_type": "string",
    "service_id": "string",
    "meter_status": "string",
    "meter_service": "string",
    "sequence": "bigint",
    "meter_size": "string",
    "multiplier": "double",
    "meter_make": "string",
    "meter_style": "string",
    "warehouse_code": "string",
    "install_date": "timestamp_ntz",
    "manufacture_date": "timestamp_ntz",
    "purchase_date": "timestamp_ntz",
    "radio": "string",
    "register": "string",
    "last_event_date": "timestamp_ntz",
    "last_event_type": "string",
    "data_issue_type": "string",
}

DEVICE: Schema = {
    "radio": "string",
    "register": "string",
    "device_install_date": "timestamp_ntz",
    "longitude": "double",
    "latitude": "double",
}

LAYER: Schema = {
    "object_id": "bigint",
    "service_id": "string",
    **ATTRIBUTES,
    **POINT,
    "status": "bigint",
    **AUDIT,
}

STORED_LAYER: Schema = {
    "object_id": "bigint",
    "service_id": "string",
    **ATTRIBUTES,
    **AUDIT,
    "status": "bigint",
    "shape": "struct<x:double,y:double>",
    "global_id": "string",
}

# Adds, updates and removes in one table. Columns that an action does not use are null.
CHANGE: Schema = {
    "action": "string",
    **BILLED_SERVICE,
    "object_id": "bigint",
    "status": "bigint",
    **POINT,
}

# A streaming change event. `change_no` is a sequence number that orders each service's changes.
NUMBERED_CHANGE: Schema = {"change_no": "bigint", **CHANGE}

# Change summary for manual review before a run is approved.
CHANGE_OVERVIEW: Schema = {
    "action": "string",
    "service_id": "string",
    "object_id": "bigint",
    "status": "bigint",
    "changed_fields": "string",
}

BILLING_TABLES: dict[str, Schema] = {
    "meter": {
        "meter_number": "string",
        "location_id": "bigint",
        "service_type": "string",
        "sequence": "bigint",
        **_string_fields(
            "status_code",
            "meter_service",
            "meter_size",
            "make_code",
            "style_code",
            "warehouse_code",
        ),
        **_date_part_fields("install"),
        **_date_part_fields("made"),
    },
    "meter_purchase": {"meter_number": "string", "purchase_packed": "int"},
    "meter_attribute": _string_fields("meter_number", "attr_type", "attr_value"),
    "meter_event": {
        **_string_fields("meter_number", "event_type"),
        **_date_part_fields("event"),
        "time_packed": "int",
    },
    "agreement": {
        "customer_id": "bigint",
        "location_id": "bigint",
        **_string_fields("service_type", "status_code"),
        **_date_part_fields("start"),
        **_date_part_fields("end"),
    },
    "service_point": {
        "location_id": "bigint",
        "service_type": "string",
        "sequence": "bigint",
        "placement_code": "string",
    },
    "location_account": {
        "location_id": "bigint",
        **_string_fields("cycle", "route", "jurisdiction", "rate_class"),
    },
    "location_address": {
        "location_id": "bigint",
        **_string_fields(
            "house_number",
            "pre_direction",
            "street_name",
            "street_suffix",
            "post_direction",
            "unit",
        ),
    },
    "account_holder": {"customer_id": "bigint", "customer_name": "string"},
    "code_lookup": _string_fields("application", "code_type", "code", "description"),
}

SOURCE_TABLES: dict[str, Schema] = {
    **BILLING_TABLES,
    "device_feed": {"line_no": "bigint", "line": "string"},
    "meter_layer": STORED_LAYER,
}
