"""Plan and merge the adds, updates and soft deletes that sync the layer with billing.

The three sets are disjoint by service id. A quarantined billing row is never added, but it still updates its
layer row and prevents its removal. Ids that are duplicated in the layer are skipped entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    equal_null,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from curbstop.functions.geo import is_point_set, make_point
from curbstop.functions.text import empty_to_null, concat_flag_names
from curbstop.operators.joins import anti_join, lookup_join
from curbstop.operators.packing import join_packed
from curbstop.operators.sieve import bloom_prefilter, split_by_bloom_filter
from curbstop.operators.tables import (
    explode_records,
    find_rows_unique_to_one_table,
    union_all,
    union_labelled,
    prefix_columns,
)
from curbstop.schemas import (
    ATTRIBUTES,
    BILLED_SERVICE,
    CHANGE,
    CHANGE_OVERVIEW,
    LAYER,
    STATUS_NEW,
    STATUS_REMOVED,
    STORED_LAYER,
)

ADD = "add"
UPDATE = "update"
REMOVE = "remove"
ACTIONS = (ADD, UPDATE, REMOVE)

MISSING_COORDINATES = "missing_coordinates"

# Columns that must be non-null to insert a row into the layer.
REQUIRED_FOR_INSERT = ("location_id", "cycle", "sequence")

_ROW_DIFF_COLUMNS = ("service_id", "object_id", "action", "old", "new")


def find_change_candidate_ids(services: DataFrame, layer: DataFrame) -> DataFrame:
    """Return a superset of the `service_id` values that a plan will change.

    An id is excluded if its attributes match between billing and the layer, and its layer rows are active and have a
    point. Attributes are compared by a 64-bit hash, so a collision hides a difference with probability 1 in 2 ** 64.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*(part for name in ATTRIBUTES for part in (isnull(name), name)))
    hashes_by_source = {
        "billing": services.select("service_id", row_hash.alias("values")),
        "layer": layer.select(
            "service_id",
            when(is_active() & is_point_set("x", "y"), row_hash).alias("values"),
        ),
    }
    return find_rows_unique_to_one_table("side", hashes_by_source).select("service_id")


def add_candidates(exact_matches: DataFrame, layer: DataFrame) -> DataFrame:
    """Return the exact matches whose id is not in the uncleaned layer, using a null-safe comparison."""
    return anti_join(exact_matches, layer, ["service_id"], null_safe=True)


def is_missing_coordinates() -> Column:
    return col("x").isNull() | col("y").isNull()


def plan_adds(candidates: DataFrame) -> DataFrame:
    """Build new layer rows at their device's coordinates, marked as pending review."""
    return candidates.filter(~is_missing_coordinates()).select(
        *BILLED_SERVICE, "x", "y", _status_literal(STATUS_NEW)
    )


def join_with_layer(
    matched_services: DataFrame,
    clean_layer: DataFrame,
    how: str = "inner",
    pack: bool = False,
) -> DataFrame:
    """Join each service to its layer row, prefixing layer values with `layer_`. Set `pack` to use `join_packed`."""
    value_columns = [name for name in LAYER if name not in ("service_id", "object_id")]
    join_inputs = matched_services, prefix_columns(clean_layer, "layer_", value_columns)

    def join(services: DataFrame, layer: DataFrame) -> DataFrame:
        return services.join(layer, "service_id", how)

    return (
        join_packed(*join_inputs, ["service_id"], join) if pack else join(*join_inputs)
    )


def compare_with_layer(joined: DataFrame) -> DataFrame:
    """Add `changed_fields`, `new_status`, `new_x` and `new_y` to the output of `join_with_layer`.

    Surveyed coordinates take precedence, so device coordinates are used only where the layer has none. A service
    that reappears after removal is marked as new for staff to review.
    """
    should_fill_point = is_point_set("x", "y") & ~is_point_set("layer_x", "layer_y")
    is_reactivated = col("layer_status") == STATUS_REMOVED
    change_flags = {name: ~equal_null(name, f"layer_{name}") for name in ATTRIBUTES}
    changed_fields = concat_flag_names(
        {
            **change_flags,
            MISSING_COORDINATES: should_fill_point,
            "status": is_reactivated,
        }
    )
    return joined.withColumn("changed_fields", changed_fields).withColumns(
        {
            "changed_fields": empty_to_null(col("changed_fields")),
            "new_status": when(is_reactivated, STATUS_NEW).otherwise(
                col("layer_status")
            ),
            "new_x": when(should_fill_point, col("x")),
            "new_y": when(should_fill_point, col("y")),
        }
    )


def filter_changed_rows(comparison: DataFrame) -> DataFrame:
    return comparison.filter(col("changed_fields").isNotNull())


def plan_updates(changed_rows: DataFrame) -> DataFrame:
    """Return full replacement values for the changed rows."""
    new_columns = (col(f"new_{name}").alias(name) for name in ("status", "x", "y"))
    return changed_rows.select(*BILLED_SERVICE, "object_id", *new_columns)


def find_absent_from_billing(clean_layer: DataFrame, services: DataFrame) -> DataFrame:
    """Return the clean layer rows, of any status, whose id is not in the uncleaned service extract."""
    return anti_join(clean_layer, services, ["service_id"])


def is_active(status_column: str = "status") -> Column:
    """Return whether a layer row is not soft-deleted. A null status counts as active."""
    return ~col(status_column).eqNullSafe(STATUS_REMOVED)


def plan_removes(absent_rows: DataFrame) -> DataFrame:
    """Return the rows to soft-delete. There is no row limit, so review a dry run after an unusual extract."""
    return absent_rows.filter(is_active()).select(
        "service_id", "object_id", _status_literal(STATUS_REMOVED)
    )


def _status_literal(value: int) -> Column:
    return lit(value).cast("bigint").alias("status")


def change_set(**plans: DataFrame) -> DataFrame:
    """Union the plans, keyed by action, into one DataFrame with the `CHANGE` schema."""
    combined = union_labelled("action", plans)
    return combined.selectExpr(
        *(
            name if name in combined.columns else f"cast(null as {data_type}) as {name}"
            for name, data_type in CHANGE.items()
        )
    )


def overview(adds: DataFrame, changed_rows: DataFrame, removes: DataFrame) -> DataFrame:
    """Return one summary row per planned change, including the changed fields for updates."""
    updates = changed_rows.select(
        "service_id", "object_id", col("new_status").alias("status"), "changed_fields"
    )
    return union_labelled(
        "action", {ADD: adds, UPDATE: updates, REMOVE: removes}
    ).select(*CHANGE_OVERVIEW)


def editable_fields(prefix: str = "") -> dict[str, Column]:
    """Return the fields of a flat layer row that a run can change, with `x` and `y` combined into `shape`."""
    columns = {name: col(prefix + name) for name in (*ATTRIBUTES, "status")}
    return {**columns, "shape": make_point(col(f"{prefix}x"), col(f"{prefix}y"))}


def compute_row_diffs(flat_layer: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each layer row edited by `changes`, with its `action` and `editable_fields` as `old` and `new` structs."""
    old_values = editable_fields("stored.")
    incoming_values = editable_fields("edit.")
    is_update = col("action") == UPDATE
    should_fill_point = (
        is_update
        & is_point_set("edit.x", "edit.y")
        & ~is_point_set("stored.x", "stored.y")
    )
    should_overwrite = {
        **dict.fromkeys(ATTRIBUTES, is_update),
        "status": lit(True),
        "shape": should_fill_point,
    }
    new_values = {
        name: when(should_overwrite[name], incoming_values[name]).otherwise(
            old_values[name]
        )
        for name in old_values
    }
    structs = (
        struct(*(value.alias(name) for name, value in fields.items()))
        for fields in (old_values, new_values)
    )
    edits = changes.filter(col("action") != ADD)
    joined = (
        bloom_prefilter(flat_layer, edits, ["service_id"])
        .alias("stored")
        .join(edits.alias("edit"), "service_id")
    )
    return joined.select("service_id", "stored.object_id", "action", *structs).toDF(
        *_ROW_DIFF_COLUMNS
    )


def build_change_log(flat_layer: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per layer value modified by `changes`, with the old and new values as strings."""

    def build_entry(name: str) -> dict[str, Column | str]:
        old, new = col("old")[name], col("new")[name]
        field, logged_values = (
            (MISSING_COORDINATES, [lit(None)] * 2)
            if name == "shape"
            else (name, [old, new])
        )
        old_value, new_value = (value.cast("string") for value in logged_values)
        return {
            "field": field,
            "old_value": old_value,
            "new_value": new_value,
            "differs": ~old.eqNullSafe(new),
        }

    entries = compute_row_diffs(flat_layer, changes).select(
        *_ROW_DIFF_COLUMNS[:3], explode_records(map(build_entry, editable_fields()))
    )
    return entries.filter("differs").select(
        "service_id", "field", "action", "object_id", "old_value", "new_value"
    )


def is_missing_required_value() -> Column:
    return greatest(*map(isnull, REQUIRED_FOR_INSERT))


def is_rejected() -> Column:
    """Return whether a change set row is an add that is missing a required value."""
    return (col("action") == ADD) & is_missing_required_value()


def filter_accepted_adds(stored_layer: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the valid adds that are not already in the layer, so that no plan inserts a service twice."""
    existing_ids = _get_existing_ids(stored_layer)
    return anti_join(
        changes.filter((col("action") == ADD) & ~is_rejected()),
        existing_ids,
        ["service_id"],
        null_safe=True,
    )


def _get_existing_ids(stored_layer: DataFrame) -> DataFrame:
    return stored_layer.select(empty_to_null(col("service_id")).alias("service_id"))


def _build_insert_rows(adds: DataFrame) -> DataFrame:
    return adds.select(
        "service_id",
        *ATTRIBUTES,
        "status",
        make_point(col("x"), col("y")).alias("shape"),
    )


def merge_changes(stored_layer: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge `changes`, which must have at most one row per service id, into the stored layer. This is idempotent.

    Rows are matched on service id. A null in an update overwrites the existing value. A valid point is preserved, even
    if it was added after the plan was built. Inserted rows have no object id, global id or audit values, because the
    map server assigns those.
    """
    # Use an alias instead of renaming columns: the optimizer would otherwise propagate the plan's change detection
    # filter as a constraint for every combination of old and new names.
    edits = changes.filter(col("action") != ADD).alias("edit")
    is_update = col("action") == UPDATE
    should_fill_point = is_point_set("x", "y") & ~is_point_set("shape.x", "shape.y")
    incoming_values = {
        **{name: when(is_update, col(f"edit.{name}")) for name in ATTRIBUTES},
        "status": when(col("action").isNotNull(), col("edit.status")),
        "shape": when(is_update & should_fill_point, make_point(col("x"), col("y"))),
    }
    columns = {name: col(f"stored.{name}") for name in STORED_LAYER}
    columns.update(
        {
            name: value.otherwise(columns[name]).alias(name)
            for name, value in incoming_values.items()
        }
    )
    candidates, *unchanged = split_by_bloom_filter(
        stored_layer.select(*STORED_LAYER), edits, ["service_id"]
    )
    edited = lookup_join(candidates.alias("stored"), edits, ["service_id"]).select(
        *columns.values()
    )
    return union_all(
        [
            edited,
            *unchanged,
            _build_insert_rows(filter_accepted_adds(stored_layer, changes)),
        ]
    )


def merge_in_order(stored_layer: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge any number of changes per service into the layer, as if applied sequentially in `change_no` order.

    Only a service's first add can insert it, and edits before that insert are ignored. Of the remaining edits, the last
    update sets the attributes, the last edit sets the status, and the first valid point fills a missing one.
    """
    # Break ties on equal or null change_no by action: add, then update, then remove.
    sort_key = struct(
        "change_no", array_position(lit(list(ACTIONS)), col("action")).alias("step")
    )
    sequenced_changes = changes.withColumn("turn", sort_key)
    change_struct = struct("turn", *CHANGE)
    is_update = col("action") == UPDATE
    existing_ids = bloom_prefilter(
        _get_existing_ids(stored_layer),
        changes.filter(col("action") == ADD),
        ["service_id"],
    )
    grouped_adds = filter_accepted_adds(existing_ids, sequenced_changes).groupBy(
        "service_id"
    )
    edits = (
        lookup_join(
            sequenced_changes.filter(col("action") != ADD),
            grouped_adds.agg(F.min("turn").alias("added")),
            ["service_id"],
        )
        .filter(col("added").isNull() | (col("turn") > col("added")))
        .groupBy("service_id")
        .agg(
            bool_or(is_update).alias("updated"),
            F.max(when(is_update, change_struct)).alias("update"),
            F.max(change_struct).alias("edit"),
            F.min(
                when(is_update & is_point_set("x", "y"), struct("turn", "x", "y"))
            ).alias("point"),
        )
    )
    net_change = {name: coalesce("update", "edit")[name] for name in CHANGE}
    net_change |= {
        "status": col("edit.status"),
        "x": col("point.x"),
        "y": col("point.y"),
    }
    # Derive these two from top-level columns so that selecting the edited ids does not shuffle the structs.
    net_change |= {
        "service_id": col("service_id"),
        "action": when(col("updated"), UPDATE).otherwise(REMOVE),
    }
    first_adds = grouped_adds.agg(F.min(change_struct).alias("add")).select("add.*")
    layer_with_inserts = union_all(
        [stored_layer.select(*STORED_LAYER), _build_insert_rows(first_adds)]
    )
    return merge_changes(
        layer_with_inserts,
        edits.select(*(value.alias(name) for name, value in net_change.items())),
    )


def get_affected_rows(
    layer_before: DataFrame, changes: DataFrame, flat_layer_after: DataFrame
) -> DataFrame:
    """Return the post-merge state of the rows inserted or edited by `changes`, with their `action`."""
    applied_changes = changes.filter(col("action") != ADD).unionByName(
        filter_accepted_adds(layer_before, changes)
    )
    actions = applied_changes.select("action", col("service_id").alias("changed_id"))
    candidates = bloom_prefilter(flat_layer_after, changes, ["service_id"])
    return candidates.join(actions, equal_null("service_id", "changed_id")).select(
        "action", *LAYER
    )
