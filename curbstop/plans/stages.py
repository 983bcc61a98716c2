"""The pipeline stages of a run and their dependencies.

services, devices, layer             ->  flagged_*  ->  *_quarantine, clean_*
clean_billing, clean_devices         ->  radio_pairs  ->  exact_matches, loose_ends  ->  mismatches
services, clean_devices              ->  matched_services
exact_matches, layer                 ->  add_candidates  ->  adds
matched_services, clean_layer        ->  comparison  ->  changed  ->  updates
clean_layer, services                ->  absent  ->  removes
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from curbstop.concurrency import LazyCache, run_concurrently
from curbstop.operators.packing import join_packed
from curbstop.operators.screening import DROP_REASON_COLUMN, Screen
from curbstop.operators.sieve import should_use_bloom_filter, may_match, bloom_prefilter
from curbstop.operators.tables import find_rows_unique_to_one_table, union_all
from curbstop.plans import changes, matching
from curbstop.plans.cleaning import (
    BILLING_VALIDATOR,
    DEVICE_VALIDATOR,
    IDENTIFIERS,
    LAYER_VALIDATOR,
    has_suspect_position,
    with_projected_coordinates,
)
from curbstop.schemas import DEVICE
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.scratch import Scratch, kept_in, get_result_scratch
from curbstop.sources.tables import Tables

# Up to this many columns, sorting rows a few times is cheaper than materializing and joining them.
NARROW_COLUMNS = 8

# Of the reports derived from the service extract, only matched services includes this column.
MASKED_METER_COLUMN = "masked_meter_number"

INPUTS = ("services", "inventory", "devices", "layer")

# Maps each clean stage to the input it validates and the stage that flags that input's rows.
VALIDATED_STAGES = {
    "clean_billing": ("services", "flagged_billing"),
    "clean_devices": ("devices", "flagged_devices"),
    "clean_layer": ("layer", "flagged_layer"),
}

# A single DataFrame, or a pair: rows that require a shuffle, and rows simply selected from materialized tables.
Parts = DataFrame | tuple[DataFrame, DataFrame]


class stage:
    """Mark a `Stages` method as a lazily built, memoized stage. Only the first of a `Parts` pair is materialized."""

    def __init__(self, build: Callable[[Stages], Parts]):
        self.build = build
        self.__doc__ = build.__doc__

    def __get__(self, instance: Stages | None, owner: type | None = None):
        return self if instance is None else instance[self.build.__name__]


class Stages:
    """All stages of a run, derived from the services, inventory, devices and layer tables in `inputs`.

    Stages are evaluated lazily, so a job reads and computes only those it needs. List the stages that the job
    reads more than once in `stored`: they are computed once and materialized in scratch space.
    Stages in `given` are used as-is instead of being derived, and should be cheap to re-read.
    With `counting`, input rows and rows dropped by validation are counted during materialization.
    """

    def __init__(
        self,
        inputs: Tables,
        settings: Settings = DEFAULTS,
        stored: Iterable[str] = (),
        given: Mapping[str, DataFrame] | None = None,
        counting: bool = False,
    ):
        self.inputs = inputs
        self.given = given or {}
        self.settings = settings
        self.stored = frozenset(stored)
        self.counting = counting
        self.scratch = Scratch(within=get_result_scratch(), codec="zstd")
        self._n_rows: dict[str, int] = {}
        self._n_dropped: dict[str, int] = {}
        self._built = LazyCache(self._build)
        self._may_be_lone = LazyCache(self._sieve_lone)

    def __getitem__(self, name: str) -> DataFrame:
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        parts = (
            self.given[name]
            if name in self.given
            else getattr(Stages, name).build(self)
        )
        df, *passthrough_dfs = parts if isinstance(parts, tuple) else (parts,)
        return union_all(
            [self._store(name, df) if name in self.stored else df, *passthrough_dfs]
        )

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        if self.counting and name in INPUTS:
            stored, self._n_rows[name] = self.scratch.materialize_counting(df, name)
        elif self.counting and DROP_REASON_COLUMN in df.columns:
            stored, self._n_dropped[name] = self.scratch.materialize_counting(
                df, name, isnotnull(DROP_REASON_COLUMN)
            )
        else:
            stored = self.scratch.materialize(df, name)
        return stored

    def n_rows(self, name: str) -> int | None:
        """Return the row count of an input or clean stage, or None if counting would require another pass."""
        source, *flagged_stages = VALIDATED_STAGES.get(name, (name,))
        if not (
            self.counting
            and source in INPUTS
            and self.stored.issuperset([source, *flagged_stages])
        ):
            return None
        self._side_by_side(source, *flagged_stages)
        return self._n_rows[source] - sum(
            self._n_dropped[stage_name] for stage_name in flagged_stages
        )

    def _flagged(self, name: str, validator: Screen, df: DataFrame) -> Parts:
        in_parts = name in self.stored and should_use_bloom_filter(df)
        return (
            validator.flag_in_parts(df, self.scratch)
            if in_parts
            else validator.flag(df)
        )

    def _at_hand(self, *names: str) -> bool:
        return all(name in self.stored or name in self.given for name in names)

    def _pairs_are_shared(self) -> bool:
        """Return whether matched services can reuse the materialized pairs and re-join only quarantined rows."""
        return self._at_hand("flagged_billing", "radio_pairs")

    def _sieve_lone(self, key: str) -> Column:
        return may_match(
            find_rows_unique_to_one_table(
                "side", {name: self[name].select(key) for name in ("services", "layer")}
            ),
            [key],
        )

    def _lone(self, *names: str) -> list[DataFrame]:
        """Return the stages, prefiltered when worthwhile to service IDs that may be unique to billing or the layer."""
        if not (
            self._at_hand("services", "flagged_layer")
            and should_use_bloom_filter(self.layer)
        ):
            return [self[name] for name in names]
        may_be_unmatched = self._may_be_lone["service_id"]
        return [self[name].filter(may_be_unmatched) for name in names]

    def store_now(self) -> Stages:
        """Materialize the `stored` stages, running independent ones concurrently."""
        self._side_by_side(*self.stored)
        return self

    def _side_by_side(self, *names: str) -> list[DataFrame]:
        return run_concurrently(
            SparkSession.active(), (partial(self.__getitem__, name) for name in names)
        )

    @stage
    def services(self) -> DataFrame:
        return self.inputs["services"]

    @stage
    def inventory(self) -> DataFrame:
        with kept_in(self.scratch):
            return self.inputs["inventory"]

    @stage
    def devices(self) -> DataFrame:
        return with_projected_coordinates(self.inputs["devices"], self.settings)

    @stage
    def layer(self) -> DataFrame:
        return self.inputs["layer"]

    @stage
    def suspect_devices(self) -> DataFrame:
        return self.devices.filter(has_suspect_position(self.settings)).select(*DEVICE)

    @stage
    def flagged_billing(self) -> Parts:
        return self._flagged("flagged_billing", BILLING_VALIDATOR, self.services)

    @stage
    def flagged_devices(self) -> Parts:
        return self._flagged("flagged_devices", DEVICE_VALIDATOR, self.devices)

    @stage
    def flagged_layer(self) -> Parts:
        return self._flagged("flagged_layer", LAYER_VALIDATOR, self.layer)

    @stage
    def billing_quarantine(self) -> DataFrame:
        return BILLING_VALIDATOR.reported(self.flagged_billing).drop(
            MASKED_METER_COLUMN
        )

    @stage
    def device_quarantine(self) -> DataFrame:
        return DEVICE_VALIDATOR.reported(self.flagged_devices)

    @stage
    def layer_quarantine(self) -> DataFrame:
        return LAYER_VALIDATOR.reported(self.flagged_layer)

    @stage
    def clean_billing(self) -> DataFrame:
        if "flagged_billing" in self.stored:
            return BILLING_VALIDATOR.passed(self.flagged_billing).drop(
                MASKED_METER_COLUMN
            )
        services = self.services.drop(MASKED_METER_COLUMN)
        if len(services.columns) <= NARROW_COLUMNS:
            return BILLING_VALIDATOR.clean(services)
        stored = (
            services
            if "services" in self.stored
            else self.scratch.materialize(services, "services")
        )
        return BILLING_VALIDATOR.clean_wide(stored)

    @stage
    def clean_devices(self) -> DataFrame:
        if "flagged_devices" in self.stored:
            return DEVICE_VALIDATOR.passed(self.flagged_devices)
        return DEVICE_VALIDATOR.clean(self.devices)

    @stage
    def clean_layer(self) -> DataFrame:
        if "flagged_layer" in self.stored:
            return LAYER_VALIDATOR.passed(self.flagged_layer)
        return LAYER_VALIDATOR.clean_wide(self.layer)

    @stage
    def radio_pairs(self) -> DataFrame:
        if self._pairs_are_shared():
            flagged, devices = self._side_by_side("flagged_billing", "clean_devices")
            return join_packed(
                BILLING_VALIDATOR.passed(flagged),
                devices,
                IDENTIFIERS,
                matching.pair_by_radio,
            )
        return matching.pair_by_radio(
            *self._side_by_side("clean_billing", "clean_devices")
        )

    @stage
    def exact_matches(self) -> DataFrame:
        return matching.exact_matches(self.radio_pairs).drop(MASKED_METER_COLUMN)

    @stage
    def loose_ends(self) -> DataFrame:
        return matching.loose_ends(self.radio_pairs).drop(MASKED_METER_COLUMN)

    @stage
    def mismatches(self) -> DataFrame:
        return matching.mismatches(self.loose_ends)

    @stage
    def matched_services(self) -> Parts:
        if self._pairs_are_shared():
            dropped = BILLING_VALIDATOR.dropped(self.flagged_billing)
            devices = bloom_prefilter(self.clean_devices, dropped, ["radio"])
            return matching.left_join_devices(
                dropped, devices
            ), matching.left_matches_from_pairs(self.radio_pairs)
        return matching.left_join_devices(
            *self._side_by_side("services", "clean_devices")
        )

    @stage
    def comparison(self) -> DataFrame:
        join_inputs = self._side_by_side("matched_services", "clean_layer")
        return changes.compare_with_layer(
            changes.join_with_layer(*join_inputs, pack=self._pairs_are_shared())
        )

    @stage
    def changed(self) -> DataFrame:
        return changes.filter_changed_rows(self.comparison)

    @stage
    def add_candidates(self) -> DataFrame:
        return changes.add_candidates(*self._lone("exact_matches", "layer"))

    @stage
    def absent(self) -> DataFrame:
        return changes.find_absent_from_billing(*self._lone("clean_layer", "services"))

    @stage
    def adds(self) -> DataFrame:
        return changes.plan_adds(self.add_candidates)

    @stage
    def updates(self) -> DataFrame:
        return changes.plan_updates(self.changed)

    @stage
    def removes(self) -> DataFrame:
        return changes.plan_removes(self.absent)

    @stage
    def change_set(self) -> DataFrame:
        return changes.change_set(
            add=self.adds, update=self.updates, remove=self.removes
        )

    @stage
    def overview(self) -> DataFrame:
        return changes.overview(self.adds, self.changed, self.removes)
