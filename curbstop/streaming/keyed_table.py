"""A Parquet sink for micro-batch upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, max_by, struct
from pyspark.sql.types import StructType

from curbstop.operators.joins import lookup_join
from curbstop.operators.tables import union_labelled
from curbstop.sources.versions import Version, VersionedFolder

MAX_DELTAS = 16


class KeyedTable(VersionedFolder):
    """A merge-on-read table with one row per key, stored as a full snapshot plus one delta per later batch.

    Each batch writes only its own rows. After `max_deltas` deltas, the table is compacted into a new snapshot to keep
    reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_deltas: int = MAX_DELTAS,
    ):
        # A reader may still be using the previous full snapshot.
        super().__init__(spark, root, keep=2 * (max_deltas + 1))
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.keys = list(keys)
        self.max_deltas = max_deltas

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Idempotent: a batch replayed after a restart is not written twice."""
        active_versions = self._in_use()
        base = active_versions[-1] if active_versions else None
        if base and base.label.endswith(f"-batch-{batch_id}"):
            # The query's state advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        elif 0 < len(active_versions) <= self.max_deltas:
            self.commit(batch_df, f"delta-batch-{batch_id}", base)
        else:
            self.commit(
                self._newest([*map(self._load, active_versions), batch_df]),
                f"full-batch-{batch_id}",
                base,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_versions = self._in_use()
        if not active_versions:
            return self.spark.range(0).select(
                inline(array(lit(None).cast(self.schema)))
            )
        snapshot_df, *delta_dfs = map(self._load, active_versions)
        if not delta_dfs:
            return snapshot_df
        updates_df = self._newest(delta_dfs)
        return lookup_join(
            snapshot_df,
            updates_df.select(*self.keys),
            self.keys,
            "left_anti",
            null_safe=True,
        ).unionByName(updates_df)

    def _in_use(self) -> list[Version]:
        """Return the latest full snapshot and its subsequent deltas, oldest first."""
        versions = []
        for version in self.newest_first():
            versions.insert(0, version)
            if version.label.startswith("full"):
                break
        return versions

    def _load(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version.path)

    def _newest(self, dfs_oldest_first: list[DataFrame]) -> DataFrame:
        if len(dfs_oldest_first) == 1:
            return dfs_oldest_first[0]
        latest_row = max_by(struct(*self.schema.names), "_version").alias("_row")
        return (
            union_labelled("_version", dict(enumerate(dfs_oldest_first)))
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("_row.*")
        )
