"""Upserts by key on plain Parquet, used for serving documents and streaming job state."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.sources.store import DatasetNotPublishedError, Store, Version


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus deltas. The latest write of a key replaces all its rows.

    Write cost scales with the batch size, not the table size. Every ``compact_after`` writes, the deltas are
    compacted into a new snapshot. Writes are idempotent, so batches can be safely replayed.
    """

    def __init__(
        self, store: Store, name: str, key: Sequence[str], compact_after: int = 16
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.compact_after = compact_after

    def exists(self) -> bool:
        return self.store.find(self.name) is not None

    def create(self, schema_ddl: str) -> "KeyedTable":
        """Create an empty table with the given schema if the table doesn't exist."""
        if not self.exists():
            self.store.write(
                self.name, self.store.spark.createDataFrame([], schema_ddl).limit(0)
            )
        return self

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self.store.publish(self.name, df)

    def upsert(self, df: DataFrame, **layout_options) -> DataFrame:
        """Replace the rows of every key in ``df``, and return ``df`` as stored with ``layout_options``."""
        stored = self.store.publish(
            self.name, df, changes_only=self.exists(), **layout_options
        )
        versions = self._versions()
        if len(versions) > self.compact_after:
            self.store.publish(
                self.name,
                self._resolve(versions),
                lookup_key=self.key,
                folded_up_to=versions[0].label,
            )
        return stored

    def newer(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` that sort after all stored rows of their key by ``order_by``, with nulls first."""
        sort_key = F.struct(*order_by)
        latest_stored = (
            self.read(df.select(*self.key))
            .groupBy(*self.key)
            .agg(F.max(sort_key).alias("_stored"))
        )
        joined = df.join(latest_stored, self.key, "left")
        return joined.filter(
            F.isnull("_stored") | (sort_key > F.col("_stored"))
        ).select(*df.columns)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``keys`` is given, return only their rows and scan only their buckets."""
        versions = self._versions()
        if not versions:
            raise DatasetNotPublishedError(
                f"{self.name} has never been written under {self.store.root}"
            )
        return self._resolve(versions, keys)

    def _resolve(
        self, versions: Sequence[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        *deltas, snapshot = map(
            self.store.load if keys is None else partial(self.store.lookup, keys=keys),
            versions,
        )
        if not deltas:
            return snapshot
        updates = reduce(
            DataFrame.unionByName,
            (delta.withColumn("_age", F.lit(age)) for age, delta in enumerate(deltas)),
        )
        unchanged = snapshot.join(updates, self.key, "left_anti")
        if len(deltas) > 1:
            latest_writes = updates.groupBy(*self.key).agg(F.min("_age").alias("_age"))
            updates = updates.join(latest_writes, [*self.key, "_age"], "left_semi")
        return unchanged.unionByName(updates.drop("_age")).select(*snapshot.columns)

    def _versions(self) -> list[Version]:
        """Return the deltas, newest first, then the snapshot. Includes deltas published during a compaction."""
        deltas, snapshot = [], None
        for version in self.store.versions(self.name):
            if snapshot and version.label <= snapshot.manifest.get(
                "folded_up_to", snapshot.label
            ):
                break
            if version.manifest.get("changes_only"):
                deltas.append(version)
            else:
                snapshot = version
        return [*deltas, snapshot] if snapshot else deltas
