"""Versioned datasets with atomic publishing, so downstream jobs never read a partial write.

Each version is written to a new directory and becomes visible only when its manifest is written, as the last step.
Nothing is renamed, overwritten or deleted, which makes this safe on object stores and for readers that are still
scanning the previous version. ``Store.superseded`` lists the versions that a retention policy may expire.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelwright.operators.frames import get_task_count
from reelwright.sources import files
from reelwright.sources.layout import dictionary_options

_BUCKET_COLUMN = "key_bucket"


class DatasetNotPublishedError(LookupError):
    """Raised when a dataset has neither a latest version nor a backup."""


@dataclass(frozen=True)
class Version:
    """A published version: a label that sorts in publish order, the data directory, and the parsed manifest."""

    label: str
    data: str
    manifest: dict

    @property
    def number(self) -> int:
        return int(self.label.split("-")[0])


def _bucket_expr(layout: dict) -> Column:
    """Return the bucket ID of the lookup key. Keys are hashed as strings so that integer width does not matter."""
    return F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in layout["lookup_key"])),
        F.lit(layout["buckets"]),
    )


class Store:
    """Reads and writes the datasets of one environment and product line under a shared root directory.

    ``buckets`` is the bucket count for datasets written with a lookup key. It defaults to one per shuffle task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "prod",
        product: str = "default",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.buckets = buckets
        self.root = f"{str(root).rstrip('/')}/{environment}/{product}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @contextmanager
    def new_version(self, name: str, **manifest) -> Iterator[str]:
        """Yield an output path and commit it as the latest version if the block succeeds.

        The version number is assigned at commit, so a slow writer is not shadowed by faster ones that started later.
        """
        folder = uuid.uuid4().hex
        yield f"{self.path(name)}/{folder}"
        self._announce(name, folder, manifest)

    def write(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = (),
        file_format: str = "parquet",
        rows_per_file: int = 0,
        lookup_key: Sequence[str] = (),
        **manifest,
    ) -> Version:
        """Write ``df`` as the latest version. The previous version becomes the backup.

        The output is partitioned by the ``by`` columns, which must not be null. If ``lookup_key`` is given, rows
        are also hash-bucketed on those columns, which lets ``lookup`` prune most partitions.
        """
        folder = uuid.uuid4().hex
        layout = {
            "schema": df.schema.jsonValue(),
            "by": list(by),
            "format": file_format,
        }
        if lookup_key:
            layout |= {
                "lookup_key": list(lookup_key),
                "buckets": self.buckets or get_task_count(self.spark),
            }
            df = df.withColumn(_BUCKET_COLUMN, _bucket_expr(layout)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            by = [*by, _BUCKET_COLUMN]
        writer = (
            df.write.format(file_format)
            .option("maxRecordsPerFile", rows_per_file)
            .partitionBy(*by)
        )
        writer.options(**dictionary_options(df)).save(f"{self.path(name)}/{folder}")
        return self._announce(name, folder, {**layout, **manifest})

    def share(
        self, name: str, parent: Version, partition_spec: Mapping[str, str], **manifest
    ) -> Version:
        """Publish the rows of ``parent`` matching ``partition_spec`` as the latest version of ``name``, without copying.

        The files still belong to ``parent`` and expire with it. ``parent`` should be partitioned by those columns.
        """
        parent_ref = {
            "part_of": parent.data.removeprefix(f"{self.root}/"),
            "part": dict(partition_spec),
        }
        return self._announce(
            name, uuid.uuid4().hex, {**parent.manifest, **manifest, **parent_ref}
        )

    def publish(
        self, name: str, df: DataFrame, by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Write ``df`` as the latest version and return it read back from storage."""
        return self.load(self.write(name, df, by, **options))

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the committed versions that are still available, newest first."""
        entries = set(files.list_directory(self.spark, self._manifests(name)))
        for label in sorted(
            (entry[:-5] for entry in entries if entry.endswith(".json")), reverse=True
        ):
            if f"{label}.withdrawn" in entries:
                continue
            try:
                manifest = json.loads(
                    files.read_text(self.spark, f"{self._manifests(name)}/{label}.json")
                )
            except json.JSONDecodeError:
                continue
            version = self._version(name, label, manifest)
            if files.exists(self.spark, version.data):
                yield version

    def find(self, name: str) -> Version | None:
        return next(self.versions(name), None)

    def latest(self, name: str) -> Version:
        """Return the latest version, falling back to the backup if it is unavailable."""
        version = self.find(name)
        if version is None:
            raise DatasetNotPublishedError(
                f"{name} has neither a latest nor a backup version under {self.root}"
            )
        return version

    def read(self, name: str) -> DataFrame:
        return self.load(self.latest(name))

    def load(self, version: Version) -> DataFrame:
        return self._read_folder(version.data, version.manifest)

    def lookup(self, version: Version, keys: DataFrame) -> DataFrame:
        """Semi-join the dataset with ``keys`` on all key columns, reading only the buckets that hold those keys."""
        buckets = None
        if "lookup_key" in version.manifest:
            # Collects at most one row per bucket.
            buckets = [
                row[0]
                for row in keys.select(_bucket_expr(version.manifest))
                .distinct()
                .collect()
            ]
        df = self._read_folder(version.data, version.manifest, buckets)
        return df.join(keys, keys.columns, "left_semi").select(*df.columns)

    def withdraw(self, name: str) -> None:
        """Roll back a bad latest version so that readers get the backup."""
        files.write_text(
            self.spark,
            f"{self._manifests(name)}/{self.latest(name).label}.withdrawn",
            "",
        )

    def superseded(self, name: str) -> list[Version]:
        """Return the versions older than the backup that own their data files. These are no longer served to readers."""
        versions = list(self.versions(name))
        snapshots = [
            version for version in versions if not version.manifest.get("changes_only")
        ]
        older = (
            versions[versions.index(snapshots[1]) + 1 :] if len(snapshots) > 1 else []
        )
        return [version for version in older if "part_of" not in version.manifest]

    def _version(self, name: str, label: str, manifest: dict) -> Version:
        return Version(
            label,
            self.path(manifest.get("part_of", f"{name}/{label.split('-')[1]}")),
            manifest,
        )

    def _announce(self, name: str, folder: str, manifest: dict) -> Version:
        entries = files.list_directory(self.spark, self._manifests(name))
        version_number = int(entries[-1].split("-")[0]) + 1 if entries else 1
        version = self._version(name, f"{version_number:010d}-{folder}", manifest)
        files.write_text(
            self.spark,
            f"{self._manifests(name)}/{version.label}.json",
            json.dumps(manifest),
        )
        return version

    def _manifests(self, name: str) -> str:
        return f"{self.path(name)}/_versions"

    def _read_folder(
        self, folder: str, layout: dict, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        df = self.spark.read.format(layout["format"]).schema(schema).load(folder)
        for column, value in layout.get("part", {}).items():
            df = df.filter(F.col(column) == value)
        # An empty version has no bucket partitions, so the bucket column may be missing.
        if "lookup_key" in layout and _BUCKET_COLUMN in df.columns:
            df = (
                df
                if buckets is None
                else df.filter(F.col(_BUCKET_COLUMN).isin(buckets))
            ).drop(_BUCKET_COLUMN)
        if not layout["by"]:
            return df
        # Spark reads empty-string partition values back as null.
        string_columns = [
            column for column in layout["by"] if schema[column].dataType == StringType()
        ]
        return (df.fillna("", string_columns) if string_columns else df).select(
            *schema.names
        )
