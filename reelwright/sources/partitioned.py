"""External partitioned Parquet tables in the Spark catalog, with idempotent partition overwrites."""

import hashlib
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators.frames import repartition_for_write
from reelwright.sources import files
from reelwright.sources.scratch import materialize

Partition = dict[str, str]

# Prevent concurrent jobs from seeing a new table before its partitions are registered.
_table_creation_lock = threading.Lock()


def catalog_name(path: str) -> str:
    """Derive a table name from the path's basename, plus a hash to avoid collisions between stores."""
    return f"{path.rsplit('/', 1)[-1]}_{hashlib.sha256(path.encode()).hexdigest()[:10]}"


class PartitionedTable:
    """A table at ``path`` with the DDL schema ``columns``. Partition values must be dates, numbers or plain words."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        by: Sequence[str],
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.by = list(by)
        self.name = name or catalog_name(path)

    def create(self) -> None:
        """Create the table and recover its existing partitions, unless it is already in the catalog."""
        with _table_creation_lock:
            if not self.spark.catalog.tableExists(self.name):
                self._register()

    def _register(self) -> None:
        location = (
            files.ensure_directory(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({", ".join(self.by)}) LOCATION '{location}'"""
        )
        self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        self.create()
        return self.spark.table(self.name)

    def partitions(self) -> list[Partition]:
        """Return the registered partitions, with their values as strings."""
        if not files.exists(self.spark, self.path):
            return []
        self.create()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            dict(part.split("=", 1) for part in row[0].split("/"))
            for row in partition_rows
        ]

    def load(
        self, df: DataFrame, should_overwrite: Callable[[Partition], bool]
    ) -> None:
        """Overwrite the partitions matching ``should_overwrite`` with ``df``, leaving all others untouched.

        Dynamic partition overwrite alone would leave stale rows in a partition for which a rerun produces no
        data, so such partitions are truncated explicitly.
        """
        columns = self.read().columns
        stale_partitions = [
            partition for partition in self.partitions() if should_overwrite(partition)
        ]
        if stale_partitions:
            df = materialize(df)
            partition_rows = (
                df.selectExpr(*(f"string({column})" for column in self.by))
                .distinct()
                .collect()
            )
            incoming_partitions = set(map(tuple, partition_rows))
            stale_partitions = [
                partition
                for partition in stale_partitions
                if tuple(partition.values()) not in incoming_partitions
            ]
        repartition_for_write(
            df.select(*columns), self.by, columns[0]
        ).write.insertInto(self.name, overwrite=True)
        data_columns = ", ".join(column for column in columns if column not in self.by)
        for partition in stale_partitions:
            spec = ", ".join(
                f"{column} = '{value}'" for column, value in partition.items()
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {data_columns} FROM {{rows}} LIMIT 0",
                rows=df,
            )


def register_table(
    dataset_path: str, folder: str, df: DataFrame, by: Sequence[str]
) -> None:
    """Recreate a dataset's table over the ``folder`` holding ``df``. The table is external, so no files are deleted."""
    name = catalog_name(dataset_path)
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    schema_ddl = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
    PartitionedTable(df.sparkSession, folder, schema_ddl, by, name).create()
