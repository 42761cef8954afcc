"""Helpers for building small DataFrames and comparing results with DuckDB."""

import json
import os
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.jobs.run import Run
from reelwright.portable_sql import get_dependencies, select_text
from reelwright.sources.tables import SCHEMAS

# Results are rounded to 9 decimals, and floating-point error can round a halfway value in either direction.
TOLERANCE = 5e-9
RUN_DAY = date(2024, 7, 1)
TOTALS_SCHEMA = "uid string, title_id string, content_type string, optime timestamp_ntz, score double"


def sample_tables_path(size: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def make_arrow_table(schema_ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts; columns omitted from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema_ddl: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def write_tables(folder: Path, **rows: list) -> str:
    """Write all input tables to ``folder`` as Parquet; tables not given in ``rows`` are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def movie(key: int, sid: str, **changes) -> dict:
    """Build a catalogue row that defaults to an online 100-minute movie."""
    defaults = {
        "content_type": "movie",
        "video_type": 0,
        "feature_type": 1,
        "status": 1,
        "duration_min": 100,
    }
    return {
        "program_sk": key,
        "sid": sid,
        "parent_sid": sid,
        "title": sid,
        **defaults,
        **changes,
    }


def play(day: date, user_id: str | None, program_sk: int, **changes) -> dict:
    """Build a play log row that defaults to a valid 100-minute play."""
    defaults = {
        "play_time": datetime(day.year, day.month, day.day, 20),
        "play_type": "positive",
        "end_event": "selfEnd",
    }
    return {
        "day_p": day,
        "user_id": user_id,
        "program_sk": program_sk,
        "duration": 6000,
        **defaults,
        **changes,
    }


def read_served_json(run: Run, name: str) -> dict[str, dict]:
    """Return a serving table's parsed JSON documents by key, asserting that keys are unique."""
    rows = (
        run.in_service(name, datetime(2024, 7, 1))
        .select("doc_key", "document")
        .collect()
    )
    assert len(rows) == len(dict(rows))
    return {key: json.loads(document) for key, document in rows}


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of two matrices; all-zero rows score 0."""
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / np.where(norms > 0, norms, 1)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, so that their order doesn't depend on partitioning."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_ranked_lists(
    df: DataFrame, key: str, item_col: str, rank_col: str = "rank"
) -> dict:
    """Collect one ranked list per key, asserting that ranks are consecutive from 1."""
    items_by_key: dict = {}
    for group_key, rank, item in collect_sorted_tuples(df, key, rank_col, item_col):
        items_by_key.setdefault(group_key, []).append(item)
        assert rank == len(items_by_key[group_key])
    return items_by_key


class Expected:
    """DuckDB test oracle over a folder of input tables that materialises the library's SQL statements by name."""

    def __init__(self, folder: str, rewrite: Callable[[str], str] = str):
        self.connection = duckdb.connect(config={"threads": 2, "memory_limit": "2GB"})
        self.rewrite = rewrite
        self.built: set[str] = set()
        for name in SCHEMAS:
            self.connection.read_parquet(f"{folder}/{name}.parquet").to_table(name)

    def define(self, name: str, query: str) -> None:
        """Create or replace a table; statements materialised afterwards read this version."""
        self.connection.execute(f"CREATE OR REPLACE TABLE {name} AS {query}")
        self.built.add(name)

    def need(self, *names: str) -> "Expected":
        for name in names:
            if name not in self.built:
                self.need(*get_dependencies(name)).define(
                    name, self.rewrite(select_text(name))
                )
        return self

    def table(self, name: str) -> pa.Table:
        return self.need(name).query(f"SELECT * FROM {name}")

    def query(self, query: str, **tables: DataFrame | pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return self.connection.sql(query).to_arrow_table()

    def rows(self, query: str, **tables: DataFrame | pa.Table) -> list[tuple]:
        return list(
            zip(
                *(column.to_pylist() for column in self.query(query, **tables).columns),
                strict=True,
            )
        )


def _is_float(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        data_type.value_type if pa.types.is_list(data_type) else data_type
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``TOLERANCE``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert duckdb.from_arrow(actual).types == duckdb.from_arrow(expected).types
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda field: _is_float(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, left, right in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths of {name} differ"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if _is_float(left.type):
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-7,
                atol=TOLERANCE,
                err_msg=name,
            )
        elif not left.equals(right):
            pairs = enumerate(zip(left.to_pylist(), right.to_pylist(), strict=True))
            mismatches = [(index, pair) for index, pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{len(mismatches)} values of {name} differ, such as {mismatches[:3]}"


def corrupt_other_buckets(folder: str, key: str, lookup_keys: set) -> int:
    """Corrupt the Parquet files that contain none of ``lookup_keys``, so that reading any of them fails."""
    parquet_files = Path(folder).rglob("*.parquet")
    unmatched_files = [
        file
        for file in parquet_files
        if lookup_keys.isdisjoint(pq.read_table(file)[key].to_pylist())
    ]
    for file in unmatched_files:
        file.write_bytes(b"unreadable")
    return len(unmatched_files)
