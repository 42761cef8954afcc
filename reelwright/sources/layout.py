"""Parquet write options that control the physical layout of output files."""

from pyspark.sql import DataFrame

# Lists repeat the same ids heavily, but a full catalogue of ids exceeds Parquet's default 1 MB dictionary page.
_LIST_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 16 << 20,
    "parquet.page.size": 4 << 20,
}


def dictionary_options(df: DataFrame) -> dict[str, int]:
    """Return larger Parquet page size options if ``df`` holds id lists, either as arrays or as ranked rows."""
    has_id_arrays = any(
        (name, "array<string>") in df.dtypes for name in ("items", "ids")
    )
    return (
        _LIST_PARQUET_OPTIONS
        if has_id_arrays or {"uid", "rank", "title_id"} <= set(df.columns)
        else {}
    )
