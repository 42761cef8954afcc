"""Schemas and helpers for the corpus tables that the jobs read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.sources.tables import table_path

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the required columns of ``<folder>/<name>.parquet``, cast to their schema types. All are nullable."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(
        *(F.col(column).cast(data_type) for column, data_type in SCHEMAS[name].items())
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``num_folds``, equals ``fold``; null for a null id.

    A document's fold assignment does not depend on the rest of the corpus.
    """
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
