"""Output formats for the serving layer: JSON documents, scored sets and search-engine bulk requests."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key prefixes that the serving layer uses to look up documents.
HOME_PREFIX = "p:a:"
INTEREST_PREFIX = "p:i:"
PORTAL_PREFIX = "p:p:"
PARTNER_PREFIX = "p:u:"
PAID_PREFIX = "p:v:"
GROUP_PREFIX = "o:"
CHANNEL_PREFIXES = {
    "movie": "c:m:",
    "tv": "c:t:",
    "movie_src_b": "c:bm:",
    "tv_src_b": "c:bt:",
    "vip": "c:v:",
}
DEFAULT_KEY = "default"

BULK_BATCH_SIZE = 3000


def add_prefix(prefix: str, key: Column | str) -> Column:
    return F.concat(F.lit(prefix), key)


def _date_field(day: Column | date) -> Column:
    return F.date_format(F.lit(day), "yyyyMMdd").alias("date")


def build_list_document(
    ids_column: str, algorithm: Column | str, day: Column | date
) -> Column:
    """Build the JSON ``{"id": [...], "alg": algorithm, "date": day}``. A string ``algorithm`` is used as a literal."""
    return F.to_json(
        F.struct(
            F.col(ids_column).alias("id"),
            F.lit(algorithm).alias("alg"),
            _date_field(day),
        )
    )


def build_module_document(
    modules: Mapping[str, tuple[str, Column | str]], day: Column | date
) -> Column:
    """Build a JSON object with ``date`` and one module per ``name: (ids column, algorithm)`` with non-null ids."""
    fields = [
        F.when(
            F.isnotnull(ids_column),
            F.struct(F.col(ids_column).alias("id"), F.lit(algorithm).alias("alg")),
        ).alias(name)
        for name, (ids_column, algorithm) in modules.items()
    ]
    return F.to_json(F.struct(_date_field(day), *fields))


def build_keyed_documents(
    df: DataFrame,
    key: Column,
    document: Column,
    written_at: Column | date,
    ttl_days: int | None = None,
    msg_offset: Column | None = None,
) -> DataFrame:
    """Build rows of ``doc_key``, ``document``, ``written_at``, ``expires_at`` and ``msg_offset``.

    A date ``written_at`` is cast to midnight. Documents never expire unless ``ttl_days`` is set, and only those
    triggered by a message have an offset.
    """
    write_time = F.lit(written_at).cast("timestamp_ntz")
    expires_at = write_time + F.make_dt_interval(F.lit(ttl_days))
    documents = df.select(
        key, document, write_time, expires_at, F.lit(msg_offset).cast("bigint")
    )
    return documents.toDF(
        "doc_key", "document", "written_at", "expires_at", "msg_offset"
    )


def filter_unexpired(documents: DataFrame, as_of: datetime) -> DataFrame:
    """Keep documents that expire after ``as_of`` or have no expiry, such as scored sets and cache entries.

    Null documents are tombstones for deleted keys and are dropped.
    """
    if "document" in documents.columns:
        documents = documents.filter("document IS NOT NULL")
    if "expires_at" not in documents.columns:
        return documents
    return documents.filter(
        f"expires_at IS NULL OR expires_at > TIMESTAMP_NTZ'{as_of}'"
    )


def build_scored_sets(lists: DataFrame, key_expr: str) -> DataFrame:
    """Convert non-empty lists to ``doc_key`` and ``members``, scoring each of the ``items`` by reciprocal rank."""
    members_expr = "transform(items, (item, place) -> struct(item AS item, 1D / (place + 1) AS score)) AS members"
    return lists.filter("size(items) > 0").selectExpr(
        f"{key_expr} AS doc_key", members_expr
    )


def build_bulk_entry(index: Column, key_column: str, document_column: str) -> Column:
    """Build one key's bulk request lines: an index action and the document, or a delete action if it is null."""
    metadata = F.struct(index.alias("_index"), F.col(key_column).alias("_id"))
    action = F.to_json(
        F.create_map(F.nvl2(document_column, F.lit("index"), F.lit("delete")), metadata)
    )
    return F.concat_ws("\n", action, document_column)
