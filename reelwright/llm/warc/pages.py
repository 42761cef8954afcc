"""Build and read WARC archives of web pages with deduplicated payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.text import to_utf8_bytes
from reelwright.llm.warc.source import read_warc
from reelwright.operators.joins import salted_join
from reelwright.sources.scratch import materialize

_PAGE_ID_HEADER = "WARC-Page-ID"
# The profile that the WARC standard defines for revisits of an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a column of 40 hex digits to 32 base32 digits, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _PLAIN_DIGITS, _BASE32_DIGITS)


def _make_record_id(page: Column, sha1: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so that references between records stay valid across task retries."""
    digest = F.sha2(
        F.to_json(
            F.struct(page.alias("page"), sha1.alias("sha1"), F.lit(date).alias("date"))
        ),
        256,
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def build_page_records(pages: DataFrame, date: str, min_bytes: int = 0) -> DataFrame:
    """Build one ``write_warc`` record per (page_id, url, html) row, with capture time ``date`` (ISO 8601, UTC).

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least ``min_bytes``
    are deduplicated: the page with the largest id becomes the response record, and the others become revisit
    records that refer to it and have no payload.

    Null ids sort lowest, and ties on id are broken by the greatest url. Rows that match on all three columns
    produce identical records. A null url omits the target URI. Other columns are ignored.
    """
    hashed = pages.select(
        F.struct("page_id", "url").alias("page"), to_utf8_bytes("html").alias("payload")
    )
    hashed = hashed.withColumn("sha1", F.sha1("payload"))
    digest_groups = hashed.filter(F.length("payload") >= min_bytes).groupBy("sha1")
    duplicates = (
        digest_groups.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = salted_join(hashed, materialize(duplicates), ["sha1"], ["page"], "left")
    is_revisit = F.col("original").isNotNull() & (F.col("original") != F.col("page"))
    headers = {
        _PAGE_ID_HEADER: F.col("page.page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    return joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _make_record_id(F.col("page"), F.col("sha1"), date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("page.url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        F.when(
            is_revisit, _make_record_id(F.col("original"), F.col("sha1"), date)
        ).alias("refers_to"),
        F.create_map(
            *(part for name, value in headers.items() for part in (F.lit(name), value))
        ).alias("headers"),
        F.lit(200).alias("http_status"),
        F.lit("text/html; charset=utf-8").alias("http_content_type"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def read_archived_pages(spark: SparkSession, path: str, **options) -> DataFrame:
    """List the pages in archives of ``build_page_records`` output, computing sizes and digests from stored payloads.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to (the page_id of a
    revisit's response) and url. A revisit has the size and digest of its response, or nulls if that is missing.
    """
    page_id = F.col("headers")[_PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id")
    common_columns = ["record_type", "target_uri", "headers"]
    raw_responses = read_warc(
        spark,
        path,
        [*common_columns, "record_id", "payload"],
        "record_type = 'response'",
        **options
    )
    responses = materialize(
        raw_responses.withColumn("sha1", F.sha1("payload")).select(
            page_id,
            F.length("payload").cast("bigint").alias("payload_bytes"),
            _hex_to_base32("sha1").alias("payload_digest"),
            "record_type",
            F.lit(None).cast("bigint").alias("refers_to"),
            F.col("target_uri").alias("url"),
            "record_id",
        )
    )
    raw_revisits = read_warc(
        spark,
        path,
        [*common_columns, "refers_to"],
        "record_type = 'revisit'",
        **options
    )
    revisits = materialize(
        raw_revisits.select(
            page_id,
            "record_type",
            F.col("target_uri").alias("url"),
            F.col("refers_to").alias("record_id"),
        )
    )
    originals = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    resolved_revisits = salted_join(
        revisits, originals.distinct(), ["record_id"], ["page_id", "url"], "left"
    )
    return responses.unionByName(resolved_revisits).drop("record_id")
