"""Measure each document's fingerprint similarity to an edited copy and to an unrelated document.

A near-duplicate threshold should lie between the two similarities.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.spot_signatures import (
    jaccard,
    length_partition,
    meets_jaccard_threshold,
    signature_digest,
    spot_signatures,
)
from reelwright.operators.frames import get_task_count
from reelwright.operators.ranking import first_per_key

_RANGES_PER_TASK = 8


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add next_text, the text of the next document in descending id order, wrapping from the last to the first.

    Documents are range-partitioned by id, and each range gets a copy of the next range's first document. This
    shuffles the texts once and avoids a global window. Null ids sort last, and ties are broken by text. Null texts
    become empty strings, other columns are dropped, and empty input gives empty output.
    """
    spark = documents.sparkSession
    n_ranges = _RANGES_PER_TASK * get_task_count(spark)
    rows = documents.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.expr("nvl(double(doc_id), -1e300)").alias("place"),
    )
    quantiles = rows.approxQuantile(
        "place", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketed = (
        Bucketizer(splits=splits, inputCol="place", outputCol="range")
        .transform(rows)
        .drop("place")
    )
    order = [F.desc_nulls_last("doc_id"), F.asc("text")]

    # Collects only one row per range.
    max_ids = sorted(bucketed.groupBy("range").agg(F.max("doc_id")).collect())
    range_links = [
        (range_id, max_id, max_ids[(i + 1) % len(max_ids)][0])
        for i, (range_id, max_id) in enumerate(max_ids)
    ]
    range_lookup = F.broadcast(
        spark.createDataFrame(range_links, "lender double, top bigint, borrower double")
    )
    first_rows = first_per_key(
        bucketed.join(range_lookup, F.expr("range = lender AND doc_id <=> top")),
        ["range"],
        order,
    )
    boundary_rows = first_rows.selectExpr(
        "doc_id", "text", "borrower AS range", "true AS guest"
    )
    combined = bucketed.withColumn("guest", F.lit(False)).unionByName(boundary_rows)
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("guest", *order)
    )
    return (
        combined.withColumn("next_text", next_text)
        .filter("NOT guest")
        .select("doc_id", "text", "next_text")
    )


def compute_edit_similarity(
    edited_documents: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Fingerprint ``text`` and ``edited``, and compute the Jaccard similarity of ``text`` to ``edited`` and ``next_text``.

    ``next_is_near_duplicate`` is the result of the pruned comparison at ``threshold``. Returns one row per input
    row, with its doc_id; other input columns are dropped.
    """
    signatures = edited_documents.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures("text").alias("own"),
        spot_signatures("edited").alias("changed"),
        spot_signatures("next_text").alias("following"),
    )
    return signatures.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        signature_digest("own").alias("fingerprint"),
        signature_digest("changed").alias("edited_fingerprint"),
        jaccard("own", "changed").alias("near_edited"),
        jaccard("own", "following").alias("near_next"),
        length_partition(F.size("own"), threshold).alias("length_partition"),
        meets_jaccard_threshold("own", "following", threshold).alias(
            "next_is_near_duplicate"
        ),
    )
