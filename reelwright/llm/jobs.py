"""Jobs that run the corpus operators on full tables with production settings.

Each job takes a SparkSession and the directory containing the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm import (
    cross_entropy,
    decontamination,
    language_id,
    packing,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from reelwright.llm.chat import format_conversations
from reelwright.llm.hard_negatives import mine_hard_negatives
from reelwright.llm.merkle import Manifest, build_manifest, proof_digest
from reelwright.llm.spot_signatures import near_duplicate_classes
from reelwright.llm.tables import in_fold, read_corpus_table
from reelwright.llm.text import to_utf8_bytes
from reelwright.llm.token_files.dataset import (
    read_index,
    read_records,
    write_token_files,
)
from reelwright.llm.warc.pages import read_archived_pages, build_page_records
from reelwright.llm.warc.source import write_warc
from reelwright.sources.files import ensure_directory
from reelwright.sources.scratch import new_scratch_path

# (number of folds, index of the fold held out from training)
LANGUAGE_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)
N_SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
RECORD_TOKENIZER = "byte_bpe_50k.json"
END_OF_RECORD = 2
ANCHOR_INTERVAL = 100
# Placeholder: every WARC record requires a date, but the pages have none.
UNKNOWN_CAPTURE_DATE = "1970-01-01T00:00:00Z"

# DuckDB SQL equivalent of page_archive's output.
PAGE_ARCHIVE_SQL = """
WITH hashed AS (SELECT page_id, url, strlen(coalesce(html, '')) AS size, sha1(coalesce(html, '')) AS hex FROM pages),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY hex) AS original FROM hashed)
SELECT page_id, size AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)]
        FOR n IN range(32)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to, url
FROM grouped
"""


def fit_language_model(spark: SparkSession, folder: str) -> language_id.LanguageModel:
    """Train the language identification model on the documents outside the held-out fold."""
    documents = read_corpus_table(spark, folder, "documents")
    return language_id.train_language_model(
        documents.filter(~in_fold(*LANGUAGE_HOLDOUT))
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return toxicity.train_toxicity_model(
        read_corpus_table(spark, folder, "documents"), labels
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add ids_crc32, the checksum of each piece's token ids."""
    path = tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_folder)
    pieces = tokens.tokenize_documents(
        documents, path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether the prediction is rejected.

    held_out flags the quarter of the documents excluded from training.
    """
    predictions = read_corpus_table(spark, tables, "documents").withColumn(
        "language",
        language_id.predict_language("text", fit_language_model(spark, tables)),
    )
    return predictions.select(
        "doc_id",
        in_fold(*LANGUAGE_HOLDOUT).eqNullSafe(True).alias("held_out"),
        "language.*",
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and size.

    The balancing rule (``law``) is ``rows``: shard row counts differ by at most one. Size is the text's UTF-8 byte
    length plus one. Adding a shard moves every shard boundary on the curve, so grown_shard is null.
    """
    size = (F.length(to_utf8_bytes("text")).cast("bigint") + 1).alias("size")
    metadata = read_corpus_table(spark, tables, "documents").select(
        "doc_id",
        "lang",
        "source",
        size,
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return sharding.assign_hilbert_shards(
        metadata, ["lang", "source", "size"], N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and the positions of its offending sentences.

    held_out flags the third of the documents whose labels were excluded from training.
    """
    scored = read_corpus_table(spark, tables, "documents").withColumn(
        "toxicity", toxicity.score_toxicity("text", fit_toxicity_model(spark, tables))
    )
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).eqNullSafe(True).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        "toxicity.offending",
    )


def packing_plan(
    spark: SparkSession, tables: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum in place of its token ids."""
    pieces = tokenize_with_checksums(
        read_corpus_table(spark, tables, "documents"), tokenizer_folder
    )
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def quality_likeness(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality subset and the corpus; lower is better."""
    high_quality_labels = read_corpus_table(spark, tables, "labels").filter(
        "quality = 1"
    )
    return cross_entropy.cross_entropy_difference(
        read_corpus_table(spark, tables, "documents"), high_quality_labels
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return whether each document contains a benchmark item, its highest similarity (0 if none), and the matches."""
    with_matches = decontamination.with_benchmark_matches(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text"),
        read_corpus_table(spark, tables, "benchmark"),
    )
    return with_matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "nvl(array_max(matches.similarity), 0) AS similarity",
        "matches",
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, tables, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def spot_signature_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents into near-duplicate classes, linking those with a spot signature similarity of at least 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, tables, "documents"))


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Format all conversations as training text, with the spans of the assistant's turns."""
    return format_conversations(read_corpus_table(spark, tables, "conversations"))


def page_archive(
    spark: SparkSession, tables: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, deduplicating payloads, and return them as read back from the archive.

    ``archive`` is a new output directory, by default under spark.checkpoint.dir.
    """
    folder = ensure_directory(spark, archive or new_scratch_path(spark))
    write_warc(
        build_page_records(
            read_corpus_table(spark, tables, "pages"), UNKNOWN_CAPTURE_DATE
        ),
        folder,
    )
    return read_archived_pages(spark, folder, partitionBytes=16 << 20)


def token_records(
    spark: SparkSession,
    tables: str,
    dataset: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as binary records, then read them back via the index and list them with checksums.

    ``dataset`` is a new output directory, by default under spark.checkpoint.dir.
    """
    folder = dataset or new_scratch_path(spark)
    tokenizer_path = tokens.resolve_tokenizer_path(RECORD_TOKENIZER, tokenizer_folder)
    write_token_files(
        read_corpus_table(spark, tables, "documents"),
        folder,
        tokenizer_path,
        END_OF_RECORD,
    )
    records = read_records(read_index(spark, folder), folder)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "record"
    )


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives, using every row whose id is a multiple of ``ANCHOR_INTERVAL`` as an anchor."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0)


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five positives for every hundredth embedding, each with five negatives that score nearly as high."""
    return mine_training_triples(read_corpus_table(spark, tables, "embeddings"))


def audit_manifest(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify each manifest row against ``documents``, returning a digest in place of its proof."""
    return manifest.verify(documents).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def document_proofs(
    spark: SparkSession, tables: str, manifest: str | None = None
) -> DataFrame:
    """Build a Merkle manifest over all documents and return each document's inclusion proof.

    ``manifest`` is a new output directory, by default under spark.checkpoint.dir.
    """
    return build_manifest(
        read_corpus_table(spark, tables, "documents"), manifest
    ).proofs()


def document_audit(spark: SparkSession, tables: str, manifest: str) -> DataFrame:
    """Verify all documents against the manifest stored in ``manifest`` and report whether each is unchanged."""
    return audit_manifest(
        Manifest.read(spark, manifest), read_corpus_table(spark, tables, "documents")
    )
