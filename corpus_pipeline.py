"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory, which holds the
model training data and the benchmark. Every stage except the last preserves its input schema.
All stages process texts of any length without truncation and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwright.llm import (
    decontamination,
    jobs,
    language_id,
    packing,
    simhash,
    toxicity,
)
from reelwright.llm.tables import read_corpus_table
from reelwright.sources.scratch import new_scratch_path, short_lived_scratch


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no confidently identified language, including null texts and texts without letters."""
    return language_id.filter_identified_language(
        docs, jobs.fit_language_model(spark, sf_dir)
    )


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null texts, empty texts and duplicate rows are kept."""
    return toxicity.drop_toxic_documents(docs, jobs.fit_toxicity_model(spark, sf_dir))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts, empty texts and duplicate rows are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, sequence and offset of each document chunk. A null text yields only the EOS token."""
    return packing.pack_pieces(jobs.tokenize_with_checksums(docs), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("language_id", identified_language),
    ("toxicity", not_toxic),
    ("simhash_near_dedup", one_per_group),
    ("benchmark_decontamination", not_in_benchmark),
    ("best_fit_packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; an empty table yields an empty result.

    Each stage's output is checkpointed as Parquet under spark.checkpoint.dir, so losing an executor only
    reruns tasks of the current stage. A stage's own scratch data is released when it finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        checkpoint_path = new_scratch_path(spark)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs
