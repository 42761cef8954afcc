"""Catalogue processing jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.concurrency import side_by_side
from reelwright.jobs import datasets
from reelwright.jobs.run import Run
from reelwright.operators.frames import union_with_label
from reelwright.operators.ranges import compute_equal_count_ranges
from reelwright.plans.catalogue import mapping, titles, vectors
from reelwright.sources import jdbc
from reelwright.sources.scratch import materialize


def valid_titles(
    spark: SparkSession,
    tables: str,
    content_types: Sequence[str] | None = None,
    paid_only: bool = False,
    source: str | None = None,
    risk: int | None = None,
    **settings,
) -> DataFrame:
    """Return the eligible long-form titles with their preferred source, optionally filtering the programs first."""
    programs = datasets.current_programs(Run(spark, tables, **settings))
    return titles.valid_titles(
        titles.eligible_programs(programs, content_types, paid_only, source, risk)
    )


def title_vectors(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish one validated embedding per eligible title, and quarantine invalid lines with their rejection reason.

    Reads the text files under the ``vector_files`` setting, falling back to the ``vector_lines`` table if it is unset.
    """
    run = Run(spark, tables, **settings)
    parsed_lines, *catalogue = run.gather(
        datasets.parsed_vector_lines, datasets.current_programs, datasets.valid_titles
    )
    run.publish("rejected/vector_lines", vectors.get_invalid_lines(parsed_lines))
    return run.publish(
        datasets.title_vectors, vectors.title_vectors(parsed_lines, *catalogue)
    )


def catalogue_id_mapping(
    spark: SparkSession,
    tables: str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
    **settings,
) -> DataFrame:
    """Overwrite the live-to-staging ('a_to_b') and reverse id mappings in the store and, optionally, a database."""
    run = Run(spark, tables, **settings)
    catalogues = [
        mapping.prepare_live_programs(datasets.current_programs(run)),
        mapping.prepare_staging_programs(run.table("other_programs")),
    ]
    live, staging = side_by_side(spark, materialize, catalogues)
    directions = {"a_to_b": (live, staging), "b_to_a": (staging, live)}

    def overwrite_mapping(direction: str) -> DataFrame:
        id_mapping = run.publish(
            f"id_mapping_{direction}", mapping.map_ids(*directions[direction])
        )
        if jdbc_url:
            jdbc.replace_table(
                id_mapping, jdbc_url, f"id_mapping_{direction}", jdbc_properties or {}
            )
        return id_mapping

    mappings = side_by_side(spark, overwrite_mapping, directions)
    return union_with_label(dict(zip(directions, mappings, strict=True)), "direction")


def catalogue_read_ranges(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Split the catalogue into key ranges of equal row count for parallel database reads."""
    ranges = compute_equal_count_ranges(
        Run(spark, tables, **settings).table("programs"), "program_sk"
    )
    return ranges.toDF("range_no", "low_sk", "high_sk", "n_rows")
