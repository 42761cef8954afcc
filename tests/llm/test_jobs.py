import zlib
from functools import cache
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelwright.llm import jobs
from reelwright.llm.tables import SCHEMAS
from reelwright.llm.tokens import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def sample(tables):
    return {
        name: pq.read_table(f"{tables}/{name}.parquet").to_pandas() for name in SCHEMAS
    }


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str, eos_id: int) -> np.ndarray:
    return np.array(
        [*tokenizer(name).encode(text, add_special_tokens=False).ids, eos_id], "<u4"
    )


def contaminated_doc_ids(sample) -> set[int]:
    corpus = sample["documents"]
    return {
        doc_id
        for doc_id, text in zip(corpus.doc_id, corpus.text)
        if any(item in text for item in sample["benchmark"].text)
    }


def test_language_accuracy_on_held_out_set(spark, tables, sample):
    result = (
        jobs.document_languages(spark, tables).toPandas().merge(sample["documents"])
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() >= 0.99 and result.rejected.mean() <= 0.005


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, tables, sample):
    result = (
        jobs.document_toxicity(spark, tables)
        .where("held_out")
        .toPandas()
        .merge(sample["labels"])
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id)
    toxic = result[result.toxic == 1]
    clean = result[result.toxic == 0]
    assert toxic.predicted.mean() >= 0.6 and clean.predicted.mean() <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, sample):
    corpus = sample["documents"].copy()
    labels = sample["labels"].copy()
    corpus.loc[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus.doc_id], "lang"
    ] = "hidden"
    labels["toxic"] = [
        int(zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels.doc_id
    ]
    corpus.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    assert "hidden" not in jobs.fit_language_model(spark, str(tmp_path)).languages
    assert not jobs.fit_toxicity_model(spark, str(tmp_path)).weights.any()


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, tables, sample):
    result = jobs.document_shards(spark, tables).toPandas().merge(sample["documents"])
    assert result.groupby("shard").size().to_dict() == dict.fromkeys(
        range(8), len(sample["documents"]) // 8
    )
    encoded = [text.encode() for text in result.text]
    assert list(zip(result["size"], result.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded
    ]


def test_packed_sequence_count_is_near_lower_bound(spark, tables, sample):
    result = jobs.packing_plan(spark, tables).toPandas()
    assert set(result.doc_id) == set(sample["documents"].doc_id)
    assert (
        result.sequence_id.nunique() <= result.length.sum() / jobs.SEQUENCE_LENGTH + 2
    )
    for piece in result.merge(sample["documents"])[::20].itertuples():
        token_ids = reference_token_ids(
            jobs.TOKENIZER, piece.text, jobs.END_OF_DOCUMENT
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )


def test_token_records_contain_every_document_in_order(spark, tables, sample):
    corpus = sample["documents"].sort_values("doc_id")
    token_ids = [
        reference_token_ids(jobs.RECORD_TOKENIZER, text, jobs.END_OF_RECORD)
        for text in corpus.text
    ]
    expected = zip(
        corpus.doc_id,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_tuples(
        jobs.token_records(spark, tables).drop("record")
    ) == list(expected)


def test_unmodified_documents_pass_manifest_audit(spark, tables, sample, tmp_path):
    jobs.document_proofs(spark, tables, str(tmp_path))
    assert jobs.document_audit(spark, tables, str(tmp_path)).where(
        "verified"
    ).count() == len(sample["documents"])


def test_sharding_treats_null_text_as_empty(spark, tmp_path):
    schema = ", ".join(map(" ".join, SCHEMAS["documents"].items()))
    pq.write_table(
        make_arrow_table(schema, [{"doc_id": 1}]), tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(
        jobs.document_shards(spark, str(tmp_path)), "size", "text_crc32", "slot"
    ) == [(1, 0, 0)]


def test_high_quality_documents_score_better_than_low_quality(spark, tables, sample):
    result = jobs.quality_likeness(spark, tables).toPandas().merge(sample["labels"])
    high_quality_scores, low_quality_scores = (
        result.score[result.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.9


def test_flags_exactly_the_documents_with_benchmark_passages(spark, tables, sample):
    flagged = (
        jobs.benchmark_contamination(spark, tables).where("contaminated").collect()
    )
    assert {row.doc_id for row in flagged} == contaminated_doc_ids(sample) != set()


def test_exact_duplicates_share_a_simhash_group(spark, tables, sample):
    result = jobs.simhash_groups(spark, tables).toPandas().merge(sample["documents"])
    assert result.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (result.groupby("text").component_id.nunique() == 1).all()
    assert (
        result.groupby("component_id").doc_id.transform("min") == result.component_id
    ).all()


def test_page_archive_matches_reference_sql(spark, tables, sample):
    expected = (
        duckdb.connect().register("pages", sample["pages"]).sql(jobs.PAGE_ARCHIVE_SQL)
    )
    assert_same_rows(jobs.page_archive(spark, tables), expected.to_arrow_table())


def test_pipeline_drops_duplicate_contaminated_and_toxic_documents(
    spark, tables, sample
):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, tables).select("doc_id").collect()
    }
    corpus = sample["documents"].merge(sample["labels"], how="left")
    assert corpus[
        corpus.doc_id.isin(retained_ids)
    ].text.is_unique and not retained_ids & contaminated_doc_ids(sample)
    assert corpus[corpus.toxic == 1].doc_id.isin(retained_ids).mean() < 0.25
    clean = corpus[
        (corpus.toxic == 0)
        & ~corpus.text.duplicated(keep=False)
        & ~corpus.doc_id.isin(contaminated_doc_ids(sample))
    ]
    assert clean.doc_id.isin(retained_ids).mean() > 0.95


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tables, name, stage):
    input_df = documents(
        spark,
        [row for row in EDGE_CASE_ROWS if row[0] in (9001, 9002, 9006, 9008, None)],
    )
    result_df = stage(spark, input_df, tables)
    per_doc_df = (
        result_df.where("piece = 0") if name == "best_fit_packing" else result_df
    )
    assert per_doc_df.count() == {"language_id": 4, "simhash_near_dedup": 4}.get(
        name, 6
    )
    assert name == "best_fit_packing" or result_df.columns == input_df.columns


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    for name, columns in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(", ".join(map(" ".join, columns.items())), []),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
