import math
import re

import numpy as np
import pytest

from reelwright.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic_documents,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    generate_text,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words that stand in for real insults.
INSULTS = ["grubnik", "grubnax", "zorkel", "vexmop"]


def make_insult(n: int) -> str:
    return f"{generate_text(-n - 1, 4)[:-1]} {INSULTS[n // 5 % 4]}"


def make_document_text(n: int) -> str:
    return (
        f"{generate_text(n, 30)} {make_insult(n)}! {generate_text(n + 5000, 30)}"
        if n % 5 == 0
        else generate_text(n, 60)
    )


def train(spark, config=ToxicityTrainingConfig()):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (9001, 1),
        (7777, 1),
    ]
    corpus_df = documents(
        spark, [(n, make_document_text(n)) for n in range(400)] + EDGE_CASE_ROWS
    )
    return train_toxicity_model(corpus_df, make_df(spark, LABEL_SCHEMA, labels), config)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def scores(spark, model, rows):
    return (
        documents(spark, rows).select("doc_id", score_toxicity("text", model)).collect()
    )


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    for n, prediction in scores(
        spark, model, [(n, make_document_text(n)) for n in range(1000, 1200)]
    ):
        assert (prediction.score >= 0.7) == (n % 5 == 0)
        assert [
            make_document_text(n)[span.start : span.end]
            for span in prediction.offending
        ] == [make_insult(n)] * (n % 5 == 0)


def test_document_score_is_noisy_or_of_sentence_scores(model):
    prediction = model.predict(
        [f"{make_insult(0)}. {generate_text(1, 20)}\n{make_insult(10)}"], 0.0
    )[0].as_py()
    assert len(prediction["offending"]) == 4
    non_toxic_prob = math.exp(-model.leak) * math.prod(
        1 - sentence["score"] for sentence in prediction["offending"]
    )
    assert prediction["score"] == pytest.approx(1 - non_toxic_prob)


def test_classifies_long_documents_correctly(model):
    clean_score, toxic_score = (
        model.predict([LONG_TEXT, f"{LONG_TEXT} {make_insult(0)}"], 0.5)
        .field("score")
        .to_pylist()
    )
    assert clean_score < 0.7 < toxic_score


def test_stemming_detects_unseen_word_forms(model):
    assert (
        model.predict(["What GRUBNIKS, such zorkelish talk"], 0.5)[0].as_py()["score"]
        > 0.7
    )


def test_edge_case_rows(spark, model):
    results = scores(spark, model, EDGE_CASE_ROWS)
    assert len(results) == len(EDGE_CASE_ROWS) and all(
        0 <= prediction.score < 0.7 and not prediction.offending
        for _, prediction in results
    )
    assert dict(results)[9001] == dict(results)[9002]


def test_model_learns_with_small_sample_limits(spark):
    model = train(
        spark,
        ToxicityTrainingConfig(sample_rows=60, sample_bytes=20_000, bucket_bits=18),
    )
    assert np.array_equal(
        model.predict([make_document_text(1000), make_document_text(1001)], 0.5)
        .field("score")
        .to_numpy()
        > 0.7,
        [1, 0],
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    input_df = documents(spark, [(1, make_document_text(5)), (2, None), (2, None)])
    assert (
        drop_toxic_documents(input_df, model).collect()
        == input_df.filter("doc_id = 2").collect()
    )


def test_empty_tables(spark, model):
    assert scores(spark, model, []) == []
    untrained_model = train_toxicity_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert scores(spark, untrained_model, [(1, make_document_text(5))])[0][1].score == 0


def test_scores_match_reference_noisy_or_over_distinct_words_per_sentence(model):
    def score(text: str) -> float:
        return model.predict([text], 1)[0]["score"].as_py()

    def non_toxic_prob(sentence: str) -> float:
        return math.prod(
            (1 - score(word)) / (1 - score("")) for word in set(plain_words(sentence))
        )

    for text in (
        make_document_text(1000),
        make_document_text(1001),
        "Zorkel, zorkel!\nzorkel grubnik? The end",
    ):
        assert score(text) == pytest.approx(
            1
            - (1 - score(""))
            * math.prod(map(non_toxic_prob, re.split("[.!?\n]", text)))
        )
