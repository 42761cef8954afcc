from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwright.llm.edit_likeness import compute_edit_similarity, with_next_text
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_tuples

ROWS = [*((2**62 + n, generate_text(n)) for n in range(3)), (-3, "a"), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("rows", [[], [(1, "only")], ROWS])
def test_pairs_each_document_with_text_of_next_lower_id(spark, rows):
    sorted_rows = [
        (doc_id, text or "")
        for doc_id, text in sorted(
            rows, key=lambda row: (row[0] is None, -(row[0] or 0))
        )
    ]
    expected = [
        (*row, next_text)
        for row, (_, next_text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert Counter(
        collect_sorted_tuples(with_next_text(documents(spark, rows)))
    ) == Counter(expected)


def test_edited_text_is_more_similar_than_unrelated_text(spark):
    paired_df = with_next_text(
        documents(spark, [(n, generate_text(n, 200)) for n in range(20)])
    )
    results = compute_edit_similarity(
        paired_df.withColumn("edited", F.expr("left(text, length(text) - 200)"))
    ).collect()
    assert len(results) == 20 and all(
        row.near_next < 0.1 < 0.5 < row.near_edited < 1 for row in results
    )
