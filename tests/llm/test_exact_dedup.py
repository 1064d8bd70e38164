import pytest
from pyspark.sql import functions as F

from epitally.llm import exact_dedup, sieve
from epitally.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    run_specification,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe

LONG_TEXT = "x" * 300_000

# Each case is the input (doc_id, text) followed by the expected (keep_id, group_size, kept).
CASES = [
    (1, "a b", 3, 4, False),
    (2, "ab", 3, 4, False),
    (3, "a\t\v\fb", 3, 4, True),
    (4, "\r\na b", 3, 4, False),
    (5, "a\u00a0b", 5, 1, True),
    (6, "AB", 6, 1, True),
    (7, None, 9, 3, False),
    (8, "", 9, 3, False),
    (9, " ", 9, 3, True),
    (10, LONG_TEXT + "1", 10, 2, True),
    (11, LONG_TEXT + "2", 11, 1, True),
    (None, LONG_TEXT + "1", 10, 2, False),
    (12, "twice", 12, 2, True),
    (12, "twice", 12, 2, False),
    (12, "another text", 12, 1, True),
    (None, "without an id", None, 1, True),
]


def test_job_matches_sql_specification(spark, corpus):
    assert_same_rows(
        exact_duplicates(spark, corpus), run_specification(corpus, "exact_duplicates")
    )


@pytest.mark.parametrize("sieve_words", [sieve.SIEVE_WORDS, 1])
def test_deduplicates_edge_case_rows(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    df = with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, [case[:2] for case in CASES]),
        "kept",
        "size",
    )
    result = find_exact_duplicates(df)
    assert_same_rows(
        result.select("doc_id", "keep_id", "group_size", "kept"),
        [(c[0], *c[2:]) for c in CASES],
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [case[:2] for case in CASES if case[-1]],
    )


def test_only_duplicate_candidates_are_fully_hashed(spark, monkeypatch):
    def mock_digest(text_column):
        return F.when(F.col(text_column) == "copy", "digest").otherwise(
            F.raise_error("hashed a text that has no rival")
        )

    monkeypatch.setattr(exact_dedup, "content_digest", mock_digest)
    result = find_exact_duplicates(documents(spark, ["copy", "copy", "cozy", "longer"]))
    assert collect_column(result, "keep_id") == [0, 0, 2, 3]


def test_handles_skewed_duplicate_group(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 2, 'hot', string(id)) AS text"
    )
    group_sizes = (
        find_exact_duplicates(df)
        .groupBy("group_size")
        .agg(F.count("*"), F.count_if("kept"), F.min("keep_id"))
    )
    assert_same_rows(group_sizes, [(1, 20_000, 20_000, 0), (10_000, 10_000, 1, 2)])
