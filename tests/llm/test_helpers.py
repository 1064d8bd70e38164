from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from epitally.llm import features, sieve
from epitally.llm.features import code_points, count_features, map_texts, ngram_hashes
from epitally.llm.sieve import BloomFilter
from epitally.llm.training import labelled_sample
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import create_dataframe


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = with_conflicting_columns(spark.range(20_000).toDF("number"))
    matched_df, unmatched_df = BloomFilter(spark.range(0, 20_000, 10), "id").split(
        df, "number"
    )
    matched_keys = {row.number for row in matched_df.collect()}
    assert matched_keys >= set(range(0, 20_000, 10)) and len(matched_keys) < 2_010
    assert (
        unmatched_df.count() == 20_000 - len(matched_keys)
        and matched_df.columns == unmatched_df.columns == df.columns
    )


def test_saturated_bloom_filter_matches_all_keys(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    assert (
        BloomFilter(spark.range(1_000), "id").passing(spark.range(5_000), "id").count()
        == 5_000
    )


def test_ngram_hashes_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(1, 60, "ab")
    unchunked_hashes = np.concatenate(list(ngram_hashes(code_points(text), (1, 3, 4))))
    ngram_counts = Counter(
        text[i : i + order] for order in (1, 3, 4) for i in range(len(text) - order + 1)
    )
    assert sorted(Counter(unchunked_hashes.tolist()).values()) == sorted(
        ngram_counts.values()
    )
    monkeypatch.setattr(features, "CHARACTERS_AT_ONCE", 7)
    assert sorted(
        np.concatenate(list(ngram_hashes(code_points(text), (1, 3, 4))))
    ) == sorted(unchunked_hashes)


def test_features_are_counted_per_label(spark):
    examples = create_dataframe(
        spark, "label int, text string", [(0, "aab"), (0, "a"), (1, "b"), (1, None)]
    )
    counts = count_features(
        examples, lambda text: [code_points(text).astype(np.uint64)]
    )
    assert sorted(map(tuple, counts.collect())) == [(0, 97, 3), (0, 98, 1), (1, 98, 1)]


def test_invalid_utf8_bytes_are_replaced(spark):
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert (
        malformed_df.select(map_texts(str.upper, "string", "text")).first()[0]
        == "A\ufffd"
    )


def test_labelled_sample_respects_limits_and_is_deterministic(spark):
    docs_df = documents(
        spark, [f"{number:010}" for number in range(300)] + ["x" * 5_000]
    )
    labels_df = create_dataframe(
        spark,
        "doc_id bigint, good int",
        [(i, i % 2) for i in range(301)] + [(0, 1), (1, None), (None, 1)],
    )

    def collect_sample(df, max_rows, max_chars):
        return sorted(
            labelled_sample(
                df, labels_df, "good", max_rows, max_chars, "doc_id", "text"
            ).collect()
        )

    assert len(collect_sample(docs_df, 50, 10_000)) == 50
    assert len(
        sample := collect_sample(docs_df, 500, 200)
    ) == 20 and sample == collect_sample(docs_df.repartition(7), 500, 200)
    assert [row.label for row in collect_sample(docs_df.union(docs_df), 500, 10_000)][
        :3
    ] == [1, 1, 0]
