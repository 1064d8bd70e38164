import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from epitally.llm import decontamination
from epitally.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    generate_text,
    run_specification,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe


def benchmark(spark, items):
    return with_conflicting_columns(
        create_dataframe(spark, "item_id bigint, text string", items)
    )


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(doc_id, text, items, ngram_size):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        for ngram in filter(
            None,
            (
                item[i : i + ngram_size]
                for i in range(max(len(item) - ngram_size + 1, 1))
            ),
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_job_matches_sql_specification(spark, corpus):
    expected = run_specification(corpus, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, corpus), expected)


@pytest.mark.parametrize(
    "size, vocabulary", [(13, ["a", "B"]), (7, ["a", "é", "É"]), (3, list("abcdefg"))]
)
def test_matches_brute_force_on_small_vocabularies(spark, size, vocabulary):
    rng = random.Random(size)
    items = [(n, ", ".join(rng.choices(vocabulary, k=n))) for n in range(3, 24)] + [
        (1, "rare"),
        (2, "a rare"),
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=n * 3) + ["rare"] * (n % 2)))
        for n in range(60)
    ]
    result = find_contamination(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), benchmark(spark, items), size
    )
    assert_same_rows(
        result, [brute_force_contamination(*row, items, size) for row in rows]
    )


def test_decontaminates_edge_case_rows(spark):
    item = generate_text(1, 13)
    null_id_item = generate_text(2, 20)
    items = [
        (10, item),
        (10, item),
        (9, item.upper()),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    rows = [
        (1, f"{generate_text(3, 247)} {item}"),
        (2, f"{generate_text(3, 248)} {item}"),
        (3, item.rpartition(" ")[0]),
        (4, f"{generate_text(4, 50_000)} {item}"),
        (5, item),
        (5, item),
        (5, "clean"),
        (5, "clean"),
        (None, null_id_item.replace(" ", "_\n")),
        (6, None),
        (7, ""),
    ]
    df = with_conflicting_columns(create_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    expected = [brute_force_contamination(*r, items, 13) for r in rows]
    assert [row[-1] for row in expected[:4]] == [True, False, False, False]
    assert_same_rows(find_contamination(df, benchmark(spark, items)), expected)
    clean_df = drop_contaminated(df, benchmark(spark, items))
    assert clean_df.columns == df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, expected_row in zip(rows, expected) if not expected_row[-1]],
    )


def test_deduplicates_rows_with_same_key_before_merging_spans(spark, monkeypatch):
    item = generate_text(1, 20)
    original_occurrences = decontamination._occurrences
    occurrence_counts = []

    def spy_on_occurrences(*args):
        occurrence_counts.append((occurrences := original_occurrences(*args)).count())
        return occurrences

    monkeypatch.setattr(decontamination, "_occurrences", spy_on_occurrences)
    duplicates_df = spark.range(3_000).select(
        F.lit(None).cast("bigint").alias("doc_id"), F.lit(item).alias("text")
    )
    result = find_contamination(duplicates_df, benchmark(spark, [(1, item)]))
    assert_same_rows(
        result.groupBy("n_hit", "contaminated").count(), [(20, True, 3_000)]
    )
    assert occurrence_counts == [8]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_column(
        find_contamination(documents(spark, ["some words"]), benchmark(spark, [])),
        "n_hit",
    ) == [0]
