import zlib

import numpy as np
import pytest

from epitally.llm.language_id import (
    fit_languages,
    identify_languages,
    keep_known_languages,
    language_predictions,
)
from tests.llm.support import (
    collect_column,
    documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_dataframe

# Twelve synthetic languages with disjoint four-letter alphabets, enough to need more than one bitmask byte.
ALPHABET_BY_LANGUAGE = {
    f"l{n:02}": "".join(chr(0x4E00 + 4 * n + k) for k in range(4)) for n in range(12)
}


def make_examples_df(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "text string, lang string", rows), "language"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABET_BY_LANGUAGE.items()
        for n in range(10)
    ]
    return make_examples_df(spark, [*rows, (None, "l00"), ("unlabelled words", None)])


def test_predicts_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    docs_by_id = {row["doc_id"]: row for row in read_stored_rows(corpus, "documents")}
    held_out_ids = {
        doc_id for doc_id in docs_by_id if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "xx"} if doc_id in held_out_ids else row
        for doc_id, row in docs_by_id.items()
    ]
    result = language_predictions(
        spark, write_corpus(tmp_path, documents=masked_rows)
    ).collect()
    assert (
        len(result) == len(docs_by_id)
        and {row.doc_id for row in result if row.held_out} == held_out_ids
    )
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"]
                for row in result
                if row.held_out
            ]
        )
        > 0.99
    )


def test_identifies_and_filters_edge_case_texts(spark, labelled):
    model = fit_languages(labelled)
    long_text = (
        generate_text(1, 25_000, ALPHABET_BY_LANGUAGE["l01"])
        + " "
        + generate_text(2, 30_000, ALPHABET_BY_LANGUAGE["l11"])
    )
    texts = [
        generate_text(99, 5, ALPHABET_BY_LANGUAGE["l09"]),
        long_text,
        None,
        "",
        "12 + 3 ²\u0301",
        "unlabelled words",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    predictions_df = identify_languages(docs_df, model)
    assert collect_column(predictions_df, "lang_pred")[:5] == [
        "l09",
        "l11",
        "und",
        "und",
        "und",
    ]
    assert (
        collect_column(predictions_df, "score")[2:5] == [0, 0, 0]
        and predictions_df.columns == docs_df.columns
    )
    filtered_df = keep_known_languages(docs_df.union(docs_df), model)
    assert (
        collect_column(filtered_df, "doc_id") == [0, 0, 1, 1]
        and filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )


def test_ngram_match_rates_are_corrected_for_false_positives(spark, labelled):
    default_model = fit_languages(labelled)
    small_model = fit_languages(labelled, max_bytes=2_048)
    assert (
        small_model.filters.nbytes <= 2_048
        and small_model.false_positive_rates.min() > 0.3
    )
    text = (
        generate_text(5, 2_000, ALPHABET_BY_LANGUAGE["l03"])
        + " "
        + generate_text(6, 2_000, "".join(map(chr, range(0x6000, 0x6400))))
    )
    padded = f" {text} "
    alphabet = set(ALPHABET_BY_LANGUAGE["l03"] + " ")
    ngrams = [
        padded[n : n + order]
        for order in (1, 2, 3, 4)
        for n in range(len(padded) - order + 1)
    ]
    expected_rate = np.mean([set(ngram) <= alphabet for ngram in ngrams])
    assert default_model.shares(text)[3] == pytest.approx(expected_rate, abs=0.01)
    assert small_model.shares(text)[3] == pytest.approx(expected_rate, abs=0.02)


def test_minority_language_is_identified_when_quoted_in_majority_language(spark):
    rows = [
        (generate_text(n, 500, "abcd") + " " + generate_text(n, 10, "wxyz"), "large")
        for n in range(100)
    ]
    model = fit_languages(
        make_examples_df(spark, [*rows, (generate_text(1, 500, "wxyz"), "small")])
    )
    assert model.identify(generate_text(7, 20, "wxyz"))[0] == "small"


def test_identify_handles_ties_and_empty_model(spark):
    tied_df = make_examples_df(
        spark,
        [("same", "c"), ("same", "c"), ("same", "b"), ("same", "b"), ("same", "a")],
    )
    assert fit_languages(tied_df).identify("same") == ("b", 1.0)
    assert fit_languages(make_examples_df(spark, [])).identify("words") == ("und", 0.0)


def test_empty_model_keeps_all_texts_containing_letters(spark):
    model = fit_languages(make_examples_df(spark, [("unlabelled words", None)]))
    assert collect_column(
        keep_known_languages(
            documents(spark, ["words", "1 + 2", None, "", "語"]), model
        ),
        "doc_id",
    ) == [0, 4]


def test_fit_ignores_duplicate_texts(spark, labelled):
    duplicates_df = spark.range(50_000).selectExpr(
        f"'{generate_text(50, 5, ALPHABET_BY_LANGUAGE['l00'])}' AS text",
        "'l00' AS lang",
    )
    expected, actual = (
        fit_languages(labelled.select("text", "lang").union(df))
        for df in (duplicates_df.limit(1), duplicates_df)
    )
    assert actual.languages == expected.languages and np.array_equal(
        actual.filters, expected.filters
    )
