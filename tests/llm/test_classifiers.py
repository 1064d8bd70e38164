import zlib

import numpy as np
import pytest

from epitally.llm import quality
from epitally.llm.quality import (
    ForwardPass,
    fit_quality,
    initial_weights,
    passage_features,
    quality_scores,
    score_quality,
)
from epitally.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores
from tests.llm.support import (
    collect_column,
    documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe

# Synthetic test data: a placeholder insult and a spam passage.
INSULT, JUNK = "zurvyxt", "$$$ BUY!! " * 50

JOBS = [(toxicity_scores, "toxic", 5, 0, 0.5), (quality_scores, "quality", 4, 2, 0.7)]


def labels(spark, values):
    return create_dataframe(
        spark,
        "doc_id bigint, toxic int, quality int",
        [(i, value, value) for i, value in enumerate(values)],
    )


@pytest.mark.parametrize("job, label, folds, fold, threshold", JOBS)
def test_predicts_held_out_labels(
    spark, larger_corpus, job, label, folds, fold, threshold
):
    rows = job(spark, larger_corpus).collect()
    assert len(rows) == 10_000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    true_labels = {
        row["doc_id"]: row[label] for row in read_stored_rows(larger_corpus, "labels")
    }
    for class_label, min_recall in ((0, 0.97), (1, 0.88)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) / len(predictions) > min_recall


@pytest.mark.parametrize("job, label, folds, fold, threshold", JOBS)
def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, corpus, tmp_path, job, label, folds, fold, threshold
):
    flipped_labels = [
        (
            row | {label: 1 - row[label]}
            if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
            else row
        )
        for row in read_stored_rows(corpus, "labels")
    ]
    text_only_docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in read_stored_rows(corpus, "documents")
    ]
    assert_same_rows(
        job(
            spark,
            write_corpus(
                tmp_path, documents=text_only_docs[::-1], labels=flipped_labels
            ),
        ),
        job(spark, corpus),
    )


def test_detects_insult_regardless_of_position_and_text_length(spark):
    texts = [
        f"{generate_text(i, 30)} {INSULT * (i % 4 == 0)} {generate_text(-i - 1000, 30)}"
        for i in range(400)
    ]
    model = fit_toxicity(
        documents(spark, texts), labels(spark, [int(i % 4 == 0) for i in range(400)])
    )
    long_text = generate_text(999, 60_000)
    test_df = with_conflicting_columns(
        documents(
            spark, [long_text, f"{long_text} {INSULT.upper()}", INSULT, "", None]
        ),
        "score",
    )
    scored_df = score_toxicity(test_df, model)
    scores = collect_column(scored_df, "score")
    assert [score >= 0.5 for score in scores] == [
        False,
        True,
        True,
        False,
        False,
    ] and scores[3] == scores[4]
    assert scored_df.columns == test_df.columns and "Exchange" not in get_physical_plan(
        scored_df
    )


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    repeat_counts = [i % 4 for i in range(400) if i % 4 != 2]
    texts = [
        f" {INSULT} ".join(
            generate_text(4 * i + k, 60 // (n + 1)) for k in range(n + 1)
        )
        for i, n in enumerate(repeat_counts)
    ]
    model = fit_toxicity(
        documents(spark, texts), labels(spark, [int(n == 3) for n in repeat_counts])
    )
    scores = [model.score(f"{INSULT} " * n) for n in (0, 1, 4, 400)]
    assert scores[0] < scores[1] < 0.5 < scores[2] == scores[3]


@pytest.mark.parametrize(
    "values, toxic, good",
    [([], False, 0.5), ([0, 0, None], False, 0), ([1, 1, 1], True, 1)],
)
def test_missing_classes_produce_constant_predictions(spark, values, toxic, good):
    train_df = with_conflicting_columns(documents(spark, ["one text", None, "another"]))
    assert (
        fit_toxicity(train_df, labels(spark, values)).score("a text") >= 0.5
    ) == toxic
    assert fit_quality(train_df, labels(spark, values)).score(
        "a text"
    ) == pytest.approx(good, abs=0.05)


def test_attention_focuses_on_low_quality_passage(spark):
    def build_text(seed, has_junk):
        return "".join(
            (
                JUNK
                if has_junk and i == seed % 6
                else generate_text(seed * 6 + i, 100)[:500]
            )
            for i in range(6)
        )

    model = fit_quality(
        documents(spark, [build_text(i, i % 5 < 2) for i in range(200)]),
        labels(spark, [0, 0, 1, 1, 1] * 40),
    )
    attention = model.attention(build_text(1_000, True))
    assert attention.sum() == pytest.approx(1) and attention[1_000 % 6] > 0.8
    long_text = build_text(2_000, False) * 100
    test_df = with_conflicting_columns(
        documents(
            spark, [build_text(1_001, True), long_text, long_text + JUNK * 20, "", None]
        ),
        "score",
    )
    scores = collect_column(score_quality(test_df, model), "score")
    assert [score > 0.5 for score in scores[:3]] == [
        False,
        True,
        False,
    ] and 0 <= scores[3] == scores[4] <= 1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in initial_weights(rng).items()
    }
    features = rng.random((9, quality.N_FEATURES))
    sizes = np.array([1, 5, 3])
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(overrides):
        return -np.log(
            np.abs(
                1 - targets - ForwardPass(weights | overrides, features, sizes).scores
            )
        ).mean()

    for name, gradient in (
        ForwardPass(weights, features, sizes).gradients(targets).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passages_cover_entire_text():
    features = passage_features("é " * 100_000 + "#")
    assert features.shape == (401, quality.N_FEATURES) and np.isfinite(features).all()
    assert np.flatnonzero(features[:, quality.CHAR_CLASSES.index("#")]).tolist() == [
        400
    ]
    assert not passage_features("").any()
