from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from epitally.llm.byte_bpe import ByteBpe, token_round_trips
from epitally.llm.corpus import read_corpus
from epitally.llm.decontamination import benchmark_contamination
from epitally.llm.exact_dedup import exact_duplicates
from epitally.llm.html_extraction import page_texts
from epitally.llm.language_id import language_predictions
from epitally.llm.near_dedup import near_duplicates
from epitally.llm.quality import quality_scores
from epitally.llm.reply_trees import formatted_conversations
from epitally.llm.toxicity import toxicity_scores
from epitally.llm.url_filter import url_verdicts
from epitally.storage import materialize, create_scratch_dir
from tests.llm.support import (
    collect_column,
    generate_text,
    sha256,
    with_conflicting_columns,
    write_corpus,
)

JOBS = [
    url_verdicts,
    toxicity_scores,
    exact_duplicates,
    token_round_trips,
    formatted_conversations,
    page_texts,
    language_predictions,
    quality_scores,
    benchmark_contamination,
    near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 30_000 if n == 9 else 200) for n in range(20)}
    benchmark_text = generate_text(100, 20)
    dropped_by_stage = {
        "language_id": {
            20: None,
            21: "",
            22: "1 2 3",
            23: generate_text(23, 50, "αβγδεζηθ"),
        },
        "exact_dedup": {24: clean_texts[1], 25: clean_texts[2].replace(" ", "", 3)},
        "near_dedup": {26: clean_texts[3] + " and more", 27: clean_texts[9].upper()},
        "decontamination": {28: f"{generate_text(28, 100)} {benchmark_text}"},
    }
    texts = clean_texts | {
        doc_id: text
        for dropped in dropped_by_stage.values()
        for doc_id, text in dropped.items()
    }
    rows = [
        (doc_id, text, None if doc_id in (5, 23) else "xx")
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows + rows[:1], benchmark=[(1, benchmark_text)]
    )

    docs_df = with_conflicting_columns(
        read_corpus(spark, corpus_dir, "documents"), "score", "kept", "n_tokens"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            set(collect_column(docs_df, "doc_id"))
            - set(collect_column(filtered_df, "doc_id"))
            == dropped_by_stage[name].keys()
        )
        docs_df = filtered_df
    for result_df in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir),
        corpus_pipeline.run(spark, corpus_dir),
    ):
        assert collect_column(result_df, "decoded_sha256") == list(
            map(sha256, clean_texts.values())
        )
    assert (
        ByteBpe.from_file()
        .decode(np.array(collect_column(result_df, "token_ids")[0]))
        .decode()
        == clean_texts[0]
    )


def test_pipeline_keeps_texts_with_null_metadata_and_cleans_up_intermediates(
    spark, tmp_path
):
    texts = [generate_text(n, 100) for n in range(5)]
    scratch_root = Path(urlparse(create_scratch_dir(spark)).path).parent
    corpus_dir = write_corpus(
        tmp_path, documents=[(None, text) for text in [*texts, *texts, None]]
    )
    paths_before = set(scratch_root.iterdir())
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(row.decoded_sha256 for row in result_df.collect()) == sorted(
        map(sha256, texts)
    )
    assert len(set(scratch_root.iterdir()) ^ paths_before) == 1


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
