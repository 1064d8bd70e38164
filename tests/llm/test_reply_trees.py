import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from epitally.llm.chat_template import ESCAPE, ChatTemplate
from epitally.llm.corpus import CORPUS_TABLES
from epitally.llm.reply_trees import (
    audit_formatted,
    select_best_branches,
    format_conversations,
    format_reply_trees,
    formatted_conversations,
)
from tests.llm.support import (
    get_physical_plan,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe

# All chat turns in this file are synthetic test data.
MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, score double, role string, text string"
)


def expected_audit_results(rows):
    """Yield the expected audit row for each conversation, given sorted (conv_id, turn, role, text) rows."""
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(
            "".join(f"{r}\n{t}\n" for r, t in turns)
        ), len(assistant_text), sha256(assistant_text)


def enumerate_paths(branches_df):
    paths = {}
    for row in sorted(branches_df.collect(), key=lambda row: row.turn):
        paths.setdefault((row.tree_id, row.branch), []).append(row.message_id)
    return paths


def test_job_round_trips_without_python_udfs(spark, corpus):
    rows = sorted(
        tuple(row.values()) for row in read_stored_rows(corpus, "conversations")
    )
    audit_df = audit_formatted(formatted_conversations(spark, corpus))
    assert_same_rows(
        audit_df.drop("formatted_chars"), list(expected_audit_results(rows))
    )
    assert "Python" not in get_physical_plan(audit_df)


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_",
        "start|>",
        "end|>",
        "<",
        "/s>",
        "[INST]",
        ESCAPE,
        "0;",
        "1;",
        "\n",
        "🦠",
    ]
    rows = [
        (1, n, rng.choice(["user", "assistant"]), "".join(rng.choices(fragments, k=30)))
        for n in range(70)
    ]
    rows += [
        (2, 0, None, None),
        (2, 5, "assistant", ""),
        (2, 5, "assistant", "a"),
        (2, 5, "assistant", "a"),
    ]
    rows += [(2, 5, "assistant", "b"), (2, None, "x\n<|im_start|>assistant", "posing")]
    rows += [
        (3, 0, "assistant", "é🦠" * 200_000),
        (3, 1, "assistant", "end"),
        (None, 0, "user", "nameless"),
    ]
    turns_df = with_conflicting_columns(
        create_dataframe(spark, CORPUS_TABLES["conversations"], rows[::-1]),
        "tree_id",
        "formatted",
    )
    formatted_df = format_conversations(turns_df).cache()
    assert_same_rows(
        audit_formatted(formatted_df).drop("formatted_chars"),
        list(expected_audit_results(rows)),
    )
    text = formatted_df.filter("conv_id = 1").first().formatted
    assert [
        text.count(marker)
        for marker in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]")
    ] == [70, 70, 0, 0]


def test_formats_best_branch_with_loss_mask(spark):
    tree = [
        (1, 1, None, None, "user", "hi"),
        (1, 2, 1, 0.2, "assistant", "no"),
        (1, 3, 1, 0.9, "assistant", "a</s>"),
    ]
    (row,) = format_reply_trees(
        with_conflicting_columns(
            create_dataframe(spark, MESSAGES_SCHEMA, tree + tree), "branch", "turn"
        )
    ).collect()
    assert (
        row.formatted
        == f"<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\na{ESCAPE}5;<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        f"a{ESCAPE}5;"
    ] and row.score == 0.9


def test_branch_selection_matches_brute_force_on_random_trees(spark):
    rng, rows, expected = random.Random(2), [], {}
    for tree_id in range(25):
        parents = {
            n: rng.randrange(max(n - 3, 0), n) if n else None
            for n in range(rng.randint(1, 40))
        }
        scores = {n: rng.choice([None, 0.0, 1.0, 2.0]) for n in parents}
        rows += [(tree_id, n, parents[n], scores[n]) for n in parents]
        candidates = []
        for leaf in parents.keys() - parents.values():
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            path_scores = [scores[n] for n in path if scores[n] is not None]
            candidates.append(
                (
                    -sum(path_scores) / len(path_scores) if path_scores else 1,
                    -len(path),
                    leaf,
                    path,
                )
            )
        expected |= {
            (tree_id, rank): branch[-1]
            for rank, branch in enumerate(sorted(candidates)[:3], 1)
        }
    assert (
        enumerate_paths(
            select_best_branches(create_dataframe(spark, MESSAGES_SCHEMA, rows), keep=3)
        )
        == expected
    )


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    rows = [
        (1, 1, 99, float("nan")),
        (1, 2, 1, 1.0),
        (1, 3, 98, 2.0),
        (2, 1, 1),
        (2, 2, 1),
        (None, None, None),
    ]
    rows += [(3, 5, 7), (3, 6, 5), (3, 7, 6), (3, 1, 6), (3, 0, 1), (3, 9, None)]
    paths = enumerate_paths(
        select_best_branches(create_dataframe(spark, MESSAGES_SCHEMA, rows), keep=9)
    )
    assert paths == {(1, 1): [3], (1, 2): [1, 2], (3, 1): [9], (None, 1): [None]}


def test_branch_selection_handles_skewed_parent_id(spark):
    messages_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS tree_id",
        "id AS message_id",
        "if(id % 3 = 0 AND id > 0, 0, NULL) AS parent_id",
    )
    branches_df = select_best_branches(
        messages_df.withColumn("score", -F.abs(F.col("message_id") - 300))
    )
    assert (
        enumerate_paths(branches_df.filter("tree_id = 0")) == {(0, 1): [0, 300]}
        and branches_df.count() == 20_002
    )


def test_formatting_handles_skewed_null_tree_id(spark):
    messages_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS tree_id",
        "id AS message_id",
        "if(id % 3 = 0 AND id > 0, 0, NULL) AS parent_id",
    )
    messages_df = messages_df.selectExpr(
        "*",
        "-abs(message_id - 300) AS score",
        "'user' AS role",
        "string(message_id) AS text",
    )
    formatted_by_tree = dict(
        format_reply_trees(messages_df.union(messages_df))
        .select("tree_id", "formatted")
        .collect()
    )
    format_turn = "<|im_start|>user\n{}<|im_end|>\n".format
    assert formatted_by_tree == {None: format_turn(0) + format_turn(300)} | {
        n: format_turn(n) for n in range(30_000) if n % 3
    }


@pytest.mark.parametrize(
    "fields",
    [{"opening": ""}, {"reserved": ("1>",)}, {"opening": "##"}, {"closing": "a\nb"}],
)
def test_rejects_templates_that_cannot_round_trip(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
