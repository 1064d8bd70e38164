import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import near_dedup, order_minhash
from epitally.llm.link_classes import merge_components
from epitally.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
)
from epitally.llm.order_minhash import OrderMinHash, banded_lcs_length, word_hashes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe

SEQUENCE_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def lcs_length(first, second):
    row = np.zeros(len(second) + 1, int)
    second = np.array(second)
    for element in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == element))
        )
    return row[-1]


def brute_force_clusters(texts):
    """Return the lowest index in each text's cluster by aligning all pairs with sufficient shingle overlap."""
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    shingles = [
        [hash(tuple(tokens[n : n + 5])) for n in range(max(len(tokens) - 4, 1))]
        for tokens in tokenized
    ]
    counts, labels = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        total_length = len(shingles[a]) + len(shingles[b])
        if (
            labels[a] == labels[b]
            or 9 * min(len(shingles[a]), len(shingles[b])) < 4 * total_length
        ):
            continue
        overlap = sum(
            min(counts[a][shingle], counts[b][shingle])
            for shingle in counts[a].keys() & counts[b].keys()
        )
        if (
            9 * overlap >= 4 * total_length
            and 9 * lcs_length(shingles[a], shingles[b]) >= 4 * total_length
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = [
            rng.choice(["the", "of", str(rng.random())[2:]])
        ]
    return edited


def compute_shingles(text):
    return OrderMinHash().shingles(word_hashes(text))


@settings(max_examples=1_000, deadline=None)
@given(
    SEQUENCE_STRATEGY,
    SEQUENCE_STRATEGY,
    st.integers(1, 25),
    st.sampled_from([1, 3, 100]),
)
def test_banded_lcs_is_exact_at_or_above_min_length(
    first, second, min_length, block_size
):
    min_length = min(min_length, len(first), len(second))
    exact = lcs_length(first, second)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "ROWS_PER_BLOCK", block_size)
        actual = banded_lcs_length(np.array(first), np.array(second), min_length)
    assert actual == exact if exact >= min_length else actual <= exact


def test_sketches_and_alignment_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=500)
    parts = [generate_text(n, 300) for n in range(4)]
    original = compute_shingles(" ".join(parts))
    reordered = compute_shingles(" ".join(parts[::-1]))
    assert len(set(original) & set(reordered)) > 0.98 * len(
        original
    ) and not minhash.are_similar(original, reordered)
    assert np.mean(minhash.sketch(original) == minhash.sketch(reordered)) < 0.05
    assert np.mean(
        minhash.sketch(original) == minhash.sketch(original[:957])
    ) == pytest.approx(0.8**4, abs=0.06)
    assert minhash.are_similar(original, original[:957]) and not minhash.are_similar(
        original, original[:956]
    )
    assert not minhash.are_similar(
        compute_shingles("again " * 50), compute_shingles("again " * 100)
    )


@pytest.mark.parametrize("threshold, n_words", [(0.8, 8), (0.75, 7), (0.5, 5)])
def test_short_texts_differing_by_one_appended_word_share_a_sketch(threshold, n_words):
    minhash = OrderMinHash(threshold)
    for seed in range(1_500):
        shorter = compute_shingles(generate_text(seed, n_words))
        longer = compute_shingles(generate_text(seed, n_words + 1))
        assert minhash.are_similar(shorter, longer) and set(
            minhash.sketch(shorter)
        ) & set(minhash.sketch(longer))


def test_merge_components_handles_long_chains_hubs_and_existing_components(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((9_000, spoke) for spoke in range(1_000, 5_000)),
        (-1, -2),
        (-7, -7),
    ]
    components_df = merge_components(
        create_dataframe(spark, "node bigint, partner bigint", edges)
    )
    expected = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(1_001, 5_000), 9_000], 1_000)
        | {-1: -2}
    )
    assert_same_rows(components_df.select("node", "component"), list(expected.items()))
    merged_df = merge_components(
        create_dataframe(spark, "node bigint, partner bigint", [(-1, 77)]),
        components_df,
    )
    assert_same_rows(
        merged_df.select("node", "component"),
        list((expected | dict.fromkeys(range(200), -2)).items()),
    )


def test_job_matches_brute_force(spark, corpus):
    expected = brute_force_clusters(
        [row["text"] for row in read_stored_rows(corpus, "documents")]
    )
    assert collect_column(near_duplicates(spark, corpus), "class_id") == expected


def test_clustering_matches_brute_force_on_variants_chains_and_shared_prefixes(spark):
    rng = random.Random(1)
    variants = [words(1, 120)]
    chain = [words(2, 100)]
    for _ in range(150):
        variants.append(
            apply_random_edits(rng, rng.choice(variants[:20]), rng.randint(1, 4))
        )
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    shared_prefix_docs = [words(3, 80) + words(100 + n, n) for n in range(40)]
    texts = [
        " ".join(tokens)
        for tokens in variants
        + chain
        + shared_prefix_docs
        + [words(4, n) for n in range(10, 60, 4)]
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected)) < 200
    assert (
        collect_column(find_near_duplicates(documents(spark, texts)), "class_id")
        == expected
    )


def test_alignments_per_text_are_bounded_for_large_groups(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = near_dedup._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "partner").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    variants = [
        " ".join(apply_random_edits(rng, words(1, 100), 2)) for _ in range(1_000)
    ] + [generate_text(1, 100)]
    shared_prefix_docs = [
        f"{generate_text(2, 60)} {generate_text(n, 30)}" for n in range(10, 1_010)
    ]
    cluster_sizes = collect_column(
        find_near_duplicates(documents(spark, variants + shared_prefix_docs)),
        "class_size",
    )
    assert cluster_sizes == [1_001] * 1_001 + [1] * 1_000 and sum(
        pair_counts
    ) < 20 * len(cluster_sizes)


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    # Input doc_id and text, followed by the expected class_id, class_size and kept flag.
    cases = [
        (1, None, 1, 3, True),
        (2, "", 1, 3, False),
        (3, " \n", 1, 3, False),
        (4, "???", 4, 1, True),
        (5, "Two words", 5, 2, True),
        (None, "two, WORDS!", 5, 2, False),
        (6, long_text, 6, 2, True),
        (7, f"{generate_text(2, 3_000)} {long_text}", 6, 2, False),
        (8, f"{long_text} {generate_text(3, 15_000)}", 8, 1, True),
        (9, "twice", 9, 2, True),
        (9, "twice", 9, 2, False),
        (9, "another text", 9, 1, True),
        (None, "without an id", None, 1, True),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, [case[:2] for case in cases]),
        "class_id",
        "kept",
    )
    assert_same_rows(
        find_near_duplicates(docs_df), [(case[0], *case[2:]) for case in cases]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [case[:2] for case in cases if case[-1]],
    )
