import base64
import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import byte_bpe
from epitally.llm.byte_bpe import (
    DEFAULT_RANKS,
    ByteBpe,
    decode_tokens,
    encode_texts,
    token_round_trips,
)
from tests.llm.support import (
    collect_column,
    documents,
    generate_text,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\x00",
    "'",
    "'s",
    "'ll",
    "a",
    "aa",
    "é",
    "1",
    "!",
    "語",
    "🦠",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>"]) | st.text(max_size=5),
    max_size=30,
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file()


@pytest.fixture(scope="module")
def by_rank():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_job_token_ids_match_tiktoken(spark, corpus, by_rank):
    def build_expected_row(row):
        ids = by_rank(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            row["doc_id"],
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            sha256(row["text"]),
        )

    assert_same_rows(
        token_round_trips(spark, corpus),
        list(map(build_expected_row, read_stored_rows(corpus, "documents"))),
    )


@settings(max_examples=500, deadline=None)
@given(text=TEXT_STRATEGY, segment_chars=st.sampled_from([1, 4, 1_000]))
def test_text_round_trips_for_any_segment_size(tokenizer, by_rank, text, segment_chars):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "SEGMENT_CHARS", segment_chars)
        ids, (ids_with_offsets, starts, ends) = tokenizer.encode(
            text
        ), tokenizer.encode_with_offsets(text)
    assert ids.tolist() == ids_with_offsets.tolist() == by_rank(text)
    assert (
        tokenizer.decode(ids).decode() == "".join(tokenizer.decode_pieces(ids)) == text
    )
    byte_to_char = [
        char_index
        for char_index, character in enumerate(text)
        for _ in character.encode()
    ]
    byte_offsets = np.cumsum(
        [0, *(len(tokenizer.decode(ids[i : i + 1])) for i in range(len(ids)))]
    )
    assert list(zip(starts, ends)) == [
        (byte_to_char[start], byte_to_char[end - 1] + 1)
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, by_rank):
    texts = [None, "", "a🦠", "a🦠", generate_text(1, 40_000), "語" * 50_000]
    df = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    for outputs in (["token_ids"], ["token_ids", "token_starts", "token_ends"]):
        result = decode_tokens(encode_texts(df, tokenizer, outputs=outputs), tokenizer)
        assert collect_column(result, "token_ids") == [
            by_rank(text or "") for text in texts
        ]
        assert collect_column(result, "decoded") == [text or "" for text in texts]
    assert [ends[-1:] for ends in collect_column(result, "token_ends")] == [
        [len(text)] if text else [] for text in texts
    ]


def test_decodes_multi_token_characters_and_unknown_ids(spark, tokenizer):
    emoji_ids = tokenizer.encode("🦠").tolist()
    id_lists = [emoji_ids, emoji_ids[:-1], None, [None, -4, 10**6]]
    df = create_dataframe(
        spark, "doc_id int, token_ids array<int>", list(enumerate(id_lists))
    )
    assert len(emoji_ids) > 1 and collect_column(
        decode_tokens(df, tokenizer), "decoded"
    ) == ["🦠", "\ufffd", "", "\ufffd" * 3]
    assert collect_column(decode_tokens(df, tokenizer, pieces=True), "decoded")[0] == [
        ""
    ] * (len(emoji_ids) - 1) + ["🦠"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})
