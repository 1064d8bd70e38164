"""Byte-level BPE with the ``tokenizers`` library, over Arrow batches.

The library operates on characters, so each byte is mapped to one printable character. A file of ranked byte strings is
converted to a vocabulary using that mapping, plus the final merge for each token, ordered by rank. This produces the
same ids as rank-based merging. Decoding inverts the byte mapping. A token may end in the middle of a character, so
bytes are concatenated before being decoded as UTF-8.
"""

import base64
import codecs
import hashlib
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from epitally.functions.columns import as_column
from epitally.llm.corpus import read_repartitioned, with_struct_fields
from epitally.llm.features import strings
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
SEGMENT_CHARS = 1 << 15
MAX_BATCH_CHARS = 1 << 21
REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "n_tokens": "bigint",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}
ROUND_TRIP_OUTPUTS = ("n_tokens", "ids_sha256", "decoded_sha256")

# Printable bytes other than space map to themselves. The rest map to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_TO_CHAR = {byte: byte for byte in range(256)} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHAR_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHAR.items()}

# Pre-tokenizer matches never cross from non-whitespace into whitespace, or from a letter or digit into punctuation.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]|(?<=[0-9A-Za-z])[!-/:-@]")
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def _recover_merge_pair(token: str, ranks: Mapping[str, int]) -> tuple[str, ...]:
    """Merge a token's bytes by rank, stopping before the final merge. The resulting pair is the same in any text."""
    parts = list(token)
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts)


def _split_segments(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, segment)`` pairs that tokenize the same as the full text, to limit tokenizer memory per call."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + SEGMENT_CHARS):
        yield start, text[start : boundary.start()]
        start = boundary.start()
    yield start, text[start:]


def _split_words(segments: Sequence[bytes]) -> pa.Array:
    """Split segments before each space followed by a visible character, which is also a pre-tokenizer boundary."""
    data = b"".join(segments)
    segment_offsets = np.cumsum([0, *map(len, segments)])
    byte_values = np.frombuffer(data + b"  ", np.uint8)
    is_boundary = (byte_values[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
        byte_values[1:]
    ]
    is_boundary[segment_offsets - 1] = False
    is_boundary[segment_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )


def _batch_texts(texts: Iterable[str], target_chars: int) -> Iterator[list[str]]:
    """Batch consecutive texts, yielding each batch as soon as its size exceeds ``target_chars``."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        if (size := size + len(text) + 1) > target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _to_list_array(rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.int32()))


class ByteBpe:
    """A tokenizer that splits text into contractions, words, numbers, punctuation and whitespace. No special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        vocab = {
            token.decode("latin-1").translate(BYTE_TO_CHAR): rank
            for token, rank in ranks.items()
        }
        merges = [
            pair
            for token in sorted(vocab, key=vocab.get)
            if len(pair := _recover_merge_pair(token, vocab)) == 2
        ]
        self._tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        decoded = {
            token_id: token.translate(CHAR_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        # The extra entry at the end is the fallback for unknown ids.
        self._token_bytes = pa.array(
            [
                decoded.get(token_id, REPLACEMENT_BYTES)
                for token_id in range(max(decoded) + 2)
            ]
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBpe":
        """Load a file with a Base64 token and its rank per line; by default, the multilingual one in ``$TOKENIZER_DIR``.

        The file is only needed on the driver.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def _ends_in(self, ids: np.ndarray, byte_lengths: Sequence[int]) -> np.ndarray:
        """Return the end offset in ``ids`` of each consecutive text, given the texts' lengths in bytes."""
        token_lengths = pc.binary_length(self._token_bytes).to_numpy()
        return np.searchsorted(
            np.cumsum(token_lengths[ids]), np.cumsum(byte_lengths), "right"
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        parts = [np.empty(0, np.int32)]
        for batch in _batch_texts(words.to_pylist(), SEGMENT_CHARS):
            parts.append(
                np.array(
                    self._tokenizer.encode_batch_fast([batch], is_pretokenized=True)[
                        0
                    ].ids,
                    np.int32,
                )
            )
        ids = np.concatenate(parts)
        return pa.ListArray.from_arrays(
            np.append(0, self._ends_in(ids, pc.binary_length(words).to_numpy())), ids
        )

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Most words repeat, so each distinct word is tokenized only once."""
        segments = [
            [segment.encode() for _, segment in _split_segments(text)] for text in texts
        ]
        words = _split_words(list(chain.from_iterable(segments))).dictionary_encode()
        ids = (
            self._encode_words(words.dictionary)
            .take(words.indices)
            .flatten()
            .to_numpy()
        )
        return np.split(
            ids, self._ends_in(ids, [sum(map(len, text)) for text in segments])
        )[:-1]

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text."""
        return self.encode_all([text])[0]

    def encode_with_offsets(self, text: str) -> np.ndarray:
        """Return an array with three rows: token ids, start character offsets and end character offsets."""
        parts = []
        for start, segment in _split_segments(text):
            encoding = self._tokenizer.encode(segment)
            offsets = start + np.array(encoding.offsets, np.int32).reshape(-1, 2)
            parts.append(np.vstack([np.array(encoding.ids, np.int32), offsets.T]))
        return np.ascontiguousarray(np.hstack(parts))

    def _tokens(self, ids: np.ndarray) -> pa.Array:
        unknown_id = len(self._token_bytes) - 1
        return self._token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes."""
        tokens = self._tokens(ids)
        return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), b"")[
            0
        ].as_py()

    def decode_pieces(self, ids: np.ndarray) -> list[str]:
        """Decode ids to one string per token. A character split across tokens is assigned to the last of them."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = self._tokens(ids).to_pylist()
        return [
            decoder.decode(token, final=position == len(tokens))
            for position, token in enumerate(tokens, 1)
        ]


def _to_id_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    """Convert a column of id lists to one NumPy array per row. Null lists become empty, and null ids become -1."""
    ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return np.split(pc.list_flatten(id_lists).fill_null(-1).to_numpy(), ends)[:-1]


def _encode_batch(
    tokenizer: ByteBpe, texts: Sequence[str], names: Sequence[str]
) -> pa.Array:
    needs_offsets = "token_starts" in names or "token_ends" in names
    encodings = (
        [tokenizer.encode_with_offsets(text) for text in texts] if needs_offsets else []
    )
    rows = (
        [ids for ids, _, _ in encodings]
        if needs_offsets
        else tokenizer.encode_all(texts)
    )
    builders = {
        "token_ids": lambda: _to_list_array(rows),
        "token_starts": lambda: _to_list_array(starts for _, starts, _ in encodings),
        "token_ends": lambda: _to_list_array(ends for _, _, ends in encodings),
        "n_tokens": lambda: pa.array(map(len, rows), pa.int64()),
        "ids_sha256": lambda: pa.array(
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in rows]
        ),
        "decoded_sha256": lambda: pa.array(
            [hashlib.sha256(tokenizer.decode(ids)).hexdigest() for ids in rows]
        ),
    }
    return pa.StructArray.from_arrays([builders[name]() for name in names], names)


def encode_texts(
    df: DataFrame,
    tokenizer: ByteBpe,
    text: str = "text",
    outputs: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """Tokenize each text without truncation and add the requested ``outputs``, overwriting same-named columns.

    - ``token_ids`` and their count, ``n_tokens``. Null and empty texts have no tokens.
    - ``token_starts`` and ``token_ends``: zero-based, end-exclusive code point offsets. A character split across tokens
      is included in the span of each.
    - ``ids_sha256`` and ``decoded_sha256``: digests of the ids (little-endian 32-bit integers) and the decoded bytes.

    Keeps all rows, including duplicates, and does not shuffle.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _batch_texts(
            chain.from_iterable(map(strings, batches)), MAX_BATCH_CHARS
        ):
            yield _encode_batch(tokenizer, texts, outputs)
            pa.default_memory_pool().release_unused()

    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return with_struct_fields(df, F.arrow_udf(encode, schema)(as_column(text)))


def decode_tokens(
    df: DataFrame, tokenizer: ByteBpe, ids: str = "token_ids", pieces: bool = False
) -> DataFrame:
    """Add a ``decoded`` column with the text of each id list, or with one string per token if ``pieces`` is set.

    Null lists are treated as empty. Null ids, unknown ids and incomplete UTF-8 sequences decode to U+FFFD.
    """

    def decode_to_text(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                tokenizer.decode(row).decode(errors="replace")
                for row in _to_id_arrays(id_lists)
            ],
            pa.string(),
        )

    def decode_to_pieces(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [tokenizer.decode_pieces(row) for row in _to_id_arrays(id_lists)],
            pa.list_(pa.string()),
        )

    decode_udf = (
        F.arrow_udf(decode_to_pieces, "array<string>")
        if pieces
        else F.arrow_udf(decode_to_text, "string")
    )
    return df.withColumn("decoded", decode_udf(as_column(ids)))


def token_round_trips(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded bytes."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return encode_texts(
        documents, ByteBpe.from_file(ranks_file), outputs=ROUND_TRIP_OUTPUTS
    ).drop("text")
