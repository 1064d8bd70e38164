"""Order MinHash (Marçais et al., 2019) primitives for a single text or pair: shingling, sketching and alignment."""

import math
import re
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from epitally.llm.features import (
    CHARACTERS_AT_ONCE,
    ngram_hashes,
    odd_multipliers,
    mix64,
)
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BATCH_CELLS = 1 << 18
ROWS_PER_BLOCK = 1024
ROUNDING_TOLERANCE = 1e-9

_WORD = re.compile(r"\w+")
_BETWEEN_WORDS = re.compile(r"\W")


def _crc32_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, map(str.encode, words)), "<u4", len(words))


def word_hashes(text: str) -> np.ndarray:
    """Hash each lowercased alphanumeric token, falling back to whitespace tokenization if the text has none."""
    text, chunks, start = text.lower(), [], 0
    while boundary := _BETWEEN_WORDS.search(text, start + CHARACTERS_AT_ONCE):
        chunks.append(_crc32_hashes(_WORD.findall(text, start, boundary.start())))
        start = boundary.start()
    hashes = np.concatenate([*chunks, _crc32_hashes(_WORD.findall(text, start))])
    return hashes if len(hashes) else _crc32_hashes(text.split())


def with_occurrence_numbers(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number, so that repeated shingles become distinct."""
    sorted_shingles = np.sort(shingles)
    occurrences = np.zeros(len(shingles), np.uint64)
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        occurrences[np.argsort(shingles, kind="stable")] = np.arange(
            len(sorted_shingles)
        ) - np.searchsorted(sorted_shingles, sorted_shingles)
    return mix64(shingles + occurrences)


def banded_lcs_length(first: np.ndarray, second: np.ndarray, min_length: int) -> int:
    """Return the longest common subsequence (LCS) length if it reaches ``min_length``, else a value below that bound.

    Such an alignment has few gaps, so it stays within a band around the diagonal. Each row of the band is a bit vector
    in one integer, with a 0 wherever the LCS length increases (Hyyrö, 2004). The band advances once per block of rows.
    """
    lower_bandwidth = len(first) - min_length
    upper_bandwidth = len(second) - min_length
    matches = left = right = row_bits = 0
    for block_start in range(0, len(first), ROWS_PER_BLOCK):
        block = first[block_start : block_start + ROWS_PER_BLOCK]
        shift = min(max(block_start - lower_bandwidth, left), right) - left
        matches += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        left += shift
        width = right - left
        right = max(min(block_start + len(block) + upper_bandwidth, len(second)), right)
        band_mask = (1 << (right - left)) - 1
        row_bits = (row_bits >> shift) | (band_mask >> width << width)

        match_masks = dict.fromkeys(block.tolist(), 0)
        for position, element in enumerate(second[left:right].tolist()):
            if element in match_masks:
                match_masks[element] |= 1 << position
        for element in block.tolist():
            match_bits = row_bits & match_masks[element]
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & band_mask
    return matches + right - left - row_bits.bit_count()


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and sketching parameters for near-duplicate detection.

    A text is represented as a sequence of shingles of ``shingle_words`` words; a shorter text is a single shingle. Two
    sequences are aligned with the fewest insertions and deletions, and their edit similarity is the fraction of
    alignment columns that match. This equals the Jaccard similarity of the shingles if they are in the same order, and
    is lower otherwise.

    A sketch lists the ``minima`` smallest shingles under one hash function, in text order. Two texts at the default
    threshold collide in at least one of the ``sketches`` with a false negative rate of about 3 per million, or up to
    60 per million for texts of a dozen words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 4
    sketches: int = 24

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.minima, self.sketches) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes at least 1."
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return odd_multipliers(self.sketches + self.minima)

    @property
    def needed_share(self) -> float:
        """The minimum LCS length for a match, as a fraction of the two texts' combined shingle count."""
        return self.threshold / (1 + self.threshold) * (1 - ROUNDING_TOLERANCE)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes in text order."""
        if not len(words):
            return np.zeros(1, np.uint64)
        return np.concatenate(
            list(ngram_hashes(words, [min(self.shingle_words, len(words))]))
        )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per sketch of a shingle sequence.

        A sketch that covers an entire short sequence would rarely, if ever, collide with that of a longer one. Such
        sequences, and those short enough to be similar to them, therefore also get single-minimum sketches.
        """
        numbered_shingles = with_occurrence_numbers(shingles)
        sketch_sizes = {min(self.minima, len(shingles))}
        if self.threshold * len(shingles) <= self.minima + ROUNDING_TOLERANCE:
            sketch_sizes.add(1)
        return np.concatenate(
            [
                self._sketches_of(numbered_shingles, n_minima)
                for n_minima in sorted(sketch_sizes)
            ]
        )

    def _sketches_of(self, numbered_shingles: np.ndarray, n_minima: int) -> np.ndarray:
        hash_multipliers = self._multipliers[: self.sketches]
        position_weights = self._multipliers[-n_minima:]
        batch_size = max(MAX_BATCH_CELLS // len(numbered_shingles), 1)
        min_indices = []
        for start in range(0, self.sketches, batch_size):
            hashes = (
                hash_multipliers[start : start + batch_size, None] * numbered_shingles
            )
            min_indices.append(
                np.sort(np.argpartition(hashes, n_minima - 1)[:, :n_minima])
            )
        return mix64(
            (numbered_shingles[np.concatenate(min_indices)] * position_weights).sum(
                axis=1
            )
            + hash_multipliers
        ).view(np.int64)

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the edit similarity of two shingle sequences meets the threshold."""
        min_matches = math.ceil(self.needed_share * (len(first) + len(second)))
        combined = np.sort(
            np.concatenate(
                [with_occurrence_numbers(first), with_occurrence_numbers(second)]
            )
        )
        overlap = int(np.count_nonzero(combined[1:] == combined[:-1]))
        # Try the narrower band first: it suffices when all shared shingles are in the same order, as they usually are.
        return overlap >= min_matches and any(
            banded_lcs_length(first, second, bound) >= min_matches
            for bound in (overlap, min_matches)
        )
