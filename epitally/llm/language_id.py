"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored in one
matrix with a bit per language in each row, so ANDing a few rows gives a bitmask of the languages containing an n-gram.
A text's hits are counted per language, and each count is corrected for that filter's false positive rate.

Real corpora quote other languages, so with enough data every n-gram appears in every language. An n-gram is therefore
typical of a language only if its frequency there is not far below its maximum frequency across languages. This
criterion is independent of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.columns import as_column, nested_literal
from epitally.llm.corpus import in_fold, read_repartitioned, with_struct_fields
from epitally.llm.features import (
    code_points,
    count_features,
    map_texts,
    ngram_hashes,
    odd_multipliers,
)
from epitally.llm.training import distinct_sample
from epitally.storage import materialize
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
MIN_FREQUENCY = 1e-6
MIN_RATIO_TO_MAX_FREQUENCY = 0.2
ROWS_PER_NGRAM = 16
MIN_SCORE = 0.3

# Code point range covering combining accents and vowel signs, which are part of a word but are not letters.
FIRST_MARK, LAST_MARK = 0x0300, 0x1DFF

_HASH_FUNCTIONS = odd_multipliers(2)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes of the lowercased, space-padded words, or nothing if the text has no letters."""
    chars = code_points(f" {text.lower()} ")
    in_word = np.strings.isalpha(chars.view("<U1"))
    if in_word.any():
        in_word |= (chars >= FIRST_MARK) & (chars <= LAST_MARK)
        keep_mask = in_word | np.concatenate([[True], in_word[:-1]])
        yield from ngram_hashes(
            np.where(in_word, chars, ord(" "))[keep_mask], NGRAM_ORDERS
        )


def _rows(hashes: np.ndarray, index_bits: int) -> list[np.ndarray]:
    return [
        ((hashes * multiplier) >> np.uint64(64 - index_bits)).view(np.int64)
        for multiplier in _HASH_FUNCTIONS
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, their Bloom filters (rows of bytes, one bit per language) and their false positive rates."""

    languages: tuple[str, ...]
    filters: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, text: str) -> np.ndarray | None:
        """Estimate the fraction of the text's n-grams found in each language. Return None if there are no n-grams."""
        hits = np.zeros((self.filters.shape[1], 8), np.int64)
        n_ngrams = 0
        for hashes in _ngrams(text):
            first_indices, second_indices = _rows(
                hashes, len(self.filters).bit_length() - 1
            )
            masks = self.filters.take(first_indices, axis=0) & self.filters.take(
                second_indices, axis=0
            )
            hits += [
                np.bincount(byte_column, minlength=256) @ _BYTE_TO_BITS
                for byte_column in masks.T
            ]
            n_ngrams += len(hashes)
        if not n_ngrams:
            return None
        hit_rates = hits.ravel()[: len(self.languages)] / n_ngrams
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the highest-scoring language and its score, clipped to [0, 1]."""
        scores = self.shares(text) if self.languages else None
        if scores is None:
            return UNDETERMINED, 0.0
        return self.languages[scores.argmax()], min(max(float(scores.max()), 0.0), 1.0)


def _select_typical_ngrams(examples: DataFrame, n_languages: int) -> DataFrame:
    """Return typical n-grams as (``label``, ``feature``) rows, at most ``1 / MIN_FREQUENCY`` per language."""
    counts = materialize(count_features(examples, _ngrams))
    totals = dict(counts.groupBy("label").sum("count").collect())
    label_total = nested_literal(
        [totals.get(label, 0) for label in range(n_languages)], "array<bigint>"
    )[F.col("label")]
    frequencies = counts.select(
        "label", "feature", (F.col("count") / label_total).alias("frequency")
    )
    frequencies = frequencies.filter(F.col("frequency") >= MIN_FREQUENCY)
    with_max_frequency = frequencies.withColumn(
        "highest", F.max("frequency").over(Window.partitionBy("feature"))
    )
    return with_max_frequency.filter(
        F.col("frequency") >= MIN_RATIO_TO_MAX_FREQUENCY * F.col("highest")
    ).select("label", "feature")


def _build_bloom_filters(
    typical_ngrams: DataFrame, row_bytes: int, max_bytes: int
) -> np.ndarray:
    """Build the filters on the executors, merging by 64-bit word so the driver collects only the final result."""
    max_ngrams = (
        typical_ngrams.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    index_bits = max(
        min(
            (ROWS_PER_NGRAM * max_ngrams).bit_length(),
            (max_bytes // row_bytes).bit_length() - 1,
        ),
        3,
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in _rows(
                batch["feature"].to_numpy().view(np.uint64), index_bits
            ):
                bit_positions = row_indices * 8 * row_bytes + batch["label"].to_numpy()
                yield pa.record_batch(
                    [bit_positions // 64, 1 << bit_positions % 64],
                    names=["word", "bits"],
                )

    words = (
        typical_ngrams.mapInArrow(set_bits, "word bigint, bits bigint")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    filters = np.zeros((row_bytes << index_bits) // 8, "<i8")
    filters[words[0].to_numpy()] = words[1].to_numpy()
    return filters.view(np.uint8).reshape(-1, row_bytes)


def fit_languages(
    documents: DataFrame,
    rows_per_language: int = 4_000,
    max_bytes: int = 32 << 20,
    text: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on about ``rows_per_language`` full texts per language, ignoring rows with a null text or language.

    Duplicate texts count once, so a large duplicate group neither inflates the sample nor dominates its language. The
    filters use at most ``max_bytes``. A tight budget raises the false positive rate, which the scores correct for.
    """
    labelled = documents.select(
        as_column(language_column).alias("language"), as_column(text).alias("text")
    ).dropna()
    language_stats = (
        labelled.groupBy("language")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("text"))
        .collect()
    )
    text_counts = {
        name: n_texts
        for name, _, n_texts in sorted(
            language_stats, key=lambda row: (-row.rows, row.language)
        )
    }
    label = nested_literal(
        {name: index for index, name in enumerate(text_counts)}, "map<string, int>"
    )[F.col("language")]
    sample_fraction = nested_literal(
        [rows_per_language / n_texts for n_texts in text_counts.values()],
        "array<double>",
    )[F.col("label")]
    examples = distinct_sample(
        labelled.select(label.alias("label"), "text"), "text", sample_fraction
    )

    filters = _build_bloom_filters(
        materialize(_select_typical_ngrams(examples, len(text_counts))),
        len(text_counts) // 8 + 1,
        max_bytes,
    )
    fill_ratios = np.array(
        [
            np.count_nonzero(filters[:, i // 8] & (1 << i % 8))
            for i in range(len(text_counts))
        ]
    ) / len(filters)
    return LanguageModel(
        tuple(text_counts), filters, fill_ratios ** len(_HASH_FUNCTIONS)
    )


def _predict_language(model: LanguageModel, text: str) -> Column:
    return map_texts(model.identify, "lang_pred string, score double", text)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` (0 to 1) columns of ``documents``.

    The score is the fraction of the full text's n-grams that are typical of the language. The result is ``und`` and 0
    if the text is null or has no letters, or if the model has no languages. Ties go to the language with more labelled
    rows, then to the first by name. All rows are preserved, including duplicates, and no shuffle is needed.
    """
    return with_struct_fields(documents, _predict_language(model, text))


def keep_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep rows scoring above ``min_score``, which drops texts with no letters or in a script unseen in training.

    A model with no languages cannot rule any out, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return documents.filter(as_column(text).rlike(r"\p{L}"))
    return documents.filter(_predict_language(model, text)["score"] > min_score)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third from training for evaluation."""
    documents = read_repartitioned(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    )
    is_held_out = in_fold("doc_id", folds=3, fold=1)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
