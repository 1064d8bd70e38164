"""Quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. A small network encodes each passage's character and
word features. The encodings are pooled with gated attention, and the pooled vector is scored. The encoder, attention
and output layers are trained jointly, so the model learns which passages determine a document's label.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from epitally.llm.features import code_points, map_texts, mix64, sigmoid
from epitally.llm.training import held_out_scores, labelled_sample
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

PASSAGE_CHARS = 500
PASSAGE_BATCH_SIZE = 256

# ASCII character classes whose frequencies are passage features. Anything else is OTHER_LETTER or OTHER_SYMBOL.
CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
]
LOWER = 0
UPPER = 1
DIGIT = 2
OTHER_LETTER = len(CHAR_CLASSES)
OTHER_SYMBOL = len(CHAR_CLASSES) + 1
MAX_WORD_LENGTH = 16
WORD_BUCKETS = 64
N_FEATURES = len(CHAR_CLASSES) + 2 + MAX_WORD_LENGTH + WORD_BUCKETS + 3

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS = 2_000
BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4

_CHAR_CLASS_LOOKUP = np.array(
    [
        next(
            (i for i, chars in enumerate(CHAR_CLASSES) if chr(code) in chars),
            OTHER_SYMBOL,
        )
        for code in range(129)
    ]
)

Weights = dict[str, np.ndarray]


def _extract_features(text: str, passage_lengths: np.ndarray) -> np.ndarray:
    """Split ``text`` into consecutive passages of the given lengths and return their feature matrix."""
    codes = code_points(text)
    passage_ids = np.repeat(np.arange(len(passage_lengths)), passage_lengths)
    char_classes = _CHAR_CLASS_LOOKUP.take(codes, mode="clip")
    non_ascii = np.flatnonzero(codes > 127)
    char_classes[non_ascii[np.strings.isalpha(codes[non_ascii].view("<U1"))]] = (
        OTHER_LETTER
    )

    def count_by_passage(
        ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            ids * n_bins + values, minlength=len(passage_lengths) * n_bins
        ).reshape(-1, n_bins)

    in_word = np.concatenate(
        [[False], (char_classes <= DIGIT) | (char_classes == OTHER_LETTER), [False]]
    )
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            mix64(codes.astype(np.uint64) | np.uint64(32)).cumsum(),
        ]
    )
    word_hashes = ((prefix_sums[ends] - prefix_sums[starts]) >> np.uint64(32)).view(
        np.int64
    )
    word_passage_ids = passage_ids[starts]
    n_words = np.maximum(
        np.bincount(word_passage_ids, minlength=len(passage_lengths)), 1
    )[:, None]
    word_keys = word_passage_ids << 32 | word_hashes
    repeat_passage_ids = [
        keys[1:][keys[1:] == keys[:-1]] >> 32
        for keys in (word_keys, np.sort(word_keys))
    ]
    features = [
        np.sqrt(
            count_by_passage(passage_ids, char_classes, len(CHAR_CLASSES) + 2)
            / np.maximum(passage_lengths, 1)[:, None]
        ),
        count_by_passage(
            word_passage_ids,
            np.minimum(ends - starts, MAX_WORD_LENGTH) - 1,
            MAX_WORD_LENGTH,
        )
        / n_words,
        count_by_passage(word_passage_ids, word_hashes % WORD_BUCKETS, WORD_BUCKETS)
        / n_words,
        *(count_by_passage(ids, 0, 1) / n_words for ids in repeat_passage_ids),
        np.sqrt(passage_lengths / PASSAGE_CHARS)[:, None],
    ]
    return np.hstack(features, dtype=np.float32)


def passage_features(text: str) -> np.ndarray:
    """Return one row per passage: character class, word length and hashed word frequencies, repeat rates and length.

    The text is split evenly into passages of up to ``PASSAGE_CHARS`` characters. Empty text yields one empty passage.
    """
    n_passages = max(-(-len(text) // PASSAGE_CHARS), 1)
    offsets = np.arange(n_passages + 1) * len(text) // n_passages
    batches = (
        offsets[start : start + PASSAGE_BATCH_SIZE + 1]
        for start in range(0, n_passages, PASSAGE_BATCH_SIZE)
    )
    return np.vstack(
        [
            _extract_features(text[batch[0] : batch[-1]], batch[1:] - batch[:-1])
            for batch in batches
        ]
    )


class ForwardPass:
    """A forward pass over a batch of bags. ``features`` has one row per passage, grouped in order by ``bag_sizes``."""

    def __init__(self, weights: Weights, features: np.ndarray, bag_sizes: np.ndarray):
        self.weights, self.features = weights, features
        bag_offsets = np.cumsum(bag_sizes) - bag_sizes
        self.bag = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        self.encodings = np.tanh(
            features @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content = np.tanh(self.encodings @ weights["content"])
        self.gate = sigmoid(self.encodings @ weights["gate"])
        attention_logits = (self.content * self.gate) @ weights["relevance"]
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_offsets)[self.bag]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, bag_offsets)[self.bag]
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encodings, bag_offsets
        )
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        errors = (self.scores - labels) / len(labels)
        weighted_errors = errors[self.bag] * self.attention
        grad_attention_logits = weighted_errors * (
            (self.encodings - self.pooled[self.bag]) @ weights["output"]
        )
        grad_product = np.outer(grad_attention_logits, weights["relevance"])
        grad_content = grad_product * self.gate * (1 - self.content**2)
        grad_gate = grad_product * self.content * self.gate * (1 - self.gate)
        grad_encoding = np.outer(weighted_errors, weights["output"])
        grad_encoding += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoding * (1 - self.encodings**2)
        return {
            "encoder": self.features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": self.encodings.T @ grad_content,
            "gate": self.encodings.T @ grad_gate,
            "relevance": grad_attention_logits @ (self.content * self.gate),
            "output": errors @ self.pooled,
            "output_bias": errors.sum(keepdims=True),
        }


def initial_weights(rng: np.random.Generator) -> Weights:
    """Return untrained weights, which give uniform attention and a score of 0.5."""
    return {
        "encoder": rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, ENCODING_SIZE)),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": rng.normal(0, ENCODING_SIZE**-0.5, (ENCODING_SIZE, ATTENTION_SIZE)),
        "gate": rng.normal(0, ENCODING_SIZE**-0.5, (ENCODING_SIZE, ATTENTION_SIZE)),
        "relevance": np.zeros(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


def _train(bags: list[np.ndarray], labels: np.ndarray, seed: int) -> Weights:
    """Train with Adam on random mini-batches of whole bags, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, STEPS + 1 if bags else 0):
        batch = rng.integers(len(bags), size=BATCH_SIZE)
        forward = ForwardPass(
            weights,
            np.vstack([bags[i] for i in batch]),
            np.array([len(bags[i]) for i in batch]),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(labels[batch]).items():
            gradient += WEIGHT_DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier, holding the encoder, attention and output weights."""

    weights: Weights

    def _apply(self, text: str) -> ForwardPass:
        features = passage_features(text)
        return ForwardPass(self.weights, features, np.array([len(features)]))

    def score(self, text: str) -> float:
        """Return the probability that a text is of good quality."""
        return float(self._apply(text).scores[0])

    def attention(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage in a text. The weights sum to 1."""
        return self._apply(text).attention


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    max_chars: int = 40_000_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a model on a random sample of at most ``max_rows`` whole labelled texts and ``max_chars`` characters.

    Executors extract the passage features (about one byte per character), and the network is trained on the driver.
    Null labels are ignored. With no training examples, every text scores 0.5.
    """
    examples = labelled_sample(
        documents, labels, label, max_rows, max_chars, id_column, text
    )
    features = map_texts(
        lambda text: passage_features(text).tobytes(), "binary", "text"
    )
    rows = sorted(
        examples.select("draw", "label", features.alias("features")).collect()
    )
    bags = [
        np.frombuffer(row.features, np.float32).reshape(-1, N_FEATURES) for row in rows
    ]
    return QualityModel(
        _train(bags, np.array([row.label for row in rows], float), seed)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column on ``documents``, with values from 0 to 1. Requires no shuffle.

    The score uses every passage of the text, regardless of length, and no other input, so duplicate rows get the same
    score. Null text is treated as empty.
    """
    return documents.withColumn("score", map_texts(model.score, "double", text))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels for evaluation."""
    return held_out_scores(
        spark,
        data_dir,
        fit_quality,
        score_quality,
        folds=4,
        fold=2,
        threshold=threshold,
    )
