"""URL filtering with allow/block rules, falling back on the likelihood ratio of two character language models.

One Markov model is trained on allowed URLs and one on blocked URLs. Each uses Witten-Bell interpolation over contexts
of up to three characters, so it backs off to shorter contexts where longer ones are rare. A URL's per-character
log-likelihood ratio is converted to a probability by Platt scaling, fitted on held-out URLs. The alphabet is small and
fixed, which bounds the model size at 10 MB.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import as_column
from epitally.llm.corpus import in_fold, empty_if_null, read_repartitioned
from epitally.llm.features import code_points, count_features, map_texts, sigmoid
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

# The case-insensitive model alphabet. All digits map to one symbol, and all unlisted characters to another.
SYMBOLS = [
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    string.digits,
    *"#%&+-./:=?_",
]
OTHER, BOUNDARY = len(SYMBOLS), len(SYMBOLS) + 1
ALPHABET_SIZE = len(SYMBOLS) + 2
GRAM_LENGTH = 4

CALIBRATION_FOLDS = 5
RATIO_DECIMALS = 3
NEWTON_STEPS = 50

_SYMBOL_LOOKUP = np.array(
    [
        next((n for n, s in enumerate(SYMBOLS) if chr(code) in s), OTHER)
        for code in range(129)
    ]
)
_PLACE_VALUES = ALPHABET_SIZE ** np.arange(GRAM_LENGTH)
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule says {ALLOW} or {BLOCK}, not {self.verdict}.")

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule from a line such as ``block example.com/de/``."""
        verdict, target = line.split()
        host, slash, rest = target.partition("/")
        return cls(verdict, host.lower(), slash + rest)

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


DEFAULT_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def apply_rules(df: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict``.

    Host and path are empty for null URLs and URLs without ``://``. ``rule`` and ``verdict`` are null if no rule
    matches. Block rules take precedence over allow rules of the same length.
    """
    host, path = (
        F.regexp_extract(empty_if_null(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    df = df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    dotted_host = F.concat(F.lit("."), "host")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        dotted_host.endswith("." + rule.host) & F.col("path").startswith(rule.path)
        for rule in ranked
    ]

    def first_match(values: Sequence[str]) -> Column:
        return F.coalesce(*map(F.when, matches, values), F.lit(None).cast("string"))

    return df.withColumns(
        {
            "rule": first_match([r.name for r in ranked]),
            "verdict": first_match([r.verdict for r in ranked]),
        }
    )


def _ngram_ids(url: str) -> np.ndarray:
    """Return the id of the n-gram ending at each character of the URL and at its end marker."""
    symbols = _SYMBOL_LOOKUP[np.minimum(code_points(url), len(_SYMBOL_LOOKUP) - 1)]
    padded = np.concatenate([[BOUNDARY] * (GRAM_LENGTH - 1), symbols, [BOUNDARY]])
    return np.convolve(padded, _PLACE_VALUES, "valid")


def _log_probabilities(ngram_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log-probability of the last symbol given its context, for every possible n-gram."""
    probability = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, GRAM_LENGTH + 1):
        table_size = ALPHABET_SIZE**order
        observed = np.bincount(ngram_ids % table_size, counts, table_size).reshape(
            [ALPHABET_SIZE] * order
        )
        n_successors = np.maximum(np.count_nonzero(observed, axis=-1, keepdims=True), 1)
        probability = (observed + n_successors * probability) / (
            observed.sum(axis=-1, keepdims=True) + n_successors
        )
    return np.log(probability.ravel(), dtype=np.float32)


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of ratios, weakly regularized towards slope 1 and intercept 0."""
    positives = counts[labels == 1].sum()
    negatives = counts[labels == 0].sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([ratios, np.ones(len(ratios))])
    prior = np.array([1.0, 0.0])
    penalty = 0.01
    params = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        fitted = sigmoid(design @ params)
        gradient = design.T @ (counts * (fitted - targets)) + penalty * (params - prior)
        params -= np.linalg.solve(
            design.T * (counts * fitted * (1 - fitted)) @ design + penalty * np.eye(2),
            gradient,
        )
    return float(params[0]), float(params[1])


@dataclass(frozen=True)
class UrlModel:
    """Per-n-gram log-likelihood ratios of blocked to allowed URLs, with their calibration parameters."""

    log_ratios: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def ratio(self, url: str) -> float:
        """Return the URL's per-character log-likelihood ratio of blocked to allowed."""
        return float(self.log_ratios[_ngram_ids(url)].mean(dtype=float))

    def probability(self, url: str) -> float:
        """Return the probability that the URL should be blocked."""
        return float(sigmoid(self.slope * self.ratio(url) + self.intercept))


def fit_url_model(
    labelled_urls: DataFrame, url: str = "url", verdict: str = "verdict"
) -> UrlModel:
    """Train on all URLs whose verdict is ``allow`` or ``block``, holding out a fifth for calibration.

    URLs are not deduplicated. If the training split lacks either class, the model predicts 0.5 for every URL.
    """
    examples = labelled_urls.filter(as_column(verdict).isin(ALLOW, BLOCK))
    examples = examples.select(
        (as_column(verdict) == BLOCK).cast("int").alias("label"),
        empty_if_null(url).alias("text"),
    )
    held_out = in_fold("text", CALIBRATION_FOLDS, 0)
    table = count_features(
        examples.filter(~held_out), lambda text: [_ngram_ids(text).astype(np.uint64)]
    ).toArrow()
    labels, ngram_ids, counts = (column.to_numpy() for column in table.columns)
    if len(np.unique(labels)) < 2:
        return UrlModel(np.zeros(ALPHABET_SIZE**GRAM_LENGTH, np.float32))
    allowed, blocked = (
        _log_probabilities(ngram_ids[labels == label], counts[labels == label])
        for label in (0, 1)
    )
    model = UrlModel(blocked - allowed)

    ratios = examples.filter(held_out).select(
        map_texts(model.ratio, "double", "text").alias("ratio"), "label"
    )
    histogram = (
        ratios.groupBy(F.round("ratio", RATIO_DECIMALS).alias("ratio"), "label")
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by([("ratio", "ascending"), ("label", "ascending")])
    slope, intercept = _calibrate(*(column.to_numpy() for column in histogram.columns))
    return replace(model, slope=slope, intercept=intercept)


def filter_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` columns.

    A matching rule determines the verdict. Otherwise, a URL is blocked only if its probability is strictly above
    ``threshold``. Null URLs are treated as empty, and long URLs are not truncated. All rows are kept, including
    duplicates. If no ``model`` is given, one is trained on the URLs that match a rule.
    """
    model = model or fit_url_model(
        apply_rules(df.select(as_column(url).alias("url")), rules)
    )
    scored = apply_rules(
        df.withColumn("block_probability", map_texts(model.probability, "double", url)),
        rules,
        url,
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[str] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back on a model trained on the URLs that match a rule."""
    pages = read_repartitioned(spark, data_dir, "pages", "page_id", "url")
    classified = filter_urls(
        pages, [Rule.parse(line) for line in rules], threshold=threshold
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
