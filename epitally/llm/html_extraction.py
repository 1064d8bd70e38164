"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores, and a linear scan finds the span with the highest sum. The
weights are estimated from how often each token kind is content on labelled pages. A token's kind combines its tag or
text type (plain, linked or title) with its zone: whether it is inside the page's container with the most text.

Boilerplate that the markup identifies as a menu, advert, form or comment is excluded and scores zero, so an advert
inside an article does not split the article.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.corpus import empty_if_null, read_repartitioned
from epitally.llm.features import map_texts
from epitally.llm.html_tokens import (
    BLOCK_TAGS,
    INLINE_TAGS,
    VOID_TAGS,
    Element,
    Token,
    iter_text_blocks,
    tokenize,
)
from epitally.llm.training import distinct_sample
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WORD, LINKED_WORD, TITLE_WORD, OTHER_TAG = "#word", "#linked", "#title", "#other"
WORDS = (WORD, LINKED_WORD, TITLE_WORD)
TAGS = BLOCK_TAGS | INLINE_TAGS | VOID_TAGS

# Prior probability that a token in each zone is content, and the prior's weight as a pseudo-count of tokens.
CONTENT_PRIORS = {
    "in article": 0.98,
    "beside article": 0.02,
    "in densest": 0.95,
    "beside densest": 0.05,
}
TITLE_CONTENT_PRIOR = 0.95
PRIOR_TOKENS = 20
MAX_PROBABILITY = 0.99
TITLE_BONUS = 3

TokenKind = tuple[str, str]


def _classify_tokens(
    tokens: Sequence[Token], elements: Sequence[Element], use_article: bool = True
) -> list[TokenKind]:
    """Return each token's name and zone. An ``article`` enclosing the densest container is used in its place."""
    plain_word_counts = Counter()
    for token in tokens:
        if token.words and not (token.element.is_furniture or token.element.in_link):
            plain_word_counts[token.element.container] += token.words

    def score_container(container: Element) -> int:
        outer = container.article or (container.parent or container).container
        has_title = container.has_title or (
            outer.has_title and outer.name not in ("", "body")
        )
        return plain_word_counts[container] * TITLE_BONUS ** (
            has_title + bool(container.article)
        )

    densest = max(plain_word_counts, key=score_container, default=elements[0])
    article = densest.article if use_article else None
    content_root = article or densest
    zones = (
        ("beside article", "in article")
        if article
        else ("beside densest", "in densest")
    )
    content_elements = {content_root}
    for element in elements:
        is_matching_sibling = element.parent is content_root.parent and (
            element.name,
            element.attributes,
        ) == (content_root.name, content_root.attributes)
        if element.parent in content_elements or (
            is_matching_sibling
            and not article
            and (content_root.attributes or content_root.name == "section")
        ):
            content_elements.add(element)

    def get_token_name(token: Token) -> str:
        if token.tag:
            return token.tag if token.tag in TAGS else OTHER_TAG
        return (
            LINKED_WORD
            if token.element.in_link
            else TITLE_WORD if token.element.block.name == "h1" else WORD
        )

    return [
        (get_token_name(token), zones[token.element in content_elements])
        for token in tokens
    ]


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the first maximum-sum range using Kadane's algorithm, or an empty range if no score is positive."""
    best_sum = 0.0
    best_range = (0, 0)
    current_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum > best_sum:
            best_sum, best_range = current_sum, (start, end)
        elif current_sum <= 0:
            current_sum, start = 0.0, end
    return best_range


@dataclass(frozen=True)
class ExtractionModel:
    """Extraction model holding (content, total) counts per token kind. Unseen kinds fall back to the priors."""

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)

    @cached_property
    def weights(self) -> dict[TokenKind, float]:
        """Score per token kind: ``-log(1 - p)`` for words and ``log(p)`` for tags, given content probability ``p``."""
        weights = {}
        for name in (*WORDS, *TAGS, OTHER_TAG):
            for zone, prior in CONTENT_PRIORS.items():
                n_content, n_total = self.counts.get((name, zone), (0, 0))
                prior = TITLE_CONTENT_PRIOR if name == TITLE_WORD else prior
                probability = min(
                    max(
                        (n_content + PRIOR_TOKENS * prior) / (n_total + PRIOR_TOKENS),
                        1 - MAX_PROBABILITY,
                    ),
                    MAX_PROBABILITY,
                )
                weights[name, zone] = (
                    -math.log(1 - probability)
                    if name in WORDS
                    else math.log(probability)
                )
        return weights

    def extract(self, page: str) -> str:
        """Return the text blocks that overlap the page's highest-scoring span, one per line."""
        tokens, elements = tokenize(page)
        sizes = [0 if token.element.is_furniture else _size(token) for token in tokens]
        start, end = find_max_subarray(
            [
                size * self.weights[kind]
                for size, kind in zip(sizes, _classify_tokens(tokens, elements))
            ]
        )
        return "\n".join(
            line
            for block_start, block_end, line in iter_text_blocks(tokens)
            if block_start < end and block_end > start
        )


def _size(token: Token) -> int:
    return 1 if token.tag else token.words


def _extract_article_text(page: str) -> str:
    """Return the text of the page's longest ``article`` element."""
    tokens, lines_by_article = tokenize(page)[0], {}
    for start, _, line in iter_text_blocks(tokens):
        lines_by_article.setdefault(tokens[start].element.article, []).append(line)
    return max(
        ("\n".join(lines) for article, lines in lines_by_article.items() if article),
        key=len,
        default="",
    )


def _count_token_kinds(page: str, content: str) -> list[tuple[str, str, int, int]]:
    """Count content and total tokens per kind. Content spans the first to last block matching a line of ``content``.

    A page with an ``article`` is also counted as if it had none, to train the weights for pages without one.
    """
    (tokens, elements), content_lines = tokenize(page), {
        " ".join(line.split()) for line in content.split("\n")
    }
    block_ranges = [
        (start, end)
        for start, end, line in iter_text_blocks(tokens)
        if line in content_lines
    ]
    content_range = (
        range(block_ranges[0][0] - 1, block_ranges[-1][1] + 1)
        if block_ranges
        else range(0)
    )
    content_counts = Counter()
    total_counts = Counter()
    for kinds in {
        tuple(_classify_tokens(tokens, elements, use_article))
        for use_article in (True, False)
    }:
        for index, (token, kind) in enumerate(zip(tokens, kinds)):
            if not token.element.is_furniture:
                total_counts[kind] += _size(token)
                content_counts[kind] += _size(token) * (index in content_range)
    return [
        (*kind, content_counts[kind], total) for kind, total in total_counts.items()
    ]


def fit_extraction(
    pages: DataFrame,
    content: str | None = None,
    max_pages: int = 5_000,
    html_column: str = "html",
) -> ExtractionModel:
    """Fit a model by counting token kinds in a random sample of up to roughly ``max_pages`` full labelled pages.

    ``content`` names the column with each page's ground-truth main text, one block per line; pages where it is null
    are ignored. If it is omitted, labels come from pages that mark their main text with an ``article`` element.
    Duplicate pages count once.
    """
    if content:
        examples = pages.select(
            empty_if_null(html_column).alias("html"), F.col(content).alias("content")
        ).dropna()
        count_tokens = _count_token_kinds
    else:
        examples = pages.select(empty_if_null(html_column).alias("html")).filter(
            F.col("html").rlike("(?i)<article")
        )

        def count_tokens(page: str) -> list[tuple[str, str, int, int]]:
            return (
                _count_token_kinds(page, article_text)
                if (article_text := _extract_article_text(page))
                else []
            )

    n_pages = examples.agg(F.approx_count_distinct("html")).first()[0]
    sample = distinct_sample(examples, "html", max_pages / max(n_pages, 1))
    token_counts = map_texts(
        count_tokens,
        "array<struct<name: string, zone: string, inside: long, seen: long>>",
        *sample.columns,
    )
    totals = (
        sample.select(F.inline(token_counts))
        .groupBy("name", "zone")
        .sum("inside", "seen")
        .collect()
    )
    return ExtractionModel(
        {
            (name, zone): (n_content, n_total)
            for name, zone, n_content, n_total in totals
        }
    )


def extract_main_text(
    pages: DataFrame, model: ExtractionModel, html_column: str = "html"
) -> DataFrame:
    """Add or overwrite a ``text`` column with each page's main text, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Pages of any length are parsed in full, even with malformed markup. Null, empty and wordless pages produce an empty
    string. Ties go to the earliest span, and duplicate rows are preserved.
    """
    return pages.withColumn("text", map_texts(model.extract, "string", html_column))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using a model fitted on pages with an ``article`` element."""
    pages = read_repartitioned(spark, data_dir, "pages", "page_id", "url", "html")
    extracted = extract_main_text(pages, fit_extraction(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
