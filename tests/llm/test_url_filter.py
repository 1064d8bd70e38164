import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epitally.llm.url_filter import (
    DEFAULT_RULES,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
    url_verdicts,
)
from tests.llm.support import (
    collect_column,
    run_specification,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe

RULES = [Rule.parse(line) for line in DEFAULT_RULES]


def make_urls_df(spark, urls):
    return create_dataframe(spark, "page_id bigint, url string", list(enumerate(urls)))


def generate_labelled_urls(seed, n_per_class):
    """Generate synthetic (url, verdict) pairs with a distinct URL pattern for each class."""
    allowed = [
        (f"https://{name}.example/news/{name[:3]}", "allow")
        for name in words(seed, n_per_class, "aeilnorst")
    ]
    return allowed + [
        (f"http://{name}-bet.example/?{name[:3]}", "block")
        for name in words(seed, n_per_class, "aekqsxyz")
    ]


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/X?q=/#f": (
            "www.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://example.net?x=/en/": ("example.net", "", None, None),
        "http://planet/": ("planet", "/", None, None),
        "x://É.org/fr/a://b.net/": ("É.org", "/fr/a://b.net/", "org/fr/", "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "example.net/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert {
        row.url: tuple(row[2:])
        for row in apply_rules(make_urls_df(spark, cases), RULES).collect()
    } == cases


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [Rule("allow", "a.org"), Rule("block", "org", "/x")]
    assert (
        apply_rules(make_urls_df(spark, ["http://a.org/x"]), rules).first().verdict
        == "block"
    )
    with pytest.raises(ValueError):
        Rule.parse("permit a.org")


def test_log_likelihood_ratio_matches_witten_bell_reference(spark):
    examples = generate_labelled_urls(1, 40)
    model = fit_url_model(
        create_dataframe(spark, "url string, verdict string", examples)
    )

    def log_likelihood(url, verdict):
        texts = [
            f"^^^{text}^"
            for text, label in examples
            if label == verdict and zlib.crc32(text.encode()) % 5
        ]
        total, padded = 0.0, f"^^^{url}^"
        for index in range(3, len(padded)):
            probability = 1 / 40
            for order in range(4):
                context = padded[index - order : index]
                counts = Counter(
                    t[n]
                    for t in texts
                    for n in range(3, len(t))
                    if t[n - order : n] == context
                )
                if counts:
                    probability = (
                        counts[padded[index]] + len(counts) * probability
                    ) / (counts.total() + len(counts))
            total += math.log(probability)
        return total

    for url in ["", "https://tea.example/news/", "http://quiz-bet.example/?x"]:
        expected = (log_likelihood(url, "block") - log_likelihood(url, "allow")) / (
            len(url) + 1
        )
        assert model.ratio(url) == pytest.approx(expected, abs=1e-5)


def test_model_classifies_unseen_urls_unless_a_rule_matches(spark):
    model = fit_url_model(
        create_dataframe(
            spark, "url string, verdict string", generate_labelled_urls(1, 300)
        )
    )
    unseen = [
        *generate_labelled_urls(2, 50),
        ("http://kqxz-bet.example/?" + "kqxz" * 100_000, "block"),
    ]
    unseen.append(("http://kqxz-bet.org/fr/?kqx", "allow"))
    classified_df = filter_urls(
        make_urls_df(spark, [url for url, _ in unseen]), RULES, model
    )
    assert collect_column(classified_df, "verdict", "page_id") == [
        verdict for _, verdict in unseen
    ]


def test_probabilities_are_calibrated(spark):
    examples = [
        (f"http://{name}.example/", "allow" if n % 4 else "block")
        for n, name in enumerate(words(3, 4_000))
    ]
    model = fit_url_model(
        create_dataframe(spark, "url string, verdict string", examples)
    )
    assert all(
        0.15 < model.probability(f"http://{name}.example/") < 0.35
        for name in words(4, 50)
    )


def test_only_rules_block_when_training_data_has_one_class(spark):
    urls = ["http://a.net/", "http://a.net/", "http://b.io/", None]
    urls_df = with_conflicting_columns(make_urls_df(spark, urls), "host", "verdict")
    classified_df = filter_urls(urls_df, RULES)
    assert collect_column(classified_df, "verdict", "page_id") == [
        "block",
        "block",
        "allow",
        "allow",
    ]
    assert (
        len(classified_df.columns)
        == len(set(classified_df.columns))
        == len(urls_df.columns) + 3
    )


def test_job_applies_rules_and_classifies_unmatched_pages(spark, corpus):
    result_df = url_verdicts(spark, corpus)
    rule_verdicts_df = result_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull(), F.col("verdict")),
    )
    assert_same_rows(rule_verdicts_df, run_specification(corpus, "url_rules"))
    assert {row.verdict for row in result_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
