import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.corpus import read_corpus
from epitally.llm.html_extraction import (
    WORDS,
    ExtractionModel,
    find_max_subarray,
    extract_main_text,
    fit_extraction,
    page_texts,
)
from tests.llm.support import (
    collect_column,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe

# All pages in this file are synthetic test data.
TITLE = generate_text(1, 6)
FIRST = generate_text(2, 40)
SECOND = generate_text(3, 60)
LAST = "Bye."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(4, 8))
    + "</ul>"
)
BODY = f"<p>{FIRST}</p><p>{SECOND}<p>{LAST}</p>"
READER_COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 70)}</p></div>" for n in range(10, 14)
)
NOTICE = generate_text(5, 25)
FRAGMENTS = [
    *"<>/=\"' x&",
    "<p>",
    "</p>",
    "<td>",
    "<tr>",
    "<article>",
    "</div>",
    "<nav>",
    "<!--",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>{TITLE}</h1></header>{BODY}
        <footer>{NOTICE}</footer><section id="comments"><article>{READER_COMMENTS}</article></section></article></main>
        <aside><p>{NOTICE}</aside>""",
    "named": f"""<body class="has-sidebar"><div class="cookie-bar">{NOTICE}</div><div class="post"><h1>{TITLE}</h1>
        <p>{FIRST}</p><div class="ad-slot"><p>{NOTICE}</p>{LINKS}</div><p>{SECOND}</p><form><label>{NOTICE}</label>
        </form><p hidden>{NOTICE}<p>{LAST}</p></div><div class="comment-list">{READER_COMMENTS}</div>""",
    "unnamed": f"""<div><div>{NOTICE}</div><div>{LINKS}</div><div><h1>{TITLE}</h1><div>{BODY}</div></div>
        <div>{READER_COMMENTS}</div><div>{NOTICE}</div></div>""",
    "sections": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><div class="x">{FIRST}</div><div class="x">{SECOND}</div>
        <div class="x">{LAST}</div></div><div>{NOTICE}</div>""",
    "table": f"""<FORM><TABLE><TR><TD>{LINKS}<TD><H1>{TITLE}</H1>{FIRST}<BR><BR>{SECOND}<BR>{LAST}
        <TR><TD>{NOTICE}</TABLE></FORM>""",
}


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_extraction(read_corpus(spark, corpus, "pages"))


def expected_article_text(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
        "<b>", ""
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(part).split())
                for part in re.split("<[^>]*>", article)
            ),
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in range(13) for b in range(13)
    )


def test_job_extracts_every_article(spark, corpus):
    expected = [
        (row["page_id"], row["url"], expected_article_text(row["html"]))
        for row in read_stored_rows(corpus, "pages")
    ]
    assert_same_rows(
        page_texts(spark, corpus), [(*row, len(row[-1])) for row in expected]
    )


def test_only_word_features_have_positive_weights(model):
    assert model.counts and all(
        (weight > 0) == (name in WORDS) for (name, _), weight in model.weights.items()
    )


def test_extracts_held_out_pages_without_semantic_markup(model, larger_corpus):
    pages = [row["html"] for row in read_stored_rows(larger_corpus, "pages")[-500:]]
    stripped_pages = [
        re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert (
        sum(
            model.extract(stripped) == expected_article_text(page)
            for page, stripped in zip(pages, stripped_pages)
        )
        >= 495
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_across_layouts(model, layout):
    expected = "\n".join([TITLE, FIRST, SECOND, LAST])
    assert (
        model.extract(LAYOUTS[layout])
        == ExtractionModel().extract(LAYOUTS[layout])
        == expected
    )


def test_fitting_on_labelled_pages_updates_weights(spark):
    page = f"<div>{LINKS}</div><div><p>{NOTICE}</p></div><div>{BODY}</div>"
    content = "\n".join([NOTICE, FIRST, SECOND, LAST])
    labelled_df = create_dataframe(
        spark,
        "html string, known string",
        [(page, content)] * 30 + [(page, None), (None, "")],
    )
    assert (
        ExtractionModel().extract(page)
        != content
        == fit_extraction(labelled_df, "known").extract(page)
    )


def test_extracts_edge_case_pages_without_shuffle(spark, model):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><p> </p>": "",
        "no   markup\n1 < 2": "no markup 1 < 2",
        "<p title='a>b'>x&amp;lt;<b>y</b>z&nbsp;&#233;<!-- <p>no --><script>'</p>'</script>!<p": "x&lt;yz é!",
        "<p>see <a href=x>this</a></p><style>never closed": "see this",
        "<p>&#" + "9" * 5_000 + ";": "\ufffd",
        "<div>" * 20_000 + "<p>line" * 20_000: "\n".join(["line"] * 20_000),
    }
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, "page_id int, html string", list(enumerate([*cases] * 2))
        ),
        "text",
    )
    extracted_df = extract_main_text(pages_df, fit_extraction(pages_df))
    assert (
        collect_column(extracted_df, "text", "page_id") == [*cases.values()] * 2
        and extracted_df.columns == pages_df.columns
    )
    assert "Exchange" not in get_physical_plan(extracted_df)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in ExtractionModel().extract("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "broken",
    ["<a b='", "<!--", "<script ", "<svg />", "<b>", "</b>", "<", "<p a", "&#"],
)
def test_parses_malformed_markup_in_linear_time(broken):
    start = time.process_time()
    ExtractionModel().extract(broken * 50_000)
    assert time.process_time() - start < 5


def test_fit_ignores_duplicate_pages(spark):
    pages_df = spark.range(20_000).selectExpr(
        "concat('<article><p>Story ', least(id, 3), '</p></article>') AS html"
    )
    assert (
        fit_extraction(pages_df).counts
        == fit_extraction(pages_df.distinct()).counts
        != {}
    )
