"""Test page scraping against a slow reference implementation built on the standard library's HTML parser."""

import re
from html.parser import HTMLParser

import pytest

from epitally.plans import scraping
from epitally.sources.html_tables import extract_tables
from epitally.sources.tables import RAW_TABLES, read_table
from epitally.streaming.pages import stream_status_pages
from tests.odd_rows import build_status_page
from tests.support import (
    create_arrow_table,
    assert_meets_specification,
    assert_same_rows,
    at,
    day,
    create_dataframe,
    write_tables,
)


class TableReader(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.tables, self.cell = [], None
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.rows, self.grid, self.in_head = [], {}, False
        elif tag == "thead":
            self.in_head = True
        elif tag == "tr":
            self.rows.append({"in_head": self.in_head, "tags": set()})
        elif tag in ("td", "th"):
            self.rows[-1]["tags"].add(tag)
            self.cell, self.spans = "", dict(attrs)

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data

    def handle_endtag(self, tag):
        if tag == "thead":
            self.in_head = False
        elif tag in ("td", "th"):
            row_index = len(self.rows) - 1
            start_col = min(set(range(100)) - set(self.grid.get(row_index, ())))
            for row_offset in range(int(self.spans.get("rowspan", 1))):
                for col_offset in range(int(self.spans.get("colspan", 1))):
                    self.grid.setdefault(row_index + row_offset, {})[
                        start_col + col_offset
                    ] = " ".join(self.cell.split())
            self.cell = None
        elif tag == "table":
            self.tables.append(
                [(self.is_header(n), self.cells(n)) for n in range(len(self.rows))]
            )

    def cells(self, row_index):
        return [text for _, text in sorted(self.grid.get(row_index, {}).items())]

    def is_header(self, row_index):
        if any(row["in_head"] for row in self.rows):
            return self.rows[row_index]["in_head"]
        return all(row["tags"] == {"th"} for row in self.rows[: row_index + 1])


def extract_expected_rows(pages, split=False):
    """Return the expected snapshot rows from the latest usable page for each source and day."""
    snapshots = {}
    for page in sorted(pages, key=lambda page: (page.fetched_at, page.page_id)):
        tables = TableReader(page.html).tables
        body = [
            cells
            for table in (tables[7:8] if split else tables[-1:])
            for is_header, cells in table
            if not is_header
        ]
        if {len(cells) for cells in body} != {6 if split else 5}:
            continue
        key, rows = (page.source_id, page.fetched_at.date()), []
        for row_no, cells in enumerate(body, start=1):
            region, *raw_counts = [
                re.sub("#" if split else "[*#]", "", cell).strip(" ")
                for cell in cells[1:]
            ]
            cleaned_counts = [text.replace(",", "") for text in raw_counts]
            counts = [
                int(text) if re.fullmatch("[0-9]{1,18}", text) else None
                for text in cleaned_counts
            ]
            rows.append(
                (
                    *key,
                    row_no,
                    page.page_id,
                    "India" if "Total" in region else region or None,
                    *counts,
                )
            )
        snapshots[key] = rows[:-1] if split or counts[0] is None else rows
    return [row for rows in snapshots.values() for row in rows]


@pytest.fixture(scope="module")
def pages(spark, tables):
    return read_table(spark, tables, "status_pages").collect()


def test_extracted_tables_match_reference_parser(spark, larger_tables):
    expected = [
        (page.page_id, table_no, row_no, *row)
        for page in read_table(spark, larger_tables, "status_pages").collect()
        for table_no, table in enumerate(TableReader(page.html).tables, start=1)
        for row_no, row in enumerate(table, start=1)
    ]
    assert_same_rows(scraping.extract_page_tables(spark, larger_tables), expected)


SINGLE_CELL_TABLE = "<table><tr><td>a</td></tr></table>"


# The malformed HTML below is synthetic test data.
@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f"<!-- {SINGLE_CELL_TABLE} --><SCRIPT>'<!--{SINGLE_CELL_TABLE}'</Script>{SINGLE_CELL_TABLE}<table><tr><td>cut",
            [(1, 1, False, ["a"])],
        ),
        ("<table><tr><td colspan=1200>a</table>", [(1, 1, False, ["a"] * 1200)]),
        (
            f"<table></table>{SINGLE_CELL_TABLE}<!-- {SINGLE_CELL_TABLE}",
            [(2, 1, False, ["a"])],
        ),
        (
            "<table><tr><td title='a>b' data-colspan=3> x&nbsp;\n<b>&lt;y&gt;</b>&#x27;&amp;lt; </td><td></td></table>",
            [(1, 1, False, ["x <y>'&lt;", ""])],
        ),
        (
            "<table><tr><th>a<th ROWSPAN='3' colspan = 2>b<th>c<tr><th>d<td>e<tr><th>f</table>",
            [
                (1, 1, True, ["a", "b", "b", "c"]),
                (1, 2, False, ["d", "b", "b", "e"]),
                (1, 3, False, ["f", "b", "b"]),
            ],
        ),
        (
            "<table><thead><tr><td>a</td></tr></thead><tr><th>1 < 2</th></tr><tr></tr></table>",
            [(1, 1, True, ["a"]), (1, 2, False, ["1 < 2"]), (1, 3, False, [])],
        ),
    ],
)
def test_extract_tables_handles_html_edge_cases(spark, html, expected):
    result = extract_tables(
        create_dataframe(spark, "id int, html string", [(1, html), (2, None)]),
        "id",
        "html",
    )
    assert_same_rows(result.drop("id"), expected)


def test_extract_tables_ignores_markup_in_attribute_values(spark):
    template = (
        "<p{}><table{}><tr{}><td{}><a{}>a</a>b</td></tr></table><script{}>1</script>"
        + SINGLE_CELL_TABLE
    )
    values = [
        "<!--",
        "-->",
        "<table>",
        "</table>",
        "</td>",
        "<tr><td>",
        "<script>",
        "</script>",
        SINGLE_CELL_TABLE,
    ]
    attributes = [
        f" title={quote}{value}{quote}" for value in values for quote in "\"'"
    ]
    documents = [
        template.format(*[attribute * (slot == n) for slot in range(6)])
        for attribute in attributes
        for n in range(6)
    ]
    assert all(
        TableReader(html).tables == [[(False, ["ab"])], [(False, ["a"])]]
        for html in documents
    )
    result = extract_tables(
        create_dataframe(spark, "id int, html string", list(enumerate(documents))),
        "id",
        "html",
    )
    assert_same_rows(
        result.drop("id"),
        [(1, 1, False, ["ab"]), (2, 1, False, ["a"])] * len(documents),
    )


def test_extract_tables_does_not_truncate_large_table(spark):
    html = build_status_page(*[(n, "Alder", n, 0, 0) for n in range(30_000)])
    assert (
        extract_tables(
            create_dataframe(spark, "id int, html string", [(1, html)]), "id", "html"
        ).count()
        == 30_001
    )


@pytest.mark.parametrize("job", [scraping.scrape_status_pages, stream_status_pages])
def test_snapshots_match_reference_parser(spark, tables, pages, job):
    assert_same_rows(job(spark, tables), extract_expected_rows(pages))


def test_split_snapshots_match_reference_parser(spark, tables, pages):
    assert_same_rows(
        scraping.scrape_split_status_pages(spark, tables),
        extract_expected_rows(pages, split=True),
    )


def test_rerun_overwrites_only_rescraped_sources_and_days(spark, tmp_path):
    two_row_page = build_status_page((1, "Alder", 1, 0, 0), (2, "Birch", 2, 0, 0))
    out_dir = str(tmp_path / "out")
    initial_pages = [
        (1, 1, "u", at(1), two_row_page),
        (2, 2, "u", at(1), two_row_page),
        (3, 1, "u", at(2), two_row_page),
    ]
    rerun_pages = [
        (4, 1, "u", at(1, 15), build_status_page((1, "Alder", 9, 0, 0))),
        (5, 2, "u", at(1, 15), "<h1>Down for maintenance</h1>"),
        (6, 1, "u", at(2, 15), build_status_page(("Withdrawn",) * 5)),
    ]
    scraping.scrape_status_pages(
        spark, write_tables(tmp_path / "first", status_pages=initial_pages), out_dir
    )
    archive_df = scraping.scrape_status_pages(
        spark, write_tables(tmp_path / "second", status_pages=rerun_pages), out_dir
    )
    unchanged_rows = [
        (2, day(1), 1, 2, "Alder", 1, 0, 0),
        (2, day(1), 2, 2, "Birch", 2, 0, 0),
    ]
    assert_same_rows(archive_df, [(1, day(1), 1, 4, "Alder", 9, 0, 0), *unchanged_rows])
    unusable_df = spark.read.parquet(f"{out_dir}/unusable_pages_for_snapshots")
    assert_same_rows(unusable_df.select("page_id", "reason"), [(5, "table not found")])


def test_daily_refresh_publishes_updated_archive_idempotently(
    spark, tables, pages, tmp_path
):
    scraped_keys = {row[:2] for row in extract_expected_rows(pages)}
    archived_rows = read_table(spark, tables, "daily_reports").collect()
    unchanged_rows = [
        report.asDict()
        for report in archived_rows
        if (report.source_id, report.report_date) not in scraped_keys
    ]
    new_rows = [
        (0, source_id, *values, report_date, None)
        for source_id, report_date, _, _, *values in extract_expected_rows(pages)
    ]
    expected_archive = create_arrow_table(
        RAW_TABLES["daily_reports"], unchanged_rows + new_rows
    )
    for _ in range(2):
        panel_df = scraping.regional_daily_refresh(
            spark, tables, str(tmp_path / "out"), str(tmp_path / "archive")
        )
        assert_meets_specification(
            panel_df, tables, "regional_daily_metrics", daily_reports=expected_archive
        )
        assert (
            spark.read.parquet(str(tmp_path / "archive" / "report_archive")).count()
            == expected_archive.num_rows
        )
