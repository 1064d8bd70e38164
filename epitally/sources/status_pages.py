"""Status pages: each health office's web page, with a table of cumulative counts by region."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.numbers import parse_grouped_count
from epitally.functions.text import null_if_empty, relabel_containing, strip_markers
from epitally.operators.dedupe import last_row_per_key
from epitally.sources.html_tables import extract_table_markup, parse_table_rows
from epitally.sources.parsed import ParseResult
from epitally.vocabulary import COUNT_MEASURES, TOTAL_LABEL

SNAPSHOT_KEYS = ["source_id", "report_date"]

# Ordering columns for pages with the same source and date; the highest values identify the latest page.
PAGE_VERSION_COLUMNS = ["fetched_at", "page_id"]


@dataclass(frozen=True)
class PageLayout:
    """The table layout of one page format version. Each row has a serial number, a region and then the counts."""

    table_no: int
    counts: Sequence[str]
    markers: str
    always_ends_in_footnote: bool


CURRENT_LAYOUT = PageLayout(
    table_no=-1, counts=COUNT_MEASURES, markers="*#", always_ends_in_footnote=False
)
SPLIT_LAYOUT = PageLayout(
    table_no=8,
    counts=["confirmed_in", "confirmed_fn", "recovered", "deaths"],
    markers="#",
    always_ends_in_footnote=True,
)


def _parse_line(cells: Column, layout: PageLayout) -> Column:
    region, *counts = [
        F.trim(strip_markers(cells[index], layout.markers))
        for index in range(1, len(layout.counts) + 2)
    ]
    return F.struct(
        null_if_empty(relabel_containing(region, "Total", TOTAL_LABEL)).alias("region"),
        *[
            parse_grouped_count(text).alias(name)
            for name, text in zip(layout.counts, counts)
        ],
    )


def parse_status_pages(pages_df: DataFrame, layout: PageLayout) -> ParseResult:
    """Parse each valid page into one row with its typed ``lines`` and the fetch date as ``report_date``.

    A page is rejected if the target table is missing or empty, or if any body row has the wrong number of cells.
    """
    body, lines = F.col("body"), F.col("lines")
    rejection_reason = (
        F.when(body.isNull(), "table not found")
        .when(F.size(body) == 0, "table has no rows")
        .when(
            F.exists(body, lambda cells: F.size(cells) != len(layout.counts) + 2),
            "unexpected number of cells",
        )
    )
    ends_in_footnote = (
        F.lit(layout.always_ends_in_footnote)
        | F.element_at(lines, -1)[layout.counts[0]].isNull()
    )
    parsed_df = (
        pages_df.select(
            "page_id",
            "source_id",
            "url",
            "fetched_at",
            F.to_date("fetched_at").alias("report_date"),
            parse_table_rows(
                F.try_element_at(
                    extract_table_markup(F.col("html")), F.lit(layout.table_no)
                )
            ).alias("body"),
        )
        .withColumn("body", F.filter(body, lambda row: ~row["is_header"])["cells"])
        .withColumn("reason", rejection_reason)
        .withColumn(
            "lines",
            F.when(
                F.isnull("reason"),
                F.transform(body, lambda cells: _parse_line(cells, layout)),
            ),
        )
        .withColumn(
            "lines",
            F.when(ends_in_footnote, F.slice(lines, 1, F.size(lines) - 1)).otherwise(
                lines
            ),
        )
        .drop("body")
    )
    return ParseResult(
        parsed_df,
        accepted_columns=[*SNAPSHOT_KEYS, *PAGE_VERSION_COLUMNS, "lines"],
        rejected_columns=["page_id", "source_id", "url", "fetched_at"],
    )


def get_latest_pages(valid_pages_df: DataFrame) -> DataFrame:
    """Return the most recently fetched valid page for each source and date."""
    return last_row_per_key(valid_pages_df, SNAPSHOT_KEYS, PAGE_VERSION_COLUMNS)


def explode_snapshot_lines(valid_pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per line, with a 1-based ``line_no``."""
    lines_df = valid_pages_df.select(
        *SNAPSHOT_KEYS, "page_id", F.posexplode("lines").alias("index", "line")
    )
    return lines_df.select(
        *SNAPSHOT_KEYS, (F.col("index") + 1).alias("line_no"), "page_id", "line.*"
    )
