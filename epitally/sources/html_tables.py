"""HTML table extraction from stored web pages.

Spark extracts the tables from each page, so only the markup of the selected tables is sent to the Python UDF that
parses it into a grid of cells. For nested tables, only the innermost is read.
"""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.text import WHITE_SPACE
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# A quoted attribute value may look like markup, so every pattern consumes such a tag as a single token.
_TAG_WITH_QUOTES = rf"""<[a-zA-Z](?=[^<>"']*+["']){_ATTRIBUTES}"""

_NON_RENDERED_MARKUP = rf"<(?s:!--.*?(?:-->|\z)|(?i:(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\z)))"
_CLOSED_TABLE = (
    rf"<(?i:table)(?=[\s/>]){_ATTRIBUTES}[^<]*+"
    rf"(?:(?!</?(?i:table)[\s/>])(?:{_TAG_WITH_QUOTES}|<)[^<]*+)*+</(?i:table)\s*>"
)

_CONTENT = rf"[^<]*+(?:(?!</?t(?:[dhr]|head|body|foot|able)[\s/>])(?:{_TAG_WITH_QUOTES}|<)[^<]*+)*+"
_TABLE_PART = re.compile(
    rf"<(t[dhr]|/?thead|tbody|tfoot)(?=[\s/>])({_ATTRIBUTES})>({_CONTENT})|{_TAG_WITH_QUOTES}",
    re.I | re.A,
)
_TAG = re.compile(rf"</?[a-zA-Z]{_ATTRIBUTES}>")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_SPAN_VALUE = re.compile(r"""["']?\s*0*([1-9][0-9]*)""")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_GRID_TYPE = pa.list_(
    pa.struct([("is_header", pa.bool_()), ("cells", pa.list_(pa.string()))])
)


def extract_table_markup(html: Column) -> Column:
    """Extract each table's markup in document order, skipping unclosed tables and those in comments or scripts."""
    rendered = F.regexp_replace(
        html, f"{_NON_RENDERED_MARKUP}|({_TAG_WITH_QUOTES})", "$2"
    )
    return F.array_remove(
        F.regexp_extract_all(
            rendered, F.lit(f"({_CLOSED_TABLE})|{_TAG_WITH_QUOTES}"), 1
        ),
        "",
    )


def _extract_text(content: str) -> str:
    return _SPACES.sub(" ", "".join(map(unescape, _TAG.split(content)))).strip(" ")


def _parse_spans(attributes: str) -> tuple[int, int]:
    spans = {}
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("colspan", "rowspan") and (span_match := _SPAN_VALUE.match(value)):
            spans.setdefault(name, int(span_match[1]))
    return spans.get("colspan", 1), spans.get("rowspan", 1)


def _expand_row_spans(
    cells: list[str], spans: dict, active_rowspans: dict
) -> tuple[list[str], dict]:
    """Expand a row's spans and those from earlier rows. Return its cell values and the rowspans still active."""
    text_by_column = {column: text for column, (text, _) in active_rowspans.items()}
    active_rowspans = {
        column: (text, count - 1)
        for column, (text, count) in active_rowspans.items()
        if count > 1
    }
    column = 0
    for cell_index, text in enumerate(cells):
        colspan, rowspan = spans.get(cell_index, (1, 1))
        for _ in range(colspan):
            while column in text_by_column:
                column += 1
            text_by_column[column] = text
            if rowspan > 1:
                active_rowspans[column] = (text, rowspan - 1)
    return [
        text_by_column[column] for column in sorted(text_by_column)
    ], active_rowspans


def _parse_table(markup: str) -> list[tuple[bool, list[str]]]:
    """Parse a table into ``(is_header, cells)`` rows, repeating a merged cell in every position it spans."""
    raw_rows, in_thead, has_thead = [], False, False
    for tag, attributes, content in _TABLE_PART.findall(markup):
        tag = tag.lower()
        if tag == "tr":
            cell_tags, cells, spans = set(), [], {}
            raw_rows.append((in_thead, cell_tags, cells, spans))
        elif tag in ("thead", "/thead", "tbody", "tfoot"):
            in_thead = tag == "thead"
            has_thead |= in_thead
        elif tag and raw_rows:
            if attributes and "span" in attributes.lower():
                spans[len(cells)] = _parse_spans(attributes)
            cell_tags.add(tag)
            cells.append(content if content.isalnum() else _extract_text(content))

    grid = []
    active_rowspans = {}
    is_implicit_header = not has_thead
    for in_thead, cell_tags, cells, spans in raw_rows:
        is_implicit_header = is_implicit_header and cell_tags == {"th"}
        if spans or active_rowspans:
            cells, active_rowspans = _expand_row_spans(cells, spans, active_rowspans)
        grid.append((in_thead or is_implicit_header, cells))
    return grid


def _parse_table_batch(markup: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if table is None else _parse_table(table)
            for table in markup.to_pylist()
        ],
        _GRID_TYPE,
    )


def parse_table_rows(markup: Column) -> Column:
    """Parse a table's markup into an array of ``(is_header, cells)`` structs.

    Cell text has tags stripped, character references decoded and whitespace collapsed to single spaces.
    Header rows are those in ``thead`` or, if there is none, the leading rows that contain only ``th`` cells.
    """
    parse_udf = F.arrow_udf(
        _parse_table_batch, "array<struct<is_header: boolean, cells: array<string>>>"
    )
    # Mark as nondeterministic so the optimizer does not inline the UDF into filters and parse each table twice.
    return parse_udf.asNondeterministic()(markup)


def extract_tables(pages_df: DataFrame, id_column: str, html_column: str) -> DataFrame:
    """Extract the rows of all tables on each page, with 1-based ``table_no`` and ``row_no`` columns."""
    return (
        pages_df.select(
            id_column,
            F.posexplode(extract_table_markup(F.col(html_column))).alias(
                "table_index", "markup"
            ),
        )
        .select(
            id_column,
            (F.col("table_index") + 1).alias("table_no"),
            parse_table_rows(F.col("markup")).alias("rows"),
        )
        .select(id_column, "table_no", F.posexplode("rows").alias("row_index", "row"))
        .select(
            id_column, "table_no", (F.col("row_index") + 1).alias("row_no"), "row.*"
        )
    )
