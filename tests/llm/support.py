"""Test helpers for the corpus operators. All generated text is synthetic."""

import hashlib
import random

import duckdb
import pyarrow.parquet as pq

from epitally.llm.corpus import CORPUS_TABLES
from epitally.specifications import build_specification_sql
from tests.support import create_arrow_table, create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = """id key row rank digest length prefix others count label draw words node any all shingle _record_0 _key_0
    _hash_0 _row_0 _words_0 _passes_0 _verdict_0 _salt a.b""".split()


def words(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, alphabet="abcdefghijklmnop"):
    return " ".join(words(seed, num_words, alphabet))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts):
    return create_dataframe(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *[f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns]],
    )


def collect_column(df, column, key="doc_id"):
    """Collect a column's values, sorted by ``key``."""
    return [
        row[column]
        for row in sorted(df.select(key, column).collect(), key=lambda row: row[key])
    ]


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(data_dir, **rows_by_table):
    """Write all corpus tables to ``data_dir``, leaving unspecified tables empty."""
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_specification(data_dir, name):
    """Run the named SQL specification against a corpus in DuckDB and return an Arrow table."""
    connection = duckdb.connect()
    for table_name in CORPUS_TABLES:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(build_specification_sql(name)).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
