"""Exact deduplication with multi-stage blocking, using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace. The first scan computes two blocking keys
per text: its length and a hash of its prefix. Texts are grouped by length, and those that share a length by prefix
hash. Only the candidates left after both stages are hashed in full, in a second scan. Bloom filters pass candidates
from one stage to the next, so rows with a skewed length or prefix are counted but never shuffled to one partition.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column
from epitally.llm.corpus import (
    empty_if_null,
    read_corpus,
    unique_column_name,
    with_struct_fields,
)
from epitally.llm.sieve import BloomFilter
from epitally.operators.joins import skew_aware_lookup_join
from epitally.storage import materialize

WHITE_SPACE = " \t\n\v\f\r"
PREFIX_CHARS = 256


def _remove_whitespace(text: ColumnOrName) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, empty_if_null(text)
    )


def content_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of ``text`` with whitespace removed."""
    return F.sha2(_remove_whitespace(text), 256)


def _blocking_columns(id_column: str, text: str) -> list[Column]:
    length = F.octet_length(_remove_whitespace(text))
    prefix_hash = F.xxhash64(F.substring(_remove_whitespace(text), 1, PREFIX_CHARS))
    return [
        as_column(id_column).alias("id"),
        length.alias("length"),
        prefix_hash.alias("prefix"),
    ]


def _build_candidate_filter(blocking_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the ids of texts that share both length and prefix hash with another text."""
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = blocking_df.groupBy(*keys).count().filter(F.col("count") > 1)
        blocking_df = BloomFilter(duplicate_keys, F.struct(*keys)).passing(
            blocking_df, F.struct(*keys)
        )
    return BloomFilter(blocking_df, "id")


def _dedup_priority(id_column: str, text: str) -> Column:
    """Return a sort key that is lowest for the row to keep: longest text, then smallest id, nulls last."""
    identifier = as_column(id_column)
    negated_length = -F.length(empty_if_null(text))
    return F.struct(
        negated_length.alias("shortness"),
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
    )


def find_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return every row without its text, adding or overwriting ``keep_id``, ``group_size`` and ``kept``.

    Each duplicate group keeps the text with the most characters, breaking ties by smallest id, nulls last. Exactly one
    row per group is ``kept``, even if rows are identical. Null, empty and whitespace-only texts form one group. Texts
    of any length are compared in full and are never shuffled.
    """
    other_columns = F.struct(
        *map(as_column, documents.drop(as_column(text)).columns)
    ).alias("others")
    blocking_df = materialize(
        documents.select(*_blocking_columns(id_column, text), other_columns)
    )
    candidate_filter = _build_candidate_filter(blocking_df)

    rank = F.struct(
        _dedup_priority(id_column, text).alias("by"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed = candidate_filter.passing(documents, id_column).select(
        content_digest(text), rank, other_columns
    )
    hashed = materialize(hashed.toDF("digest", "rank", "others"))
    groups = materialize(
        hashed.groupBy("digest").agg(
            F.min("rank").alias("best"), F.count("*").alias("size")
        )
    )

    temp_column = unique_column_name(documents, "verdict")

    def with_dedup_columns(
        df: DataFrame, keep_id: Column, group_size: Column, is_kept: Column
    ) -> DataFrame:
        dedup_fields = F.struct(
            keep_id.alias("keep_id"),
            group_size.cast("bigint").alias("group_size"),
            is_kept.alias("kept"),
        )
        return with_struct_fields(
            df.select("others.*", dedup_fields.alias(temp_column)), F.col(temp_column)
        ).drop(temp_column)

    candidates = skew_aware_lookup_join(hashed, [groups], ["digest"])
    candidates = with_dedup_columns(
        candidates,
        F.col("best.by.id"),
        F.col("size"),
        F.col("rank.row") == F.col("best.row"),
    )
    return candidates.union(
        with_dedup_columns(
            candidate_filter.split(blocking_df, "id")[1],
            F.col("id"),
            F.lit(1),
            F.lit(True),
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns.

    Only duplicate candidates are shuffled, and partial aggregation limits each task to its best row per group.
    """
    candidate_filter = _build_candidate_filter(
        materialize(documents.select(*_blocking_columns(id_column, text)))
    )
    candidates, unique_rows = candidate_filter.split(documents, id_column)
    candidates = candidates.select(
        content_digest(text), _dedup_priority(id_column, text), F.struct("*")
    )
    deduplicated = (
        candidates.toDF("digest", "rank", "row")
        .groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group (retained id and size), whether it is kept, and its content digest."""
    documents = read_corpus(spark, data_dir, "documents")
    result = find_exact_duplicates(
        documents.select("doc_id", "text", content_digest("text").alias("text_sha256"))
    )
    return result.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
