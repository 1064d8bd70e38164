"""Detect benchmark contamination with a prefix-filtered set containment join, using only DataFrame operations.

Each benchmark item is split into sliding 13-word windows; a shorter item forms a single window. A window is treated as
a set of word shingles ordered by corpus frequency. A document can only contain a window if it has all of its shingles,
so the prefix filter needs just the rarest one. Using that shingle as the join key stops common phrases from generating
candidates. Its offset gives the window's start position, and in-bounds candidates are verified word by word.

No broadcast hint is applied to the benchmark. Bloom filters discard nearly all corpus shingles during the scan, and
the rest go through a regular join.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, evaluate_once
from epitally.llm.corpus import empty_if_null, read_corpus, row_key, unique_column_name
from epitally.llm.sieve import BloomFilter
from epitally.storage import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
WORDS_PER_HIT = 20

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually because Java
# compiles that to a single table lookup, whereas it tests ranges sequentially, which is many times slower.
_WORD_PATTERN = (
    "[^"
    + "".join(
        f"\\x{code_point:02X}"
        for code_point in range(128)
        if not chr(code_point).isalnum()
    )
    + "]+"
)


def _extract_words(text: ColumnOrName) -> Column:
    lowercased = F.translate(
        empty_if_null(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _with_shingles(df: DataFrame, width: Column) -> DataFrame:
    """Explode ``words`` into one row per shingle of ``width`` words, with its hash and zero-based ``position``."""
    df = df.withColumn("width", width)
    words = F.col("words")
    last_start = F.size(words) - F.col("width")
    df = df.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    shingle_words = [
        F.when(F.col("width") > i, F.get(words, F.col("position") + i))
        for i in range(SHINGLE_WORDS)
    ]
    return df.withColumn("shingle", F.xxhash64(*shingle_words))


def _window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the shingles of each benchmark item's distinct windows, with the window in ``words``."""
    items = benchmark.select(
        "item_id", evaluate_once(_extract_words("text")).alias("all_words")
    ).filter(F.size("all_words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all_words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts))
    windows = windows.select(
        "item_id", F.slice("all_words", "start", window_words).alias("words")
    ).distinct()
    return _with_shingles(
        materialize(windows), F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    )


def _document_shingles(
    texts: DataFrame, widths: Sequence[int], target_shingles: DataFrame
) -> DataFrame:
    """Return the occurrences of ``target_shingles`` in ``texts``, plus a few Bloom filter false positives."""
    tokenized = texts.select(
        evaluate_once(F.struct("key", _extract_words("text").alias("words"))).alias(
            "document"
        )
    )
    width = F.explode(F.array(*map(F.lit, widths)).cast("array<int>"))
    return BloomFilter(target_shingles, "shingle").passing(
        _with_shingles(tokenized.select("document.*"), width), "shingle"
    )


def _select_rarest_shingles(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``, dropping windows where it is not in the corpus."""
    by_window = (
        windows.join(frequencies, "shingle", "left")
        .fillna(0, "count")
        .groupBy("item_id", "words")
    )
    rarest = by_window.agg(
        F.min(F.struct("count", "shingle", "position")).alias("rarest")
    )
    rarest = rarest.filter(F.col("rarest.count") > 0).select(
        "item_id", "words", "rarest.shingle", "rarest.position"
    )
    return rarest.toDF("item_id", "window", "shingle", "offset")


def _occurrences(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each word range ``[start, end)`` where a document matches a benchmark window.

    Duplicate rows, and identical texts with null ids, share a key. Their matches are deduplicated, so the row count
    per key is bounded by that of a single text.
    """
    windows = _window_shingles(benchmark, window_words)
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    frequencies = materialize(
        _document_shingles(texts, widths, windows).groupBy("shingle").count()
    )
    # Materialize so that the join below reads a plain table and Spark can split partitions with skewed shingles.
    prefixes = materialize(_select_rarest_shingles(windows, frequencies))

    # Each candidate carries only the words around its shingle that a window could cover.
    context_start = F.greatest(
        F.col("position") + F.col("width") - window_words, F.lit(0)
    )
    context_words = F.slice(
        "words", context_start + 1, F.col("position") + window_words - context_start
    )
    candidates = _document_shingles(texts, widths, prefixes).select(
        "key",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("first"),
        context_words.alias("nearby"),
    )
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (length <= F.col("n_words")) & start.between(
        F.col("first"), F.col("n_words") - length
    )
    is_contained = F.when(
        in_bounds,
        F.slice("nearby", start - F.col("first") + 1, length) == F.col("window"),
    )
    matches = candidates.join(prefixes, "shingle").filter(is_contained)
    return matches.select(
        "key", "n_words", "item_id", start.alias("start"), (start + length).alias("end")
    ).distinct()


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the word count, matched word count, item ids and merged spans of each document with a match."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = _occurrences(texts, benchmark, window_words).withColumn(
        "reached", F.max("end").over(preceding_rows)
    )
    n_new_words = F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))
    is_span_start = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    starts, ends = (
        F.sort_array(F.collect_list(F.when(is_span_start, F.col(name))))
        for name in ("start", "reached")
    )
    spans = F.arrays_zip(starts, F.array_append(ends, F.max("end"))).cast(
        "array<struct<start: int, end: int>>"
    )
    return matches.groupBy("key", "n_words").agg(
        F.sum(n_new_words).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        spans.alias("spans"),
    )


def _is_contaminated(words_per_hit: int) -> Column:
    return (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words"))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Measure how much of each document's full text overlaps with ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row with the id, ``n_words``, ``n_hit`` (words covered by a matching window), the sorted
    ``item_ids`` of those windows, their merged ``spans`` (zero-based word offsets, end exclusive) and ``contaminated``
    (true if at least one word in ``words_per_hit`` is matched). Only A to Z are lowercased.

    Null and empty texts have no words, so such documents are clean and such items match nothing. Duplicate items count
    once. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``. Documents with null or
    duplicate ids are each evaluated on their own text. Other columns are ignored.
    """
    texts = documents.select(
        row_key(id_column, text).alias("key"), empty_if_null(text).alias("text")
    )
    word_counts = texts.select(
        "key",
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    result = word_counts.join(
        materialize(_find_overlaps(texts, benchmark, window_words).drop("n_words")),
        "key",
        "left",
    )
    result = result.fillna(0, "n_hit").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    )
    result = result.withColumn("contaminated", _is_contaminated(words_per_hit))
    return result.select(
        F.col("key.id").alias(id_column),
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        "contaminated",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns and any clean duplicate rows."""
    key = row_key(id_column, text)
    key_column = unique_column_name(documents, "key")
    overlaps = _find_overlaps(
        documents.select(key.alias("key"), empty_if_null(text).alias("text")),
        benchmark,
        window_words,
    )
    contaminated_keys = materialize(
        overlaps.filter(_is_contaminated(words_per_hit)).select(
            F.col("key").alias(key_column)
        )
    )
    candidates, clean_rows = BloomFilter(contaminated_keys, key_column).split(
        documents, key
    )
    return clean_rows.union(
        candidates.join(contaminated_keys, key == F.col(key_column), "left_anti")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, the count and digest of its matched items, and its contamination flag."""
    result = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(item_ids_csv, 256).alias("items_sha256")
    return result.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")
