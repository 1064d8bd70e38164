"""Text feature extraction with NumPy over Arrow batches: character n-gram hashing and distributed counting."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from epitally.functions.columns import ColumnOrName, as_column
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CHARACTERS_AT_ONCE = 1 << 17
FEATURE_BATCH_SIZE = 1 << 21

# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over an Arrow array as strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def map_texts(
    function: Callable[..., object], result_type: str, *texts: ColumnOrName
) -> Column:
    """Apply ``function`` to the text columns of each row, using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *map(strings, columns))), arrow_type)

    return F.arrow_udf(map_batch, spark_type)(*map(as_column, texts))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def odd_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic odd multipliers for multiply-shift hashing (multiply, then take the high bits)."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def ngram_hashes(symbols: np.ndarray, orders: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of all n-grams of the given orders, in chunks of bounded size."""
    for start in range(0, len(symbols), CHARACTERS_AT_ONCE):
        chunk = symbols[start : start + CHARACTERS_AT_ONCE + max(orders) - 1].astype(
            np.uint64
        )
        hashes = np.ones(len(chunk) + 1, np.uint64)
        hash_arrays = []
        for order in range(1, max(orders) + 1):
            hashes = hashes[:-1] * HASH_MULTIPLIER + chunk[order - 1 :]
            if order in orders:
                hash_arrays.append(hashes[:CHARACTERS_AT_ONCE])
        yield np.concatenate(hash_arrays) * HASH_MULTIPLIER


def count_hashes(arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes in ``arrays`` and their counts."""
    return np.unique(
        np.concatenate([np.empty(0, np.uint64), *arrays]), return_counts=True
    )


def count_features(
    examples: DataFrame, extract_features: Callable[[str], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``feature`` per ``label``, given rows of an integer ``label`` and a ``text``.

    Each task pre-aggregates features in bounded batches, so a frequent feature is shuffled only once per batch.
    """

    def emit_counts(buffer: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for label, arrays in buffer.items():
            values, counts = count_hashes(arrays)
            columns = [
                np.full(len(values), label, np.int32),
                values.view(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, names=["label", "feature", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = defaultdict(list), 0
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), strings(batch["text"])):
                for hashes in extract_features(text):
                    buffer[label].append(hashes)
                    buffer_size += len(hashes) + 1
                    if buffer_size >= FEATURE_BATCH_SIZE:
                        yield from emit_counts(buffer)
                        buffer, buffer_size = defaultdict(list), 0
        yield from emit_counts(buffer)

    partial_counts = examples.select("label", "text").mapInArrow(
        count_partition, "label int, feature bigint, count bigint"
    )
    return partial_counts.groupBy("label", "feature").agg(F.sum("count").alias("count"))


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
