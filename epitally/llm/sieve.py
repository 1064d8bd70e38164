"""A Bloom filter built from DataFrame operations, used to prefilter a scan before any shuffle.

Joining a corpus to a set of keys would shuffle every text. The filter encodes the set in at most 8 MB of bits, so it
can be broadcast regardless of the number of keys. It has no false negatives. The false positive rate is about 5% at
ten million keys and approaches 100% beyond a hundred million. Callers follow it with an exact check, so false
positives affect only performance.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column
from epitally.llm.corpus import unique_column_name

SIEVE_WORDS = 1 << 20
BITS_PER_KEY = 3
# Each broadcast row has an overhead of several 64-bit words, so pack 2**ROW_SHIFT words into each row.
ROW_SHIFT = 4


def _word_address(key_hash: Column) -> tuple[Column, Column]:
    """Return the row index and in-row offset of the 64-bit word that holds a key's bits."""
    word_index = (
        F.shiftright(key_hash, 6 * BITS_PER_KEY).bitwiseAND(SIEVE_WORDS - 1).cast("int")
    )
    return F.shiftright(word_index, ROW_SHIFT), word_index.bitwiseAND(
        (1 << ROW_SHIFT) - 1
    )


def _bit_mask(key_hash: Column) -> Column:
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


class BloomFilter:
    """A Bloom filter over the values of ``key`` in ``keys_df``. Lookup keys must have the same data type."""

    def __init__(self, keys_df: DataFrame, key: ColumnOrName):
        key_hash = F.col("key_hash")
        hashes = keys_df.select(F.xxhash64(as_column(key)).alias("key_hash"))
        masks = hashes.select(*_word_address(key_hash), _bit_mask(key_hash)).toDF(
            "row", "place", "mask"
        )
        words_sql = ", ".join(
            f"bit_or(if(place = {offset}, mask, 0))" for offset in range(1 << ROW_SHIFT)
        )
        self._rows = masks.groupBy("row").agg(F.expr(f"array({words_sql})"))

    def mark(self, df: DataFrame, key: ColumnOrName, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` to ``df`` that is false only if the row's key is definitely not in the set."""
        hash_column, row_column, words_column = (
            unique_column_name(df, base) for base in ("hash", "row", "words")
        )
        (row_index, offset), mask = _word_address(F.col(hash_column)), _bit_mask(
            F.col(hash_column)
        )
        hashed = df.withColumn(hash_column, F.xxhash64(as_column(key)))
        joined = hashed.join(
            F.broadcast(self._rows.toDF(row_column, words_column)),
            row_index == F.col(row_column),
            "left",
        )
        return joined.withColumn(
            flag_column, F.col(words_column)[offset].bitwiseAND(mask).eqNullSafe(mask)
        ).drop(hash_column, row_column, words_column)

    def split(self, df: DataFrame, key: ColumnOrName) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the set and rows whose key is definitely not."""
        flag_column = unique_column_name(df, "passes")
        flagged = self.mark(df, key, flag_column)
        return flagged.filter(F.col(flag_column)).drop(flag_column), flagged.filter(
            ~F.col(flag_column)
        ).drop(flag_column)

    def passing(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self.split(df, key)[0]
