"""Left joins that handle skewed join keys.

Lookup tables grow with the number of regions, so they get no broadcast hint: Spark broadcasts one if its measured
size allows it, and shuffles otherwise. Hot keys are salted explicitly because adaptive query execution (AQE) cannot
split a skewed join whose lookup side has just been aggregated on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators.reshape import union_all
from epitally.operators.skew import HotGroups, find_hot_groups


def _salt_hot_keys(df: DataFrame, hot_groups: HotGroups, salt_col: str) -> DataFrame:
    """Assign rows with hot keys to salt buckets. Hashing the row content keeps task retries deterministic."""
    return df.withColumn(salt_col, F.pmod(F.hash(*df.columns), hot_groups.parts()))


def _replicate_hot_keys(
    df: DataFrame, hot_groups: HotGroups, salt_col: str
) -> DataFrame:
    return df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_groups.parts() - 1))
    )


def _cast_keys_to_match(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast ``keys`` to their types in ``reference_df``. Hot groups are identified by hash, which is type-dependent."""
    return df.withColumns(
        {key: F.col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )


def join_dimensions(
    base_df: DataFrame, dimensions: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left join each dimension in turn to a table without hot keys. Only ``base_df`` determines which rows exist."""
    for dim_df in dimensions:
        base_df = base_df.join(dim_df, list(join_keys), "left")
    return base_df


def skew_aware_lookup_join(
    fact_df: DataFrame,
    dimensions: Sequence[DataFrame],
    join_keys: Sequence[str],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Left join dimensions to a fact table whose keys may be skewed, shuffling the fact table at most once.

    Fact rows should differ in some column, such as an ID, so that salting can distribute them. Pass precomputed
    ``hot_groups`` to skip skew detection.
    """
    hot_groups = (
        find_hot_groups(fact_df, join_keys) if hot_groups is None else hot_groups
    )
    if not hot_groups:
        return join_dimensions(fact_df, dimensions, join_keys)
    replicated_dims = [
        _replicate_hot_keys(
            _cast_keys_to_match(dim_df, fact_df, join_keys), hot_groups, "_salt"
        )
        for dim_df in dimensions
    ]
    return join_dimensions(
        _salt_hot_keys(fact_df, hot_groups, "_salt"),
        replicated_dims,
        [*join_keys, "_salt"],
    ).drop("_salt")


def skew_aware_anti_join(
    df: DataFrame, exclude_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join key has no match in ``exclude_df``.

    Rows with a hot key may be exact duplicates, which hash-based salting cannot distribute. To avoid shuffling them,
    the few excluded keys that are hot are broadcast instead.
    """
    exclude_df = _cast_keys_to_match(exclude_df.select(*join_keys), df, join_keys)
    hot_groups = find_hot_groups(df, join_keys)
    if hot_groups:
        is_hot = hot_groups.contains_row()
        join_inputs = [
            (df.filter(~is_hot), exclude_df),
            (df.filter(is_hot), F.broadcast(exclude_df.filter(is_hot).distinct())),
        ]
    else:
        join_inputs = [(df, exclude_df)]
    return union_all(
        left_df.join(right_df, list(join_keys), "left_anti")
        for left_df, right_df in join_inputs
    ).select(*df.columns)


def skew_aware_left_join(
    left_df: DataFrame, right_df: DataFrame, left_on: str, right_on: str, suffix: str
) -> DataFrame:
    """Perform a many-to-many left join, keeping both keys and adding ``suffix`` to conflicting right-side columns.

    A key may be hot on either side. The skewed side is salted, and the other side is replicated to every salt bucket.
    """
    key_type = left_df.schema[left_on].dataType
    rename_map = {
        name: name + suffix for name in right_df.columns if name in left_df.columns
    }
    left_df = left_df.withColumn("_key", F.col(left_on))
    right_df = right_df.withColumn(
        "_key", F.col(right_on).cast(key_type)
    ).withColumnsRenamed(rename_map)
    right_df = right_df.filter(F.col("_key").isNotNull())
    hot_left = find_hot_groups(left_df, ["_key"])
    hot_right = find_hot_groups(right_df, ["_key"])

    join_keys = ["_key"]
    if hot_left:
        left_df, right_df = _salt_hot_keys(
            left_df, hot_left, "_left_salt"
        ), _replicate_hot_keys(right_df, hot_left, "_left_salt")
        join_keys.append("_left_salt")
    if hot_right:
        left_df, right_df = _replicate_hot_keys(
            left_df, hot_right, "_right_salt"
        ), _salt_hot_keys(right_df, hot_right, "_right_salt")
        join_keys.append("_right_salt")
    joined_df = left_df.join(right_df, join_keys, "left")
    if hot_right:
        # A key that is hot on the right always has matches, so drop replicas that landed in an empty salt bucket.
        joined_df = joined_df.filter(
            F.col(rename_map.get(right_on, right_on)).isNotNull()
            | ~hot_right.contains_row()
        )
    return joined_df.drop(*join_keys)


def fill_nulls_from_row(
    df: DataFrame, defaults_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` from the single row of ``defaults_df``. Has no effect if ``defaults_df`` is empty."""
    with_defaults_df = df.withColumn(
        "_donor", defaults_df.select(F.struct(*columns)).scalar()
    )
    return with_defaults_df.withColumns(
        {name: F.coalesce(name, F.col("_donor")[name]) for name in columns}
    ).drop("_donor")
