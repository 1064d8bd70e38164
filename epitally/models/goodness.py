"""Goodness of fit of distributions, measured against the counts in each series' quantile bins.

The input has one row per series and family, with the fit's parameters and the series' ``cutoffs`` and ``below``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.distributions import cdf
from epitally.functions.numbers import snap_to_zero
from epitally.models.moment_fits import PARAMETERS

# Expected counts and scores below this threshold are treated as zero.
COUNT_TOLERANCE = 1e-6


def _bin_numbers() -> Column:
    return F.sequence(F.lit(1), F.size("cutoffs") - 1)


def _with_expected_counts(fits: DataFrame) -> DataFrame:
    """Add an array of ``expected`` counts per bin. Probability mass outside the series' range is not redistributed."""
    probabilities = F.col("probabilities")
    sample_size = F.element_at("below", -1)

    def expected_count(bin_no: Column) -> Column:
        return snap_to_zero(
            sample_size * (probabilities[bin_no] - probabilities[bin_no - 1]),
            COUNT_TOLERANCE,
        )

    cdf_values = F.transform(
        "cutoffs", lambda cutoff: cdf(cutoff, F.col("family"), *map(F.col, PARAMETERS))
    )
    return fits.withColumn("probabilities", cdf_values).withColumn(
        "expected", F.transform(_bin_numbers(), expected_count)
    )


def expected_by_bin(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series, family and bin, with the ``observed`` and ``expected`` counts."""
    index = F.col("index")
    cumulative_counts = F.col("below")
    by_bin = F.posexplode_outer("expected").alias("index", "expected")
    bins = _with_expected_counts(fits).select(*keys, "family", "below", by_bin)
    observed = cumulative_counts[index + 1] - cumulative_counts[index]
    return bins.select(
        *keys,
        "family",
        (index + 1).alias("bin_no"),
        observed.alias("observed"),
        "expected"
    )


def rank_fits(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each fit's ``cumulative_chi_square`` and its rank (``position``) within the series, best first.

    The score sums (E - O)^2 / O over the cumulative expected and observed counts. It is not Pearson's statistic and
    has no p-value. Scores are compared at four decimal places, and ties are broken by family name.
    """

    def add_bin(acc: Column, counts: Column) -> Column:
        expected = acc["expected"] + counts["expected"]
        observed = counts["observed"]
        term = F.when(observed > 0, (expected - observed) ** 2 / observed).otherwise(
            0.0
        )
        return F.struct(
            expected.alias("expected"), (acc["score"] + term).alias("score")
        )

    bins = F.arrays_zip(
        "expected", F.slice("below", 2, F.size("below")).alias("observed")
    )
    initial = F.struct(F.lit(0.0).alias("expected"), F.lit(0.0).alias("score"))
    score = F.aggregate(
        bins, initial, add_bin, lambda acc: snap_to_zero(acc["score"], COUNT_TOLERANCE)
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("cumulative_chi_square", 4).asc_nulls_last(), "family"
    )
    scored = _with_expected_counts(fits).select(
        *fits.columns, score.alias("cumulative_chi_square")
    )
    return scored.drop("values", "cutoffs", "below").withColumn(
        "position", F.row_number().over(rank_window)
    )
