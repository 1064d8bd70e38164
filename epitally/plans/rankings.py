"""Outbreak rankings, aligned by days since the first case instead of by calendar date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.operators.joins import skew_aware_lookup_join
from epitally.operators.ordering import (
    Descending,
    running_total,
    with_running_aggregates,
)
from epitally.operators.reshape import union_all
from epitally.plans.countries import country_panel
from epitally.plans.regional import daily_counts
from epitally.sources.tables import read_table
from epitally.storage import materialize

# Maps each place type to the name of its count column.
PLACE_TYPES = {"region": "regions", "country": "countries"}


def rank_by_outbreak_day(daily_cases: DataFrame) -> DataFrame:
    """Count the places on the same outbreak day as each row, and how many of them have more confirmed cases.

    Returns a row per ``kind``, ``place`` and ``report_date`` from the first case onward. Places are pre-aggregated by
    outbreak day and ``confirmed`` value, so any number of ties collapses to one row for ranking.
    """
    start_date = F.min(F.when(F.col("confirmed") > 0, F.col("report_date"))).over(
        Window.partitionBy("kind", "place")
    )
    aligned = materialize(
        daily_cases.withColumn(
            "outbreak_day", F.datediff("report_date", start_date)
        ).filter("outbreak_day >= 0")
    )
    keys = ["outbreak_day", "confirmed"]
    counts = {kind: F.count_if(F.col("kind") == kind) for kind in PLACE_TYPES}

    tie_counts = materialize(
        aligned.groupBy(*keys).agg(
            *[count.alias(kind) for kind, count in counts.items()]
        )
    )
    running_totals = {f"{kind}_so_far": running_total(kind) for kind in PLACE_TYPES}
    counts_above = with_running_aggregates(
        tie_counts, ["outbreak_day"], [Descending("confirmed")], **running_totals
    ).select(
        *keys,
        *[
            (F.col(f"{kind}_so_far") - F.col(kind)).alias(f"{plural}_above")
            for kind, plural in PLACE_TYPES.items()
        ],
    )
    totals = aligned.groupBy("outbreak_day").agg(
        *[counts[kind].alias(plural) for kind, plural in PLACE_TYPES.items()]
    )
    ranked = skew_aware_lookup_join(
        skew_aware_lookup_join(aligned, [totals], ["outbreak_day"]),
        [counts_above],
        keys,
    )
    count_columns = [
        name for plural in PLACE_TYPES.values() for name in (plural, f"{plural}_above")
    ]
    return ranked.select(
        "kind", "place", "outbreak_day", "report_date", "confirmed", *count_columns
    )


def rank_outbreaks_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions and countries by confirmed cases at the same number of days since their first case."""
    regions = daily_counts(read_table(spark, data_dir, "daily_reports"))
    countries = country_panel(spark, data_dir)
    daily_cases = union_all(
        panel.select(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("place"),
            "report_date",
            "confirmed",
        )
        for kind, panel in (("region", regions), ("country", countries))
    )
    return rank_by_outbreak_day(daily_cases)
