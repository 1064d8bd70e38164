"""Sketch-based aggregations, which let each task shuffle a fixed-size summary instead of its rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.plans.regional import panel_reports, filter_regional_reports
from epitally.sources.tables import read_table

# Sketches have 2^14 buckets, which gives distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000


def _hll_estimate(sketch_col: str) -> Column:
    # The self-union makes the estimate depend only on the HLL registers, not on input row order.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col)).alias(sketch_col)


def approx_affected_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of regions with confirmed cases."""
    return (
        panel_reports(read_table(spark, data_dir, "daily_reports"))
        .filter(F.col("confirmed") > 0)
        .groupBy("report_date")
        .agg(F.hll_sketch_agg(F.xxhash64("region"), SKETCH_BITS).alias("regions_today"))
        .withColumn(
            "regions_so_far",
            F.hll_union_agg("regions_today").over(Window.orderBy("report_date")),
        )
        .select(
            "report_date",
            _hll_estimate("regions_today"),
            _hll_estimate("regions_so_far"),
        )
    )


def approx_decile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of each day's confirmed counts across regional reports. The min and max are exact."""
    non_null_df = filter_regional_reports(
        read_table(spark, data_dir, "daily_reports")
    ).filter(F.col("confirmed").isNotNull())
    deciles = F.percentile_approx(
        "confirmed", [decile / 10 for decile in range(1, 10)], RANK_ACCURACY
    )
    cutoffs = F.concat(
        F.array(F.min("confirmed")), deciles, F.array(F.max("confirmed"))
    )
    return (
        non_null_df.groupBy("report_date")
        .agg(F.count("*").alias("value_count"), cutoffs.alias("cutoffs"))
        .select(
            "report_date",
            "value_count",
            F.posexplode("cutoffs").alias("tenth", "cutoff"),
        )
        .select(
            "report_date",
            (F.col("tenth") * 10).alias("percent"),
            "value_count",
            "cutoff",
        )
    )


def approx_frequent_districts(
    spark: SparkSession, data_dir: str, share_denominator: int = 1_000
) -> DataFrame:
    """Return the districts that account for at least ``1 / share_denominator`` of all patients.

    The first pass counts patients in a fixed number of hash buckets, like one row of a count-min sketch. A frequent
    district's bucket must also meet the threshold, so only districts in those few buckets are shuffled and counted.
    """
    district_keys = ["detected_state", "detected_district"]
    cases_df = read_table(spark, data_dir, "case_list").select(*district_keys).dropna()
    bucket = F.shiftright(F.xxhash64(*district_keys), 64 - SKETCH_BITS)
    bucket_counts = dict(cases_df.groupBy(bucket).count().collect())
    total_patients = sum(bucket_counts.values())
    candidate_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count * share_denominator >= total_patients
    ]
    return (
        cases_df.filter(bucket.isin(candidate_buckets))
        .groupBy(*district_keys)
        .agg(
            F.count("*").alias("patients"),
            F.lit(total_patients).cast("bigint").alias("total_patients"),
        )
        .filter(F.col("patients") * share_denominator >= total_patients)
    )
