"""Regional reference data: tourism, population and hospital capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.formats import CSV
from epitally.functions.columns import evaluate_once
from epitally.functions.numbers import (
    extract_leading_number,
    parse_decimal,
    rounded_ratio,
)
from epitally.functions.text import (
    join_spaced_letters,
    recode,
    replace_substring,
    strip_markers,
    strip_whitespace,
)
from epitally.operators.cleaning import drop_trailing_rows
from epitally.operators.dedupe import first_row_per_key
from epitally.operators.joins import join_dimensions, skew_aware_left_join
from epitally.sinks.publish import publish_table
from epitally.sources.sheets import read_sheet
from epitally.sources.tables import read_table
from epitally.storage import resolve_output_dir

VISIT_COLUMNS = ["dtv18", "ftv18"]
POPULATION_COLUMNS = [
    "population",
    "rural_population",
    "urban_population",
    "gender_ratio",
]
CAPACITY_COLUMNS = ["primary_centers", "public_facilities", "public_beds"]
PROFILE_COLUMNS = [
    *VISIT_COLUMNS,
    *POPULATION_COLUMNS,
    "area_km2",
    "density",
    *CAPACITY_COLUMNS,
]

# Ladakh was split off after these tables were compiled, so it inherits its parent region's values.
PARENT_REGION = "Jammu and Kashmir"
SPLIT_OFF_REGION = "Ladakh"

# Maps region names in the hospital sheets to the spelling used in the reports.
HOSPITAL_NAMES = {"Telangana": "Telengana"}
HOSPITAL_FOOTER_ROWS = 2


def normalize_tourism(raw: DataFrame) -> DataFrame:
    """Select 2018 visits from the PDF-extracted table, normalizing names and dropping separator and empty rows."""
    region = F.col("region")
    normalized_region = replace_substring(join_spaced_letters(region), "&", "and")
    names = F.when(
        region == PARENT_REGION, F.array(region, F.lit(SPLIT_OFF_REGION))
    ).otherwise(F.array(region))
    return (
        raw.dropna(how="all", subset=VISIT_COLUMNS)
        .withColumn(
            "region", evaluate_once(strip_whitespace(strip_markers(region, "*_")))
        )
        .filter(region != "")
        .withColumn("region", normalized_region)
        .select("row_id", F.explode(names).alias("region"), *VISIT_COLUMNS)
    )


def normalize_census(raw: DataFrame) -> DataFrame:
    """Trim region names, parse the area as a number and compute population density."""
    return raw.withColumn("area", extract_leading_number("area")).select(
        "row_id",
        strip_whitespace("region").alias("region"),
        *POPULATION_COLUMNS,
        F.col("area").cast("double").alias("area_km2"),
        rounded_ratio("population", "area", 1, half_even=True).alias("density"),
    )


def normalize_hospitals(raw: DataFrame) -> DataFrame:
    """Drop each sheet's footer rows, normalize region names to match the reports and parse capacities as numbers."""
    sheets = raw.select("row_id", "source_id", "region", *CAPACITY_COLUMNS)
    region = recode(
        strip_whitespace(replace_substring("region", "&", "and")), HOSPITAL_NAMES
    )
    data_rows = drop_trailing_rows(
        sheets, ["source_id"], "row_id", HOSPITAL_FOOTER_ROWS
    )
    return data_rows.withColumns(
        {"region": region, **{name: parse_decimal(name) for name in CAPACITY_COLUMNS}}
    )


def tourism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the tourism table without publishing it."""
    return normalize_tourism(read_table(spark, data_dir, "tourism_raw"))


def clean_tourism(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the PDF-extracted tourism table and publish it as CSV."""
    return publish_table(
        tourism(spark, data_dir), resolve_output_dir(spark, out_dir), "tourism.csv", CSV
    ).table


def clean_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the area out of the census text and derive each region's population density."""
    return normalize_census(read_table(spark, data_dir, "census"))


def clean_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hospital capacity sheets, drop footers, normalize region names and parse numeric columns."""
    return normalize_hospitals(read_table(spark, data_dir, "hospitals"))


def census_with_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the census to the hospital data on region, keeping both join keys to expose spelling mismatches."""
    census = clean_census(spark, data_dir)
    hospitals = clean_hospitals(spark, data_dir)
    return skew_aware_left_join(
        census, hospitals, "region", "region", suffix="_hospitals"
    )


def region_profile(
    spark: SparkSession, data_dir: str, visitors_sheet: str | None = None
) -> DataFrame:
    """Build one profile per region in the tourism table by joining its first tourism, census and hospital rows."""
    visits = (
        read_sheet(spark, visitors_sheet, "visitors")
        if visitors_sheet
        else tourism(spark, data_dir)
    )
    visitors, *dimensions = [
        first_row_per_key(table.drop("source_id"), ["region"], ["row_id"]).drop(
            "row_id"
        )
        for table in (
            visits,
            clean_census(spark, data_dir),
            clean_hospitals(spark, data_dir),
        )
    ]
    return join_dimensions(visitors, dimensions, ["region"])
