"""Patient list pipelines: cleaning the three source formats, upserting current records and clustering transmissions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from epitally.formats import CSV
from epitally.functions.dates import parse_date
from epitally.functions.numbers import parse_age
from epitally.operators.cleaning import (
    blank_to_null,
    count_populated_fields,
    recode_values,
)
from epitally.operators.components import connected_components
from epitally.operators.dedupe import last_row_per_key
from epitally.operators.joins import skew_aware_lookup_join
from epitally.operators.reshape import with_columns_evaluated_once, union_all
from epitally.operators.selection import split_into_batches
from epitally.sinks.daily_table import DailyTable, collect_distinct_days
from epitally.sinks.publish import publish_table, setting_aside
from epitally.sources.json_feeds import parse_record_list, reject_records
from epitally.sources.parsed import ParseResult
from epitally.sources.tables import check_columns, read_document_table, read_table
from epitally.storage import (
    join_path,
    materialize,
    resolve_output_dir,
    temporary_tables,
)

NOT_AVAILABLE = "Not Available"
DATE_FORMATS = ["d/M/yyyy", "yyyy-M-d"]

# The representative age for the only age range in the source data, and the gender code mapping.
AGE_RANGES = {"28-35": "32"}
GENDERS = {"M": "Male", "F": "Female"}

# Defaults for missing values. The spelling matches the published data.
COMMON_DEFAULTS = {"nationality": "India", "notes": "no notest"}


@dataclass(frozen=True)
class CaseCleaningRules:
    """Cleaning rules for one patient list format. A row is kept if more than ``more_than`` columns are populated."""

    columns: Sequence[str]
    more_than: int
    defaults: Mapping[str, str]
    recodes: Mapping[str, Mapping[str, str]]
    diagnosis_date: str = "diagnosed_date"
    status_date: str = "status_change_date"
    numeric_age: str | None = None

    def keeps_row(self) -> Column:
        """Return a predicate for rows with enough populated fields to count as a patient record."""
        return count_populated_fields(self.columns) > self.more_than


FEED_FIELDS = """patientnumber agebracket gender nationality detectedstate detecteddistrict detectedcity currentstatus
    typeoftransmission notes dateannounced statuschangedate""".split()

FEED_RULES = CaseCleaningRules(
    columns=FEED_FIELDS,
    more_than=5,
    defaults={**dict.fromkeys(FEED_FIELDS, NOT_AVAILABLE), **COMMON_DEFAULTS},
    recodes={"gender": GENDERS},
    diagnosis_date="dateannounced",
    status_date="statuschangedate",
    numeric_age="agebracket",
)

EXPORT_RULES = CaseCleaningRules(
    columns="""case_id government_id diagnosed_date age gender detected_city detected_district detected_state
        current_status notes contracted nationality status_change_date""".split(),
    more_than=5,
    defaults={
        **dict.fromkeys(
            [
                "government_id",
                "gender",
                "detected_city",
                "detected_district",
                "contracted",
            ],
            NOT_AVAILABLE,
        ),
        **COMMON_DEFAULTS,
        "age": "-1",
    },
    recodes={"gender": GENDERS},
)

DETAILS_RULES = CaseCleaningRules(
    columns="""case_id government_id diagnosed_date age gender detected_city detected_district detected_state
        nationality current_status status_change_date notes""".split(),
    more_than=4,
    defaults={
        **dict.fromkeys(
            ["government_id", "gender", "detected_city", "detected_district", "notes"],
            "NotAvl",
        ),
        "nationality": "India",
    },
    recodes={"nationality": {"Indian": "India"}},
    numeric_age="age",
)

# Sort key that orders a patient's records from oldest to newest.
RECORD_VERSION_COLUMNS = ["fetched_at", "feed_id", "record_no"]


def _normalize_fields(cases: DataFrame, rules: CaseCleaningRules) -> DataFrame:
    typed_columns = {
        rules.diagnosis_date: parse_date(rules.diagnosis_date, *DATE_FORMATS),
        rules.status_date: parse_date(rules.status_date, *DATE_FORMATS),
    }
    if rules.numeric_age:
        typed_columns[rules.numeric_age] = parse_age(rules.numeric_age, AGE_RANGES)
    filled_columns = {
        name: F.coalesce(name, F.lit(default))
        for name, default in rules.defaults.items()
    }
    return (
        recode_values(cases, rules.recodes)
        .withColumn(
            rules.status_date, F.coalesce(rules.status_date, rules.diagnosis_date)
        )
        .withColumns({**filled_columns, **typed_columns})
    )


def clean_cases(cases: DataFrame, rules: CaseCleaningRules) -> DataFrame:
    """Drop sparse rows from a patient list, then recode values, fill nulls and parse types. Requires no shuffle."""
    return _normalize_fields(
        cases.select(*rules.columns).filter(rules.keeps_row()), rules
    )


def exported_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the patient list using the crowd-sourced format's rules, keeping ages as strings."""
    return clean_cases(read_table(spark, data_dir, "case_list"), EXPORT_RULES)


def detailed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the patient list using the downloaded format's rules, parsing ages as numbers."""
    return clean_cases(read_table(spark, data_dir, "case_list"), DETAILS_RULES)


def clean_case_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate that the crowd-sourced patient list has its 18 expected columns, then clean and publish it."""
    check_columns(spark, data_dir, "case_list")
    return publish_table(
        exported_cases(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        "case_export",
    ).table


def clean_case_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and publish the downloaded patient list, with numeric ages."""
    return publish_table(
        detailed_cases(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        "case_details",
    ).table


def parse_case_feeds(feeds: DataFrame) -> ParseResult:
    """Parse patient feed payloads into cleaned records with source metadata, treating blank strings as null."""
    raw = parse_record_list(
        feeds,
        "raw_data",
        StructType([StructField(name, StringType()) for name in FEED_FIELDS]),
    )
    records = with_columns_evaluated_once(
        blank_to_null(raw.rows, FEED_FIELDS), FEED_FIELDS
    )
    filtered = records.filter(F.isnotnull("reason") | FEED_RULES.keeps_row())
    return replace(raw, rows=_normalize_fields(filtered, FEED_RULES))


def clean_case_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten and clean the JSON patient feed, archive it as CSV partitioned by fetch date, and publish it."""
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = parse_case_feeds(read_document_table(spark, data_dir, "case_feeds"))
    with setting_aside(parsed, out_dir, "rejected_case_payloads") as records:
        cases = records.withColumn("fetch_date", F.to_date("fetched_at")).drop(
            "fetched_at"
        )
        DailyTable(
            spark,
            join_path(out_dir, "patient_archive"),
            cases.schema,
            "fetch_date",
            CSV,
        ).replace_days(cases)
        return publish_table(cases.drop("fetch_date"), out_dir, "patients").table


def current_patients(records: DataFrame) -> DataFrame:
    """Return the full latest record per patient number, with the earliest fetch date as ``first_seen``."""
    identified = records.filter(F.col("patientnumber") != NOT_AVAILABLE)
    return last_row_per_key(
        identified,
        ["patientnumber"],
        RECORD_VERSION_COLUMNS,
        first_seen=F.to_date(F.min("fetched_at")),
    )


def _upsert_patients(table: DailyTable, incoming: DataFrame) -> None:
    """Insert new patients, and update existing ones that have a newer record or an earlier ``first_seen`` date.

    Change detection reads only the stored keys and versions. Full rows are read only from the affected partitions.
    """
    version = F.struct(*RECORD_VERSION_COLUMNS)
    stored_date = F.col("stored_under")
    existing = table.read().select(
        "patientnumber",
        version.alias("known"),
        F.col("first_seen").alias("stored_under"),
    )
    joined = incoming.join(
        existing.join(incoming, "patientnumber", "left_semi"), "patientnumber", "left"
    )
    joined = joined.withColumn(
        "is_newer", F.isnull("known") | (version > F.col("known"))
    )
    changes = joined.filter(F.col("is_newer") | (F.col("first_seen") < stored_date))
    changes = materialize(
        changes.withColumn("first_seen", F.least("first_seen", stored_date))
    )

    backdated = changes.filter(~F.col("is_newer"))
    partition_rows = table.read(collect_distinct_days(backdated, "stored_under")).drop(
        "first_seen"
    )
    backdated_rows = partition_rows.join(
        backdated.select("patientnumber", "first_seen"), "patientnumber"
    )
    stale_keys = changes.select(
        "patientnumber", stored_date.alias("first_seen")
    ).dropna()
    table.supersede(
        stale_keys,
        changes.filter(F.col("is_newer"))
        .select(*incoming.columns)
        .unionByName(backdated_rows),
    )


def merge_patient_feeds(feeds: DataFrame, out_dir: str, run_id: str) -> DailyTable:
    """Merge feed payloads into the patient table. The merge is idempotent and order-independent.

    The table is partitioned by ``first_seen``. Updates mostly affect recent patients, so a run rewrites few
    partitions. Rejected input is quarantined under ``run_id``.
    """
    parsed = reject_records(
        parse_case_feeds(feeds),
        F.col("patientnumber") == NOT_AVAILABLE,
        "no patient number",
    )
    with setting_aside(
        parsed, join_path(out_dir, "unmerged_case_input"), f"run={run_id}"
    ) as records:
        incoming = current_patients(records)
        table = DailyTable(
            feeds.sparkSession,
            join_path(out_dir, "current_patients"),
            incoming.schema,
            "first_seen",
        )
        if table.is_started():
            with temporary_tables():
                _upsert_patients(table, incoming)
        else:
            table.replace_days(incoming)
    return table


def upsert_current_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Maintain one current record per patient by upserting the stored feed payloads in batches, oldest first."""
    out_dir = resolve_output_dir(spark, out_dir)
    feeds = read_document_table(spark, data_dir, "case_feeds", runs)
    for batch_no, batch in enumerate(
        split_into_batches(feeds, ["fetched_at", "feed_id"], runs), start=1
    ):
        table = merge_patient_feeds(batch, out_dir, str(batch_no))
    return table.read().select(*FEED_FIELDS, "feed_id", "first_seen")


def build_status_intervals(records: DataFrame) -> DataFrame:
    """Collapse consecutive records with the same status into SCD Type 2 intervals per patient number.

    Intervals are numbered from 1, and each ends when the next starts. Only the last record per patient and fetch
    timestamp is used. Consecutive duplicates are first dropped within each day to limit skew from patients who
    appear in the feed very often.
    """
    identified = records.filter(F.col("patientnumber") != NOT_AVAILABLE)
    identified = identified.select(
        "patientnumber", *RECORD_VERSION_COLUMNS, "currentstatus", "statuschangedate"
    )
    changes = last_row_per_key(
        identified, ["patientnumber", "fetched_at"], RECORD_VERSION_COLUMNS
    )
    for partition_keys in (
        ["patientnumber", F.to_date("fetched_at")],
        ["patientnumber"],
    ):
        window = Window.partitionBy(*partition_keys).orderBy("fetched_at")
        changes = changes.withColumn("before", F.lag("currentstatus").over(window))
        changes = changes.filter(~F.col("before").eqNullSafe(F.col("currentstatus")))
    return changes.select(
        "patientnumber",
        F.row_number().over(window).alias("spell_no"),
        "currentstatus",
        "statuschangedate",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(window).alias("valid_to"),
    )


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records from all stored patient feed payloads without publishing them."""
    return parse_case_feeds(read_document_table(spark, data_dir, "case_feeds")).accepted


def patient_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each patient's status history as validity intervals."""
    intervals = build_status_intervals(feed_records(spark, data_dir))
    return publish_table(
        intervals, resolve_output_dir(spark, out_dir), "patient_status_history"
    ).table


def _extract_infection_edges(cases: DataFrame) -> DataFrame:
    """Parse ``contracted`` values like ``P17, P9`` into distinct (case_id, source) edges, dropping unknown sources."""
    source_ids = F.regexp_extract_all(
        "contracted", F.lit(r"(?:\A|,) *P(0|-?[1-9]\d{0,18}) *(?=,|\z)")
    )
    edges = cases.select("case_id", F.explode(source_ids).alias("source"))
    edges = edges.withColumn("source", F.col("source").try_cast("bigint")).distinct()
    # Force a sort-merge join: Spark underestimates a narrow column of a wide table and would broadcast millions of ids.
    known_ids = (
        cases.select(F.col("case_id").alias("source"), F.lit(True).alias("is_listed"))
        .distinct()
        .hint("merge")
    )
    return (
        skew_aware_lookup_join(edges, [known_ids], ["source"])
        .filter(F.col("is_listed"))
        .select("case_id", "source")
    )


def outbreak_clusters(cases: DataFrame) -> DataFrame:
    """Cluster patients by connected component of the infection graph. Unlinked patients form singleton clusters."""
    cases = cases.filter(F.col("case_id").isNotNull())
    components = connected_components(
        _extract_infection_edges(cases)
    ).withColumnRenamed("node", "case_id")
    return (
        union_all([cases.select("case_id"), components])
        .groupBy("case_id")
        .agg(
            F.coalesce(F.max("component"), "case_id").alias("cluster_id"),
            F.coalesce(F.max("size"), F.lit(1)).alias("cluster_size"),
        )
    )


def transmission_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's outbreak cluster id (the smallest case id in the cluster) and cluster size."""
    return outbreak_clusters(read_table(spark, data_dir, "case_list"))
