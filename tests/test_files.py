"""Round-trip tests for sources and sinks using temporary directories."""

import json
import math
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.formats import CSV, PARQUET
from epitally.plans.exploration import BUNDLED_TABLES, profile_csv_bundle
from epitally.plans.regional import export_bulk_documents
from epitally.plans.report_archive import load_report_archive
from epitally.sinks.daily_table import DailyTable
from epitally.sinks.publish import publish_table, scan_table_pattern
from epitally.sources.csv_files import (
    read_csv,
    read_csv_bundle,
    read_indexed_csv,
    write_csv_bundle,
)
from epitally.sources.report_files import parse_report_files, read_report_folder
from epitally.sources.sheets import read_sheet
from epitally.sources.tables import read_table
from epitally.storage import (
    exists,
    materialize,
    move,
    create_scratch_dir,
    temporary_tables,
)
from tests.odd_rows import BOM, HEADER, REPORT_FILES
from tests.support import (
    assert_same_rows,
    day,
    create_dataframe,
    collect_rows,
    run_reference_query,
    write_tables,
)

DAILY_SCHEMA = "key string, report_date date, n int"


def test_loading_csv_directory_matches_report_files_table(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    out_dir = str(tmp_path / "out")
    csv_dir.mkdir()
    for _, _, name, _, content in REPORT_FILES:
        (csv_dir / name).write_bytes((content or "").encode())
    data_dir = write_tables(tmp_path / "tables", report_files=REPORT_FILES)

    df = load_report_archive(spark, data_dir, out_dir, csv_dir=str(csv_dir))
    assert_same_rows(
        df.drop("file_id"),
        run_reference_query(data_dir, "load_report_archive").drop_columns("file_id"),
    )
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_report_records")
    assert_same_rows(
        rejected_df.select("file_name", "record_no", "reason"),
        [
            (".hidden.csv", None, "hidden file"),
            ("_SUCCESS", None, "empty file"),
            ("empty.csv", None, "empty file"),
            ("lost.csv", None, "empty file"),
            ("other.csv", None, "no report header"),
            *[
                ("mixed.csv", record_no, "wrong number of fields")
                for record_no in (3, 4, 10)
            ],
            *[("mixed.csv", record_no, "broken quoting") for record_no in (5, 6)],
        ],
    )


def test_reads_underscore_prefixed_files(spark, tmp_path):
    (tmp_path / "é 1" / "_subfolder").mkdir(parents=True)
    (tmp_path / "é 1" / "_late.csv").write_text(f"{HEADER}\nAlder,1,0,0,2020-03-01")
    parsed = parse_report_files(read_report_folder(spark, str(tmp_path / "é 1")))
    assert_same_rows(parsed.accepted.select("region", "confirmed"), [("Alder", 1)])


def test_read_sheet_preserves_values_and_row_order(spark, tmp_path):
    text = f'{BOM}lat,State/UT,lon\r\n1.5," a,""b""\r\né",NaN\r\n\r\n,,\r\n2,"","3"\r\n\r\n'
    (tmp_path / "geo.csv").write_bytes(text.encode())
    rows = collect_rows(
        read_sheet(spark, str(tmp_path / "geo.csv"), "coordinates")
        .orderBy("row_id")
        .drop("row_id")
    )
    assert repr(rows) == repr(
        [(' a,"b"\r\né', 1.5, math.nan), (None, None, None), (None, 2.0, 3.0)]
    )
    with pytest.raises(ValueError, match="lockdown_type"):
        read_sheet(spark, str(tmp_path / "geo.csv"), "closures")
    with pytest.raises(FileNotFoundError):
        read_sheet(spark, str(tmp_path / "absent.csv"), "closures")


def test_large_files_and_fields_are_not_truncated(spark):
    name = 'a"b,' * 50_000
    escaped_name = name.replace('"', '""')
    content = "\n".join(
        [
            HEADER,
            *["Alder,1,0,0,2020-03-01"] * 50_000,
            f'"{escaped_name}",2,0,0,2020-03-01',
        ]
    )
    files_df = create_dataframe(
        spark,
        "file_id bigint, file_name string, content string",
        [(1, "long.csv", content)],
    )
    assert_same_rows(
        parse_report_files(files_df).accepted.groupBy("region").count(),
        [("Alder", 50_000), (name, 1)],
    )


def test_read_report_folder_skips_first_files(spark, tmp_path):
    for name in ("b.csv", "a.csv", "c +%.csv"):
        (tmp_path / name).write_text("text")
    assert_same_rows(
        read_report_folder(spark, str(tmp_path), skip_first=2).select("file_name"),
        [("c +%.csv",)],
    )


def test_reads_csv_with_bom_or_index_column(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(f'{BOM}name,n\r\n"Alder\t",1\r\n\r\n'.encode())
    (tmp_path / "indexed.csv").write_text("name,n\n0,Alder,1\n")
    assert [
        row.asDict() for row in read_csv(spark, tmp_path / "plain.csv").collect()
    ] == [{"name": "Alder\t", "n": 1}]
    indexed_df = read_indexed_csv(
        spark, tmp_path / "indexed.csv", StructType.fromDDL("name string, n int")
    )
    assert_same_rows(indexed_df, [("Alder", 1)])


TEXT_STRATEGY = st.none() | st.text(f' \t\r\n",\\#a\0é𝔸{BOM}', max_size=4)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, st.none() | st.floats(), TEXT_STRATEGY),
        min_size=50,
        max_size=100,
    )
)
@example(
    [
        (None, None, None),
        ("", math.nan, ""),
        ('""', 0.1, '"'),
        ("a", None, "\r"),
        ("#", None, "null"),
    ]
)
def test_csv_bundle_round_trip_is_lossless(spark, rows):
    df = create_dataframe(spark, "a string, x double, b string", rows)
    bundle_dir = create_scratch_dir(spark)
    write_csv_bundle(spark, bundle_dir, {"sheet": df})
    read_csv_bundle(spark, bundle_dir, {"sheet": df.schema})
    assert_same_rows(spark.table("sheet"), rows, tolerance=0)


def test_bundle_profile_matches_source_tables(spark, tables, tmp_path):
    expected = []
    for name in BUNDLED_TABLES:
        source_df = read_table(spark, tables, name)
        for (column, dtype), values in zip(
            source_df.dtypes, zip(*collect_rows(source_df))
        ):
            non_null = [value for value in values if value is not None]
            expected.append(
                (
                    name,
                    column,
                    len(values),
                    len(non_null),
                    sum(map(len, non_null)) if dtype == "string" else None,
                )
            )
    write_csv_bundle(
        spark,
        str(tmp_path),
        {name: read_table(spark, tables, name) for name in BUNDLED_TABLES},
    )
    assert_same_rows(profile_csv_bundle(spark, str(tmp_path)), expected)


def test_missing_bundle_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="census"):
        read_csv_bundle(spark, str(tmp_path), {"census": StructType.fromDDL("a int")})


def test_publish_overwrites_table_and_returns_row_count(spark, tmp_path):
    for row_count in (5, 2, 0):
        published = publish_table(spark.range(row_count), str(tmp_path), "numbers")
        assert published.row_count == published.table.count() == row_count


def test_failed_publish_raises_and_preserves_existing_table(spark, tmp_path):
    existing = publish_table(spark.range(5), str(tmp_path), "t")
    with pytest.raises(Exception, match="bad row"):
        publish_table(
            spark.range(3).filter(F.assert_true(F.col("id") < 2, "bad row").isNull()),
            str(tmp_path),
            "t",
        )
    assert spark.read.parquet(existing.path).count() == 5


def test_republish_writes_once_and_recovers_from_failure_between_renames(
    spark, tmp_path, monkeypatch
):
    def fail_second_rename(session, source, target):
        if target == str(tmp_path / "t"):
            raise InterruptedError
        move(session, source, target)

    scratch_root = Path(create_scratch_dir(spark).removeprefix("file:")).parent
    paths_before = set(scratch_root.iterdir())
    publish_table(spark.range(1), str(tmp_path), "t")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("epitally.sinks.publish.move", fail_second_rename)
        publish_table(spark.range(2), str(tmp_path), "t")
    assert publish_table(spark.range(3), str(tmp_path), "t").table.count() == 3
    assert (
        len(list(tmp_path.glob("_spare/t/*"))) == 1
        and set(scratch_root.iterdir()) == paths_before
    )


def test_table_pattern_matches_full_names(spark, tmp_path):
    for exponent, name in enumerate(
        ["regions", "regions_old", "backup_regions"], start=1
    ):
        schema = publish_table(
            spark.range(10**exponent), str(tmp_path), name
        ).table.schema
    assert scan_table_pattern(spark, str(tmp_path), "regions*", schema).count() == 110
    assert scan_table_pattern(spark, str(tmp_path), "absent*", schema).count() == 0


def test_bulk_export_alternates_actions_and_documents(spark, tables, tmp_path):
    for _ in range(2):
        exported_df = export_bulk_documents(spark, tables, str(tmp_path))
    documents = []
    for part_file in (tmp_path / "bulk_regions").glob("part-*"):
        lines = [json.loads(line) for line in part_file.read_bytes().splitlines()]
        assert lines[::2] == [{"index": {"_index": "regions"}}] * len(lines[1::2])
        documents += lines[1::2]
    assert (
        len(documents)
        == exported_df.count()
        == run_reference_query(tables, "regional_daily_metrics").num_rows
    )
    assert all(
        doc["location"] == {"lat": doc["lat"], "lon": doc["lon"]}
        for doc in documents
        if "location" in doc
    )


def test_temporary_tables_cleans_up_only_tables_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with pytest.raises(KeyError), temporary_tables():
        outer_df = materialize(existing_df)
        out_dir = create_scratch_dir(spark)
        with temporary_tables():
            inner_df = materialize(outer_df)
        assert outer_df.count() == 3 and not exists(spark, inner_df.inputFiles()[0])
        raise KeyError
    assert not exists(spark, outer_df.inputFiles()[0]) and exists(spark, out_dir)
    assert materialize(existing_df).count() == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


@pytest.fixture(params=[PARQUET, CSV], ids=["parquet", "csv"])
def daily(request, spark, tmp_path):
    table = DailyTable(
        spark,
        str(tmp_path / "daily"),
        StructType.fromDDL(DAILY_SCHEMA),
        file_format=request.param,
    )
    assert table.read().count() == 0
    table.replace_days(
        create_dataframe(
            spark,
            DAILY_SCHEMA,
            [("a", day(1), 1), ("b", day(1), 2), ("a", day(2), 3), ("a", None, 4)],
        )
    )
    return table


def list_partition_files(table, day_index):
    return sorted(Path(table.path, f"report_date={day(day_index)}").glob("part-*"))


def test_upsert_does_not_rewrite_other_partitions(spark, daily):
    files_before = list_partition_files(daily, 2)
    for _ in range(2):
        daily.upsert(
            create_dataframe(spark, DAILY_SCHEMA, [("a", day(1), 9), ("c", day(3), 5)]),
            ["key", "report_date"],
        )
    assert list_partition_files(daily, 2) == files_before
    assert_same_rows(
        daily.read([day(1), day(3), day(9)]),
        [("a", day(1), 9), ("b", day(1), 2), ("c", day(3), 5)],
    )


def test_upsert_merges_into_externally_written_table(spark, tmp_path):
    existing_df = create_dataframe(
        spark, DAILY_SCHEMA, [("a", day(1), 1), ("b", day(1), 2)]
    )
    existing_df.write.partitionBy("report_date").parquet(str(tmp_path / "archive"))
    table = DailyTable(spark, str(tmp_path / "archive"), existing_df.schema)
    table.upsert(
        create_dataframe(spark, DAILY_SCHEMA, [("a", day(1), 9)]),
        ["key", "report_date"],
    )
    assert_same_rows(table.read(), [("a", day(1), 9), ("b", day(1), 2)])


def test_supersede_moves_last_row_out_of_partition(spark, daily):
    daily.supersede(
        create_dataframe(spark, DAILY_SCHEMA, [("a", day(2), 3)]).drop("n"),
        create_dataframe(spark, DAILY_SCHEMA, [("a", day(5), 3)]),
    )
    assert_same_rows(
        daily.read(),
        [("a", day(1), 1), ("b", day(1), 2), ("a", day(5), 3), ("a", None, 4)],
    )


def test_interrupted_partition_overwrite_loses_no_data(spark, daily, monkeypatch):
    def fail_mid_write(table, df):
        for part_file in list_partition_files(table, 1):
            part_file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DailyTable, "_write_days", fail_mid_write)
        daily.upsert(
            create_dataframe(spark, DAILY_SCHEMA, [("a", day(1), 9)]),
            ["key", "report_date"],
        )
    assert_same_rows(daily.read([day(1)]), [("a", day(1), 9), ("b", day(1), 2)])
