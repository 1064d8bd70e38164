"""Test that streaming jobs match their batch equivalents regardless of arrival order or restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally.plans.regional import from_published_schema
from epitally.plans.scraping import scrape_status_pages
from epitally.sources.tables import RAW_TABLES, read_table
from epitally.streaming import feeds, pages, reports
from epitally.streaming.runner import read_landing_stream
from tests.odd_rows import (
    HEADER,
    EDGE_CASE_ROWS,
    feed,
    build_status_page,
    build_patient_record,
)
from tests.support import (
    create_arrow_table,
    assert_meets_specification,
    assert_same_rows,
    at,
    day,
    write_tables,
)


class StreamHarness:
    """Write batches of rows to a landing directory and run a streaming job on them."""

    def __init__(self, spark, base_dir, table, run_stream):
        self.spark = spark
        self.table = table
        self.follow = run_stream
        self.inbox = base_dir / "inbox"
        self.out_dir = str(base_dir / "out")
        self.deliveries = []
        self.inbox.mkdir()

    def run(self):
        self.follow(
            read_landing_stream(self.spark, self.inbox, self.table), self.out_dir
        )

    def deliver(self, rows):
        self.deliveries.append(create_arrow_table(RAW_TABLES[self.table], rows))
        pq.write_table(
            self.deliveries[-1], self.inbox / f"{len(self.deliveries)}.parquet"
        )
        self.run()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between its writes and its checkpoint commit."""
        for commit_file in Path(self.out_dir).glob(
            f"_checkpoints/*/commits/*{len(self.deliveries) - 1}*"
        ):
            commit_file.unlink()
        self.run()

    def assert_meets(self, result, tables, spec_name):
        assert_meets_specification(
            result, tables, spec_name, **{self.table: pa.concat_tables(self.deliveries)}
        )


def test_streaming_panel_matches_batch_job_after_each_micro_batch(
    spark, tables, tmp_path
):
    geo_df = read_table(spark, tables, "region_geo")
    rows = EDGE_CASE_ROWS["daily_reports"]
    stream = StreamHarness(
        spark,
        tmp_path,
        "daily_reports",
        lambda df, out_dir: reports.run_regional_metrics_stream(df, geo_df, out_dir),
    )
    panel_table = reports.streaming_panel_table(spark, stream.out_dir)
    for batch in (rows[1::2], rows[::2]):
        stream.deliver(batch)
        stream.assert_meets(
            from_published_schema(panel_table.read()), tables, "regional_daily_metrics"
        )

    original_files = set(Path(panel_table.path).glob("report_date=*/part-*"))
    stream.deliver([(1, 1, "Symmetric", 500, 0, 0, day(5), at(90))])
    stream.repeat_last_batch()
    stream.assert_meets(
        from_published_schema(panel_table.read()), tables, "regional_daily_metrics"
    )
    rewritten_partitions = {
        part_file.parent.name for part_file in original_files if not part_file.exists()
    }
    assert rewritten_partitions == {f"report_date={day(5)}", f"report_date={day(6)}"}


def test_on_time_and_late_reports_are_not_duplicated_on_replay(spark, tables, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        "daily_reports",
        lambda df, out_dir: reports.run_daily_max_stream(df, out_dir, 2),
    )
    stream.deliver(
        [
            (1, 1, "Alder", 9, None, 1, day(1), at(3, 23)),
            (2, 1, "Alder", 3, 0, 0, day(50), at(50)),
        ]
    )
    stream.deliver(
        [
            (3, 1, "Alder", 5, 2, 0, day(1), at(1)),
            (4, 1, "Alder", 99, 9, 9, day(1), at(4, 0)),
        ]
    )
    stream.repeat_last_batch()
    daily_max_df = reports.daily_max_table(spark, stream.out_dir, 2).read()
    assert_same_rows(
        daily_max_df, [("Alder", day(1), 9, 2, 1, 2), ("Alder", day(50), 3, 0, 0, 1)]
    )
    assert_same_rows(
        spark.read.parquet(f"{stream.out_dir}/late_reports").select("row_id"), [(4,)]
    )


def test_report_files_are_ingested_exactly_once(spark, tables, tmp_path):
    stream = StreamHarness(spark, tmp_path, "report_files", reports.follow_report_files)
    files = EDGE_CASE_ROWS["report_files"]
    stream.deliver(files[3:])
    stream.deliver(files[:3])
    stream.repeat_last_batch()
    stream.assert_meets(
        reports.typed_report_log(spark, stream.out_dir).read(),
        tables,
        "load_report_archive",
    )


def test_csv_files_are_ingested_from_directory(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    out_dir = str(tmp_path / "out")
    csv_dir.mkdir()
    for count, file_name in enumerate(["a.csv", "_b.csv", ".c.csv"], start=1):
        (csv_dir / file_name).write_text(f"{HEADER}\nAlder,{count},0,0,2020-03-01")
        archive_df = reports.stream_report_files(
            spark, str(tmp_path), out_dir, csv_dir=str(csv_dir)
        )
    assert_same_rows(archive_df.select("confirmed"), [(1,), (2,)])
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_report_log").select(
        "file_name", "reason"
    )
    assert_same_rows(rejected_df, [(".c.csv", "hidden file")])


def test_rows_with_same_timestamp_are_split_across_batches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        report_files=[(2**62 + n, 1, "a.csv", at(1), HEADER) for n in (1, 2)],
    )
    reports.stream_report_files(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.glob("typed_report_log/batch=*"))) == 2


@pytest.mark.parametrize(
    ("table", "follow", "kept"),
    [
        ("case_feeds", feeds.follow_patient_status_counts, "patient_groups"),
        ("status_pages", pages.follow_status_pages, "page_ledger"),
    ],
)
def test_micro_batch_does_not_read_unaffected_date_partitions(
    spark, tmp_path, table, follow, kept
):
    def build_source_row(n):
        if table == "case_feeds":
            return n, at(n), feed(build_patient_record(str(n), "Recovered"))
        return n, 1, "u", at(n), build_status_page((1, "Alder", n, 0, 0))

    stream = StreamHarness(spark, tmp_path, table, follow)
    stream.deliver([build_source_row(1)])
    (part_file,) = Path(stream.out_dir, kept).glob(f"*={day(1)}/part-*")
    # Corrupt the file so that any read of this partition fails.
    part_file.write_text("not a Parquet file")
    stream.deliver([build_source_row(2)])
    assert len(list(Path(stream.out_dir, kept).glob("*=*/part-*"))) == 2


def test_rerunning_completed_backfill_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", report_files=EDGE_CASE_ROWS["report_files"]
    )
    for num_batches in (2, 3):
        archive_df = reports.stream_report_files(
            spark, data_dir, str(tmp_path / "out"), num_batches
        )
    assert_meets_specification(archive_df, data_dir, "load_report_archive")


def test_country_metrics_stream_handles_out_of_order_revisions(spark, tables, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, "country_feeds", feeds.follow_country_metrics
    )
    feed_rows = EDGE_CASE_ROWS["country_feeds"]
    stream.deliver(feed_rows[1:])
    stream.deliver(feed_rows[:1])
    stream.repeat_last_batch()
    stream.assert_meets(
        feeds.countries_by_day(spark, stream.out_dir).read(),
        tables,
        "country_daily_metrics",
    )
    rejection_counts_df = (
        spark.read.parquet(f"{stream.out_dir}/rejected_country_log")
        .groupBy("reason")
        .count()
    )
    assert_same_rows(
        rejection_counts_df, [("unreadable payload", 5), ("no valid date", 3)]
    )


def test_patient_status_is_updated_only_by_newer_records(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, "case_feeds", feeds.follow_patient_status_counts
    )
    stream.deliver(
        [
            (
                1,
                at(5),
                feed(
                    build_patient_record("1", "Hospitalized"),
                    build_patient_record("2", "Recovered"),
                ),
            )
        ]
    )
    stream.deliver(
        [
            (2, at(6), feed(build_patient_record("1", "Recovered"))),
            (3, at(1), feed(build_patient_record("2", "Hospitalized"))),
        ]
    )
    stream.repeat_last_batch()
    assert_same_rows(
        spark.read.parquet(f"{stream.out_dir}/patient_status_counts"),
        [("Alder", "Recovered", 2)],
    )


@pytest.mark.parametrize("newest_lines", [[(1, "Alder", 7, 0, 0)], []])
def test_stale_page_does_not_overwrite_newer_snapshot(spark, tmp_path, newest_lines):
    stream = StreamHarness(spark, tmp_path, "status_pages", pages.follow_status_pages)
    stale_page = build_status_page((1, "Alder", 1, 0, 0), (2, "Birch", 2, 0, 0))
    stream.deliver([(1, 1, "u", at(1, 9), stale_page)])
    stream.deliver(
        [(3, 1, "u", at(1, 15), build_status_page(*newest_lines, ("A footnote",) * 5))]
    )
    stream.repeat_last_batch()
    stream.deliver([(2, 1, "u", at(1, 15), stale_page), (4, 1, "u", at(1, 20), None)])
    expected = [(1, day(1), 1, 3, *row[1:]) for row in newest_lines]
    assert_same_rows(pages.streamed_snapshots(spark, stream.out_dir).read(), expected)
    assert_same_rows(
        spark.read.parquet(f"{stream.out_dir}/unusable_page_log").select("page_id"),
        [(4,)],
    )
