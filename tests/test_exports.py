"""Tests for CSV ingestion jobs against a Python reference. The malformed files are synthetic."""

import csv
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobmetrics.definitions import load_sql_definition
from jobmetrics.plans.ingest import deliveries, inspection, losses
from jobmetrics.plans.ingest.answers import (
    PAY_BY_AGENCY_AND_EDUCATION,
    csv_to_sql_answer,
)
from jobmetrics.plans.ingest.incremental import ExportLoader, incremental_csv_load
from jobmetrics.plans.ingest.landing import (
    LandingTables,
    write_landing_tables,
    land_csv_exports,
    load_export,
)
from jobmetrics.plans.kpis.report import csv_to_kpi_report
from jobmetrics.schema import POSTING_COLUMNS
from jobmetrics.settings import WHOLE_FILE_BYTES
from jobmetrics.sources.exports import parse_deliveries, read_deliveries, read_exports
from jobmetrics.sources.outputs import read_output
from tests.builders import csv_text, make_delivery, posting, write_data
from tests.comparison import (
    assert_matches_reference_sql,
    assert_same_rows,
    rows_of,
    run_sql,
)
from tests.plain_exports import (
    NUMBER_COLUMNS,
    inferred_type,
    read_reference_exports,
    parse_field,
)
from tests.sessions import physical_plan, settings, stopped_at_batch


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def write_postings_table(data_dir: str, target_dir) -> str:
    return write_data(
        target_dir,
        postings=[p for f in read_reference_exports(data_dir) for p in f.postings],
    )


def test_normalize_headers(spark, data_dir):
    expected = [
        (f.file_id, field_no, raw_name, name, f.names.count(name) > 1)
        for f in read_reference_exports(data_dir)
        for field_no, (raw_name, name) in enumerate(zip(f.header, f.names), 1)
    ]
    assert_same_rows(inspection.normalize_headers(spark, data_dir), expected)


def test_check_export_files(spark, data_dir):
    expected = [
        (
            f.file_id,
            f.file_name,
            f.status,
            len(f.header),
            len(f.records),
            len(f.malformed),
        )
        for f in read_reference_exports(data_dir)
    ]
    assert_same_rows(inspection.check_export_files(spark, data_dir), expected)


def test_infer_export_types(spark, data_dir):
    column_values = {
        (f.file_id, name): [row[name] for row in f.texts if row[name]]
        for f in read_reference_exports(data_dir)
        for name in f.names
        if f.status == "ok"
    }
    expected = [
        (*key, inferred_type(values), len(values))
        for key, values in column_values.items()
    ]
    assert_same_rows(inspection.infer_export_types(spark, data_dir), expected)


def test_export_layouts(spark, data_dir):
    delivery_times = defaultdict(list)
    for f in read_reference_exports(data_dir):
        missing = [name for name in POSTING_COLUMNS if name not in f.names]
        extra = dict.fromkeys(name for name in f.names if name not in POSTING_COLUMNS)
        if f.names:
            delivery_times[f.status, *map(",".join, (f.names, missing, extra))].append(
                f.delivered_at
            )
    expected = [
        (*layout, len(times), min(times), max(times))
        for layout, times in delivery_times.items()
    ]
    assert_same_rows(deliveries.export_layouts(spark, data_dir), expected)


def test_export_overlap(spark, data_dir):
    seen, expected = set(), []
    for f in read_reference_exports(data_dir):
        if records := {tuple(row.values()) for row in f.postings}:
            expected.append(
                (f.file_id, len(f.postings), len(records), len(records - seen))
            )
        seen |= records
    assert_same_rows(deliveries.export_overlap(spark, data_dir), expected)


def test_reports_unparseable_numeric_values(spark, data_dir):
    unparseable = defaultdict(list)
    for f in read_reference_exports(data_dir):
        for name, raw_value in (field for row in f.texts for field in row.items()):
            if (
                name in NUMBER_COLUMNS
                and raw_value
                and parse_field(name, raw_value) is None
            ):
                unparseable[f.file_id, name].append(raw_value)
    expected = [(*key, len(values), min(values)) for key, values in unparseable.items()]
    assert_same_rows(losses.unreadable_export_values(spark, data_dir), expected)


def test_export_reconciliation(spark, data_dir, tmp_path):
    def get_salary_ranges(input_dir: str) -> dict:
        query = f"""
            SELECT agency, job_id, posting_type, min(avg_salary), max(avg_salary)
            FROM ({load_sql_definition("enrich_postings")}) WHERE job_id IS NOT NULL GROUP BY ALL
        """
        return {row[:3]: row[3:] for row in rows_of(run_sql(query, input_dir))}

    exported = get_salary_ranges(write_postings_table(data_dir, tmp_path))
    stored = get_salary_ranges(data_dir)
    common_keys = exported.keys() & stored.keys()
    matching_keys = {key for key in common_keys if exported[key] == stored[key]}
    key_groups = (
        matching_keys,
        common_keys - matching_keys,
        exported.keys() - common_keys,
        stored.keys() - common_keys,
    )
    counts = [Counter(key[0] for key in keys) for keys in key_groups]
    expected = [
        (agency, *(count[agency] for count in counts))
        for agency in sum(counts, Counter())
    ]
    assert_same_rows(losses.export_reconciliation(spark, data_dir), expected)


def test_landing_accounts_for_every_file_and_record(spark, data_dir, output_dir):
    files = read_reference_exports(data_dir)
    landed_df = land_csv_exports(spark, data_dir, output_dir)
    assert landed_df.columns == ["file_id", *POSTING_COLUMNS]
    assert_same_rows(
        landed_df, [(f.file_id, *p.values()) for f in files for p in f.postings]
    )

    expected_skipped = [
        (f.file_id, f.file_name, f.status) for f in files if f.status != "ok"
    ]
    assert_same_rows(
        read_output(spark, f"{output_dir}/skipped_files"), expected_skipped
    )
    expected_malformed = [
        (f.file_id, *row) for f in files if f.status == "ok" for row in f.malformed
    ]
    stored_rows = read_output(spark, f"{output_dir}/malformed_records").collect()
    actual_malformed = [
        (row.file_id, row.record_no, *csv.reader([row.record])) for row in stored_rows
    ]
    assert sorted(actual_malformed) == sorted(expected_malformed)


def test_rerun_overwrites_all_landing_tables(spark, tmp_path, output_dir):
    initial_files = [
        make_delivery(1, csv_text([posting()]) + "End of export"),
        make_delivery(2, ""),
    ]
    for run_index, files in enumerate(
        [initial_files, [make_delivery(3, csv_text([posting()]))]]
    ):
        land_csv_exports(
            spark,
            write_data(tmp_path / str(run_index), posting_files=files),
            output_dir,
        )
    landing_dfs = [
        read_output(spark, f"{output_dir}/{name}") for name in LandingTables._fields
    ]
    assert [rows_of(df.select("file_id")) for df in landing_dfs] == [[(3,)], [], []]


def test_csv_kpi_report_matches_reference_sql(spark, data_dir, tmp_path):
    reference_dir = write_postings_table(data_dir, tmp_path)
    assert_matches_reference_sql(
        csv_to_kpi_report(spark, data_dir), "kpi_report", reference_dir
    )


def test_long_fields_are_not_truncated(spark, tmp_path):
    row = posting(job_description='"ahoy",\r\n' * 200_000)
    data_dir = write_data(tmp_path, posting_files=[make_delivery(1, csv_text([row]))])
    assert parse_deliveries(read_exports(spark, data_dir)).toArrow().to_pylist() == [
        row
    ]


def test_table_backed_exports_are_repartitioned_only_when_large(spark, tmp_path):
    content = csv_text([posting()] * 400)
    files = read_exports(
        spark, write_data(tmp_path, posting_files=[make_delivery(1, content)])
    )
    assert "Exchange" not in physical_plan(parse_deliveries(files))
    with settings(spark, {WHOLE_FILE_BYTES: len(content) // 3 + 1}):
        partition_counts = (
            parse_deliveries(files).groupBy(F.spark_partition_id()).count().collect()
        )
    assert sorted(row["count"] for row in partition_counts) == [133, 133, 134]


def test_unescaped_quote_does_not_merge_subsequent_records(spark, tmp_path):
    content = csv_text(
        [posting(job_id=n, business_title="PIPE fitter") for n in range(3)]
    )
    data_dir = write_data(
        tmp_path, posting_files=[make_delivery(1, content.replace("PIPE", '5"'))]
    )
    titles_df = parse_deliveries(read_exports(spark, data_dir)).select("business_title")
    assert rows_of(titles_df) == [('5" fitter',)] * 3


def test_missing_exports_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="posting_files.parquet"):
        csv_to_kpi_report(spark, str(tmp_path))


@pytest.fixture
def in_small_splits(spark) -> Iterator[None]:
    """Treat every file as large and read it in input splits of a few records."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.files.openCostInBytes": 0,
    }
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    with settings(spark, {WHOLE_FILE_BYTES: 1} | split_conf | arrow_conf):
        yield


def write_exports(data_dir: str, target_dir) -> str:
    """Write each row of the posting_files table as a CSV file in a new data directory."""
    (target_dir / "exports").mkdir(parents=True)
    for file in pq.read_table(f"{data_dir}/posting_files.parquet").to_pylist():
        (target_dir / "exports" / file["file_name"]).write_bytes(
            file["content"].encode()
        )
    (target_dir / "exports" / "_SUCCESS").touch()
    return str(target_dir)


@pytest.mark.parametrize("route", ["spark", "in_small_splits"])
def test_whole_file_and_split_reads_match_reference(
    spark, awkward_data, tmp_path, request, route
):
    request.getfixturevalue(route)
    files = read_reference_exports(awkward_data)
    input_dir = write_exports(awkward_data, tmp_path / "a b+c")
    checks = inspection.check_export_files(spark, input_dir).collect()
    assert sorted(row[1:] for row in checks) == sorted(
        (f.file_name, f.status, len(f.header), len(f.records), len(f.malformed))
        for f in files
    )

    file_ids = {row.file_name: row.file_id for row in checks}
    landing_tables = write_landing_tables(
        read_exports(spark, input_dir), f"{tmp_path}/output"
    )
    expected_postings = [
        (file_ids[f.file_name], *row.values()) for f in files for row in f.postings
    ]
    assert_same_rows(landing_tables.postings, expected_postings)
    expected_skipped = [
        (file_ids[f.file_name], f.file_name, f.status)
        for f in files
        if f.status != "ok"
    ]
    assert_same_rows(landing_tables.skipped_files, expected_skipped)
    expected_malformed = [
        (file_ids[f.file_name], *record)
        for f in files
        if f.status == "ok"
        for record in f.malformed
    ]
    actual_malformed = [
        (*row[:2], *csv.reader([row.record]))
        for row in landing_tables.malformed_records.collect()
    ]
    assert sorted(actual_malformed) == sorted(expected_malformed)


def test_large_export_is_partitioned_without_data_loss(
    spark, in_small_splits, tmp_path, output_dir
):
    descriptions = [
        '"\n,\r\n\n""' * 700,
        "C:\\",
        " é ",
        '\n1,"Ferry Office",2\n',
        "a\rb",
    ]
    rows = [posting(job_id=n, job_description=descriptions[n % 5]) for n in range(20)]
    content = csv_text(rows) + '7,5" pipes\n\n8' + "," * 19 + "surplus\n9" + "," * 18
    (tmp_path / "export.csv").write_bytes(f"\N{BYTE ORDER MARK}{content}".encode())

    loaded_df = load_export(spark, f"{tmp_path}/export.csv", output_dir)
    expected = [(*row.values(), "whole") for row in rows] + [
        (7, '5" pipes', *[None] * 17, "short")
    ]
    assert_same_rows(
        loaded_df, [*expected, (8, *[None] * 18, "long"), (9, *[None] * 18, "whole")]
    )
    assert len(loaded_df.inputFiles()) > 1
    assert rows_of(read_output(spark, f"{output_dir}/record_counts")) == [(21, 1, 1)]


def test_load_export_rejects_duplicate_column_names(spark, tmp_path, output_dir):
    (tmp_path / "export.csv").write_text("Job ID,job-id\n1,2\n")
    with pytest.raises(ValueError, match="repeats a column name"):
        load_export(spark, f"{tmp_path}/export.csv", output_dir)


def test_incremental_load_ingests_large_file_only_once(
    spark, in_small_splits, tmp_path
):
    rows = [posting(job_id=job_id % 30) | {"note": job_id} for job_id in range(60)]
    (tmp_path / "export.csv").write_text(csv_text(rows, [*POSTING_COLUMNS, "note"]))
    loader = ExportLoader(spark, f"{tmp_path}/output")
    loader.load(read_deliveries(spark, f"{tmp_path}/export.csv"))
    assert (loader.postings().count(), loader.files().count()) == (30, 1)
    assert read_deliveries(spark, f"{tmp_path}/export.csv", loader.files()).isEmpty()


def test_default_query_on_exports_matches_reference_sql(spark, data_dir, tmp_path):
    query = f"WITH jobs AS ({load_sql_definition('enrich_postings')}) {PAY_BY_AGENCY_AND_EDUCATION}"
    expected = rows_of(run_sql(query, write_postings_table(data_dir, tmp_path)))
    assert_same_rows(csv_to_sql_answer(spark, data_dir), expected)


def expected_load(data_dir: str, tmp_dir) -> list[tuple]:
    first_occurrences = {}
    for f in read_reference_exports(data_dir):
        for row in f.postings:
            # Encode the file ID in the description, with a unique suffix to keep rows distinct.
            tagged_row = row | {
                "job_description": f"{f.file_id} {len(first_occurrences)}"
            }
            first_occurrences.setdefault(tuple(row.values()), tagged_row)
    query = f"""
        SELECT split_part(job_description, ' ', 1)::BIGINT, job_id, posting_type, agency,
               business_title, job_category, posting_date, post_until, avg_salary,
               education_level, edu_rank
        FROM ({load_sql_definition("enrich_postings")})
    """
    return rows_of(
        run_sql(query, write_data(tmp_dir, postings=first_occurrences.values()))
    )


def test_incremental_load(spark, data_dir, tmp_path):
    assert_same_rows(
        incremental_csv_load(spark, data_dir), expected_load(data_dir, tmp_path)
    )


def test_incremental_load_resumes_after_interruptions(
    spark, awkward_data, tmp_path, output_dir
):
    with stopped_at_batch(2):
        incremental_csv_load(spark, awkward_data, output_dir)
    with stopped_at_batch(1, after_publishing=True):
        incremental_csv_load(spark, awkward_data, output_dir)
    loaded_df = incremental_csv_load(spark, awkward_data, output_dir, batches=1)

    assert_same_rows(loaded_df, expected_load(awkward_data, tmp_path))
    manifest_df = (
        ExportLoader(spark, f"{output_dir}/loaded_exports")
        .files()
        .select("file_id", "status")
    )
    assert_same_rows(
        manifest_df,
        [(f.file_id, f.status) for f in read_reference_exports(awkward_data)],
    )


def test_incremental_load_ingests_new_and_modified_files_idempotently(
    spark, tmp_path, output_dir
):
    def write_csv(file_name: str, mtime: int, *job_ids: int) -> None:
        path = tmp_path / "exports" / file_name
        path.parent.mkdir(exist_ok=True)
        path.write_text(csv_text([posting(job_id=job_id) for job_id in job_ids]))
        os.utime(path, (mtime, mtime))

    def run_load() -> list[int]:
        loaded_df = incremental_csv_load(spark, str(tmp_path), output_dir, batches=1)
        return sorted(row.job_id for row in loaded_df.collect())

    write_csv("monday.csv", 2000, 1, 2)
    assert run_load() == [1, 2]
    write_csv("resent.csv", 3000, 1, 2)
    write_csv("backdated.csv", 1000, 3)
    write_csv("monday.csv", 4000, 1, 2, 4)
    assert run_load() == [1, 2, 3, 4]

    paths_before_rerun = sorted((tmp_path / "output").rglob("*"))
    assert run_load() == [1, 2, 3, 4]
    assert sorted((tmp_path / "output").rglob("*")) == paths_before_rerun
