"""Tests for landing file name parsing, validation, ingestion and recovery, on synthetic data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from claimstrata.operators.frames import create_local_frame
from claimstrata.plans import bronze
from claimstrata.sources import line_archive
from claimstrata.sources.landing import (
    LandingFolder,
    Selection,
    validate_lines,
    parse_file_names,
)
from claimstrata.streaming.backfill import run_available_now
from claimstrata.streaming.landing import ingest_stream, stream_landing_files
from tests.support import outage_at, collect_sorted, write_extracts

FILLS_TABLE = "prescription_drug_events"
ONLY_FILLS = Selection.of("all", ["pde"])


def name(sample: int) -> str:
    return f"{FILLS_TABLE}_sample_{sample}.csv"


def record(first_field: str) -> str:
    return f"{first_field},2,3,4,5,6,7,8"


def make_archive_df(spark, lines):
    return create_local_frame(spark, lines, "path string, line_no bigint, line string")


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "landing zone").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing zone"))


def land(folder, path, *lines, header="any header", end="\n"):
    file = Path(folder.root.path, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(line + end for line in (header, *lines)).encode())


def staged_ids(warehouse):
    return [
        value
        for (value,) in collect_sorted(
            warehouse.staging(FILLS_TABLE).read(), "desynpuf_id"
        )
    ]


def test_parses_table_and_sample_from_file_names(spark):
    valid_paths = {
        "x/Carrier_Claims_Sample_20B.CSV": ("carrier_claims", 20),
        "beneficiary_2009_sample_1.csv": ("beneficiary_2009", 1),
    }
    invalid_paths = """carrier_claims_sample_1.csv inpatient_claims_sample_1a.csv
        inpatient_claims_sample_01.csv inpatient_claims_sample_21.csv beneficiary_2011_sample_1.csv
        inpatient_claims_sample_1.csv.tmp old-inpatient_claims_sample_1.csv
        inpatient_claims_sample_1.csv/notes.txt inpatient_claimſ_sample_1.csv""".split()
    paths_df = create_local_frame(
        spark, [(path,) for path in [*valid_paths, *invalid_paths]], "path string"
    )
    parsed = {path: tuple(rest) for path, *rest in parse_file_names(paths_df).collect()}
    assert parsed == valid_paths | dict.fromkeys(invalid_paths, (None, None))


def test_parses_cms_file_names(spark):
    path = "sample_03/DE1_0_2008_to_2010_Carrier_Claims_Sample_3A.csv"
    parsed_df = parse_file_names(
        create_local_frame(spark, [(path,)], "path string"), "cms"
    )
    assert collect_sorted(parsed_df) == [(path, "carrier_claims", 3)]


def test_validation_matches_for_archived_and_landed_files(spark):
    valid = [
        record(""),
        record('"a,""b"""'),
        record("back\\"),
        record(f'"{'x""' * 20_000}"'),
    ]
    malformed = [
        "",
        "1,2,3",
        record("1,1"),
        record('a"b'),
        record('"a"b'),
        record('"open'),
        "1;2;3",
    ]
    lines = [
        (name(1), line_no, line)
        for line_no, line in enumerate(['"odd header', *valid], 1)
    ]
    lines += [
        (name(2), line_no, line)
        for line_no, line in enumerate(["1,2,3", *valid, *malformed], 1)
    ]
    lines += [
        (name(3), 1, "header alone"),
        (name(4), 5, record("no header")),
        ("readme", 2, "hi"),
    ]
    expected = [
        (name(1), "ok", FILLS_TABLE, 1, 4, 0, None),
        (name(2), "refused", FILLS_TABLE, 2, 11, 7, 6),
        (name(3), "ok", FILLS_TABLE, 3, 0, 0, None),
        (name(4), "ok", FILLS_TABLE, 4, 1, 0, None),
    ]
    archive_status_df = validate_lines(make_archive_df(spark, lines))
    assert collect_sorted(archive_status_df) == [
        *expected,
        ("readme", "ignored", *[None] * 5),
    ]
    restored_folder = line_archive.restore_archive(make_archive_df(spark, lines))
    file_status_df = restored_folder.check(restored_folder.data_files())
    assert collect_sorted(file_status_df, *archive_status_df.columns[:-1]) == [
        row[:-1] for row in expected
    ]


def test_preserves_raw_field_values(warehouse, folder):
    fields = {
        "": None,
        '""': "",
        " a ": " a ",
        '"a,""b"""': 'a,"b"',
        '"\\"': "\\",
        "#x": "#x",
    }
    fields |= {'""""': '"', "\\N": "\\N", "\té\0": "\té\0", "y" * 70_000: "y" * 70_000}
    path = f"drop [1] 50%+/{name(1)}"
    land(folder, path, *map(record, fields), header="", end="\r\n")
    land(folder, name(2), record("whole file goes"), "cut,line")
    for _ in range(2):
        bronze.reload_staging(warehouse, folder, ONLY_FILLS)
    staged_df = warehouse.staging(FILLS_TABLE).read()
    assert staged_ids(warehouse) == [None, *sorted(list(fields.values())[1:])]
    assert set(collect_sorted(staged_df, "tot_rx_cst_amt", "_source_path")) == {
        ("8", path)
    }


def test_header_is_skipped_once_when_file_spans_partitions(spark, warehouse, folder):
    land(folder, name(1), *(record(str(n)) for n in range(400)))
    land(folder, name(2), *(record(str(n)) for n in range(400)), "any header")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        counts = collect_sorted(
            folder.check(folder.data_files()), "record_count", "malformed_count"
        )
        bronze.reload_staging(warehouse, folder, ONLY_FILLS)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert counts == [(400, 0), (401, 1)]
    assert staged_ids(warehouse) == sorted(map(str, range(400)))


EDGE_CASE_FOLDERS = ["_x/", ".x/", "./x/", "/x/", "../", "a:b//", "x.csv/", "{*} 5%/"]
IGNORED_PATHS = [f"{name(1)}/part-1.tmp", "transfer 10:00.log", ""]


@pytest.mark.parametrize("load", [bronze.bronze_load, stream_landing_files])
def test_loads_exactly_the_valid_archive_files(
    spark, warehouse, tmp_path, monkeypatch, load
):
    monkeypatch.setattr(line_archive, "LINES_PER_PART", 4)
    fields = {
        '"a\nb"': "a\nb",
        "c\r\nd": "c\r\nd",
        '"\r"': "\r",
        "%0A %25": "%0A %25",
        '""': "",
    }
    valid_paths = [folder + name(1) for folder in EDGE_CASE_FOLDERS]
    lines = [
        {"path": path, "line_no": line_no, "line": record(field)}
        for path in [*valid_paths, *IGNORED_PATHS, name(2)]
        for line_no, field in enumerate(
            ["head\ner", *fields, *["cut,"] * (path == name(2))], 1
        )
    ]
    data_dir = write_extracts(tmp_path / "extracts", landing_lines=lines[::-1])
    status_df = bronze.landing_file_check(spark, data_dir)
    assert collect_sorted(status_df.filter("status = 'ok'"), "path") == sorted(
        zip(valid_paths)
    )
    load(spark, data_dir, warehouse.root.path)
    staged_rows = collect_sorted(
        warehouse.staging(FILLS_TABLE).read(), "_source_path", "desynpuf_id"
    )
    assert staged_rows == sorted(
        (path, value) for path in valid_paths for value in fields.values()
    )


def test_loads_files_from_hidden_directories(warehouse, folder):
    for path in (f"_resent/{name(1)}", f"a/.b/c/{name(2)}", *IGNORED_PATHS[:2]):
        land(folder, path, record(path))
    bronze.reload_staging(warehouse, folder, ONLY_FILLS)
    land(folder, f"_resent/{name(3)}", record("streamed"))
    run_available_now(ingest_stream(warehouse, folder))
    assert staged_ids(warehouse) == [
        f"_resent/{name(1)}",
        f"a/.b/c/{name(2)}",
        "streamed",
    ]


def test_load_files_supports_replace_and_append_modes(warehouse, folder):
    table = "hospital_encounters"
    files = ["healthcare_dataset.csv", "more [1].txt", "cut.csv"]
    for file, field_count in zip(files, (15, 15, 3)):
        land(folder, file, ",".join([file] * field_count))
    first, second, truncated = (f"{folder.root.path}/{file}" for file in files)
    bronze.load_files(warehouse, [second], table, "append")
    status_df = bronze.load_files(warehouse, [first, truncated], table, "replace")
    assert collect_sorted(status_df, "path", "status") == [
        (truncated, "refused"),
        (first, "loaded"),
    ]
    bronze.load_files(warehouse, [second], table, "append")
    staged_rows = collect_sorted(
        warehouse.staging(table).read(), "name", "_source_path"
    )
    assert staged_rows == [(files[0], first), (files[1], second)]
    for invalid_args in (("dental_claims", "append"), (table, "merge")):
        with pytest.raises(ValueError, match="must be one of"):
            bronze.load_files(warehouse, [first], *invalid_args)


@pytest.mark.parametrize(
    ("samples", "file_types"),
    [
        ([0], "all"),
        ([21], "all"),
        (["1"], "all"),
        ([], "all"),
        ("all", ["dental"]),
        ("all", "pde"),
    ],
)
def test_rejects_invalid_selections(samples, file_types):
    with pytest.raises(ValueError):
        Selection.of(samples, file_types)


def test_ingest_skips_loaded_files_and_retries_rejected_files(warehouse, folder):
    land(folder, name(1), record("a"))
    land(folder, name(2), "cut")
    land(folder, name(3))
    bronze.ingest(warehouse, folder, folder.data_files(Selection.of([1, 2])))
    land(folder, name(2), record("b"))
    for _ in range(2):
        bronze.ingest(warehouse, folder, folder.data_files())
    assert staged_ids(warehouse) == ["a", "b"]
    loaded = collect_sorted(bronze.loaded_files(warehouse), "path", "loaded_in_run")
    assert loaded == [(name(1), 1), (name(2), 2), (name(3), 2)]


def test_ingest_recovers_from_staging_write_failure(warehouse, folder):
    land(folder, name(1), record("a"))
    with outage_at(warehouse.staging(FILLS_TABLE).spec):
        bronze.ingest(warehouse, folder, folder.data_files())
    assert bronze.loaded_files(warehouse).isEmpty()
    bronze.ingest(warehouse, folder, folder.data_files())
    assert staged_ids(warehouse) == ["a"]


def test_stream_and_batch_never_load_a_file_twice(warehouse, folder):
    land(folder, name(1), record("a"))
    bronze.reload_staging(warehouse, folder, ONLY_FILLS)
    land(folder, name(2), record("b"))
    run_available_now(ingest_stream(warehouse, folder))
    land(folder, name(3), record("years late"))
    os.utime(Path(folder.root.path, name(3)), (10**9, 10**9))
    land(folder, name(4), record("refused"), "cut")
    run_available_now(ingest_stream(warehouse, folder))
    assert staged_ids(warehouse) == ["a", "b", "years late"]
