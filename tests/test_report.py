"""Tests for the batch report, its configuration and the CLI."""

import csv
import dataclasses
import json
import logging
from pathlib import Path

import pytest

from tests import support
from tests.support import to_multiset, collect_tuples, run_sql, write_files
from wreckon import cli
from wreckon.config import ReportConfig
from wreckon.plans import analyses_sql, report, revisions_sql
from wreckon.schema import COLUMNS, ARCHIVE_MEMBERS

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "report.json"
EXPECTED_HEADERS = {
    1: ["crash_id", "count"],
    2: COLUMNS["units"],
    3: ["veh_make_id"],
    4: ["crash_id", "drvr_lic_type_id", "charge"],
    5: ["drvr_lic_state_id"],
    6: ["veh_make_id", "tot_casualties"],
    7: ["veh_body_styl_id", "prsn_ethnicity_id"],
    8: ["drvr_zip", "count"],
    9: [*COLUMNS["units"], "damaged_property"],
    10: ["veh_make_id", "count"],
}


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and the rows of all part files in order, parsed without Spark."""
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(folder.glob("*.csv"))
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


@pytest.mark.parametrize("data", ["medium_dir", "empty_dir"])
def test_report_writes_and_summarizes_all_ten_analyses(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    output_dir = tmp_path / "out"
    write_files(output_dir, {"analysis_05/earlier.csv": "old\nrow\n"})
    answers = collect_tuples(
        report.crash_report_from_archives(spark, data_dir, str(output_dir))
    )

    records_by_table = {
        name: [dict(zip(COLUMNS[name], record[1:])) for record in records]
        for name, records in support.reference_read_archives(data_dir).items()
    }
    unzipped_dir = support.write_tables(tmp_path / "unzipped", **records_by_table)
    assert (
        answers
        == sorted(run_sql(unzipped_dir, analyses_sql.STUDY_ANSWERS).fetchall())[:10]
    )
    for number, row_count, _ in answers:
        header, rows = read_csv_folder(output_dir / f"analysis_{number:02}")
        assert (header, len(rows)) == (EXPECTED_HEADERS[number], row_count)
    assert (
        "; ".join(map("=".join, read_csv_folder(output_dir / "analysis_07")[1]))
        == answers[6][2]
    )


def test_unpacked_and_zipped_inputs_produce_same_results(spark, small_dir, tmp_path):
    rows = {name: support.stored_rows(small_dir, name) for name in COLUMNS}
    first = support.make_archive_members(**{name: rows[name][::2] for name in rows})
    second = support.make_archive_members(**{name: rows[name][1::2] for name in rows})
    second[ARCHIVE_MEMBERS["persons"]] = support.csv_text(
        COLUMNS["persons"][-2::-1], rows["persons"][1::2]
    )
    for name, members in {"a": first, "b": second, "b again": second}.items():
        write_files(tmp_path / "csv_files" / name, members)
        write_files(
            tmp_path / "archives", {f"{name}.zip": support.zip_bytes(members.items())}
        )
    settings = {
        "UnpackedInput": f"{tmp_path}/csv_files",
        "Output": {f"Analytics {n}": f"{tmp_path}/out/{n}" for n in range(1, 11)},
    }
    write_files(tmp_path, {"c.json": json.dumps(settings)})
    answers = collect_tuples(
        report.run_report(spark, ReportConfig.from_file(f"{tmp_path}/c.json"))
    )
    assert answers == collect_tuples(
        report.crash_report_from_archives(spark, str(tmp_path))
    )
    assert len(read_csv_folder(tmp_path / "out" / "2")[1]) == answers[1][1] > 0


def test_refresh_ingests_new_files_then_merges_revisions(spark, small_dir, tmp_path):
    rows_by_table = {
        name: support.stored_rows(small_dir, name)
        for name in [*COLUMNS, "unit_revisions"]
    }
    archive_records = support.reference_read_archives(small_dir)
    for name, columns in COLUMNS.items():
        records = [record[1:] for record in archive_records[name]]
        for file in support.stored_rows(small_dir, "csv_files"):
            if file["file_path"].endswith(ARCHIVE_MEMBERS[name]):
                records += support.reference_parse_csv(file["csv_text"], columns)
        rows_by_table[name] += [dict(zip(columns, record)) for record in records]
    combined_dir = support.write_tables(tmp_path / "enlarged", **rows_by_table)
    merged_units = [
        row[:-1]
        for row in run_sql(combined_dir, revisions_sql.MERGE_UNIT_REVISIONS).fetchall()
    ]
    rows_by_table["units"] = [dict(zip(COLUMNS["units"], row)) for row in merged_units]
    old_answers, new_answers = (
        sorted(run_sql(data_dir, analyses_sql.STUDY_ANSWERS).fetchall())[:10]
        for data_dir in (
            small_dir,
            support.write_tables(tmp_path / "revised", **rows_by_table),
        )
    )

    actual = collect_tuples(
        report.refresh_crash_report(spark, small_dir, f"{tmp_path}/out")
    )
    assert actual == [
        (*old, *new[1:], old[2] != new[2]) for old, new in zip(old_answers, new_answers)
    ]
    assert {row[-1] for row in actual} == {True, False}
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/tables/units")
    ) == to_multiset(merged_units)


@pytest.mark.parametrize(
    "clash", ["out/analysis_05/", "out/x/../analysis_05/inner", "out", "in"]
)
def test_rejects_overlapping_paths_before_writing(spark, tmp_path, clash):
    config = ReportConfig.under(f"{tmp_path}/in/Data.zip", f"{tmp_path}/out")
    outputs = {**config.outputs, 7: f"file:{tmp_path}/{clash}"}
    with pytest.raises(ValueError, match="analysis 7"):
        report.run_report(spark, dataclasses.replace(config, outputs=outputs))
    assert not any(tmp_path.iterdir())


def test_config_error_names_missing_key(tmp_path):
    settings = json.loads(EXAMPLE_CONFIG_PATH.read_text())
    del settings["Output"]["Analytics 7"]
    write_files(tmp_path, {"report.json": json.dumps(settings)})
    with pytest.raises(ValueError, match="Analytics 7"):
        ReportConfig.from_file(str(tmp_path / "report.json"))


def test_single_analysis_writes_sorted_output_and_logs_answer(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "wreckon"), support.as_if_huge(spark):
        result = collect_tuples(
            report.store_male_fatality_crashes(
                spark, awkward_dir, output_dir=str(tmp_path)
            )
        )
    counts = [int(count) for _, count in read_csv_folder(tmp_path)[1]]
    assert counts == sorted((count for _, count in result), reverse=True)
    assert f"Analysis 1: {len(result)} " in caplog.text


def test_cli_report_reads_single_archive_with_custom_member_names(
    spark, tmp_path, capsys
):
    members = support.make_archive_members(
        units=[{"crash_id": "007", "veh_body_styl_id": "MOTORCYCLE"}]
    )
    members["vehicles.csv"] = members.pop(ARCHIVE_MEMBERS["units"])
    settings = {
        "ZippedInput": f"{tmp_path}/Data.zip",
        "ExtractTo": "unused",
        "ExtractedInput": {"Units": "vehicles.csv"},
        "Output": {f"Analytics {n}": f"{tmp_path}/out/{n}/" for n in range(1, 11)},
        "OutputFormat": "json",
    }
    write_files(
        tmp_path,
        {
            "Data.zip": support.zip_bytes(members.items()),
            "c.json": json.dumps(settings),
        },
    )
    cli.execute(spark, cli.parse_arguments(["report", f"{tmp_path}/c.json"]))
    assert collect_tuples(spark.read.json(f"{tmp_path}/out/2")) == [
        ("007", "MOTORCYCLE")
    ]
    assert "result_rows" in capsys.readouterr().out


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    write_files(
        tmp_path, {"tables.json": json.dumps({"units": f"{small_dir}/units.parquet"})}
    )
    command = f"run casualty_makes {tmp_path}/tables.json last=3 --save {tmp_path}/out --format orc"
    cli.execute(spark, cli.parse_arguments(command.split()))
    expected = run_sql(
        small_dir, f"FROM ({analyses_sql.CASUALTY_MAKES}) WHERE place = 3"
    )
    assert to_multiset(spark.read.orc(f"{tmp_path}/out")) == to_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize("output", ["--save {}", "output_dir={}/data/"])
def test_cli_does_not_overwrite_input(spark, tmp_path, output):
    command = f"run crash_summary {tmp_path}/data {output.format(tmp_path)}"
    with pytest.raises(ValueError, match="would overwrite"):
        cli.execute(spark, cli.parse_arguments(command.split()))


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(cli.find_jobs())
