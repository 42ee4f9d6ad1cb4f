"""End-to-end CLI tests, from CSV ingestion to reports. All records are synthetic."""

import pytest

from hearthlog import CARELOGS, Warehouse, cli
from tests.support import assert_rows, utc_timestamp, sample_folder, write_files

LOG_HEADER = (
    "carelog_id,caregiver_id,clock_in_actual_datetime,clock_out_actual_datetime\n"
)
SETTINGS = """
[policy]
time_zone = "America/Chicago"
overtime_mins = 60

[notation]
time_zone = "America/Chicago"
time_formats = ["M/d/yyyy H:mm"]
"""


def test_end_to_end_from_csv_to_reports_and_sql(spark, tmp_path, capsys):
    write_files(
        tmp_path,
        {
            "settings.toml": SETTINGS,
            "caregivers.csv": "caregiver_id,status\nann,active\n",
            "logs/1.csv": LOG_HEADER + "v1,ann,1/5/2025 22:00,1/5/2025 23:30\n",
        },
    )
    root = f"{tmp_path}/warehouse"
    logs_dir = f"{tmp_path}/logs"
    warehouse = Warehouse(spark, root)

    def run_cli(*args):
        return cli.main(["--settings", f"{tmp_path}/settings.toml", *args])

    input_args = ("--caregivers", f"{tmp_path}/caregivers.csv", "--carelogs", logs_dir)
    assert run_cli("run", root, *input_args) == cli.EXIT_SUCCESS
    assert "shift_overtime_profile" in capsys.readouterr().out

    statement = "SELECT week_start, mins FROM mart_overtime_by_week NATURAL JOIN model_caregiver"
    assert (
        run_cli("sql", root, statement, "--output", f"{tmp_path}/answer")
        == cli.EXIT_SUCCESS
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/answer"),
        [(utc_timestamp("2024-12-30 06:00"), 90.0)],
    )

    assert run_cli("query", "mart_overtime_by_week", root) == cli.EXIT_SUCCESS
    assert "|90.0|" in capsys.readouterr().out
    for as_of, is_idle in [("2025-02-02 22:00", False), ("2025-02-02 22:01", True)]:
        run_cli("query", "roster_activity_mismatches", root, "--option", "as_of", as_of)
        assert ("active_idle" in capsys.readouterr().out) == is_idle

    write_files(
        tmp_path, {"logs/2.csv": LOG_HEADER + "v2,nobody,2025-01-06,2025-01-07\n"}
    )
    assert run_cli("watch", root, "carelogs", logs_dir) == cli.EXIT_SUCCESS
    assert_rows(warehouse.stage(CARELOGS).select("carelog_id"), [("v1",), ("v2",)])
    assert run_cli("model", root) == cli.EXIT_MODEL_NOT_PUBLISHED
    assert_rows(warehouse.model()["model_carevisit"].select("carelog_id"), [("v1",)])
    assert_rows(warehouse.report("top_caregivers"), [("ann", 1)])
    load_status_df = warehouse.verdicts().selectExpr(
        "substring_index(path, '/', -1)", "loaded"
    )
    assert_rows(
        load_status_df, [("caregivers.csv", True), ("1.csv", True), ("2.csv", True)]
    )

    assert run_cli("show", root) == run_cli("settle", root) == cli.EXIT_SUCCESS
    assert "|ann " in capsys.readouterr().out
    assert run_cli("unused", root) == cli.EXIT_SUCCESS
    unused_dirs = tuple(capsys.readouterr().out.split())
    active_files = warehouse.stage(CARELOGS).inputFiles()
    assert any("stage_carelogs_changes" in path for path in unused_dirs)
    assert not any(file.startswith(unused_dirs) for file in active_files)


def test_files_load_in_listed_order_and_rejected_file_fails_command(
    spark, tmp_path, caplog
):
    files = {
        "people.csv": "caregiver_id\nann",
        "logs/logs_2025-04-15_v2.csv": "carelog_id,status\nv1,older",
        "logs/logs_2025-04-15T10-30-00.123456.csv": "carelog_id,status\nv1,older",
        "logs/logs_2025-04-16.csv": "carelog_id,status\nv1,newer",
        "ragged.csv": "carelog_id\nv1,too many",
    }
    caregivers_csv, older_csv, _, newer_csv, malformed_csv = (
        f"{write_files(tmp_path, files)}/{name}" for name in files
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def run_and_get_status(command, *log_paths):
        exit_code = cli.main(
            [
                command,
                warehouse.root,
                "--caregivers",
                caregivers_csv,
                "--carelogs",
                *log_paths,
            ]
        )
        return exit_code, warehouse.stage(CARELOGS).first().status

    assert run_and_get_status("load", f"{tmp_path}/logs") == (cli.EXIT_SUCCESS, "newer")
    assert run_and_get_status("load", newer_csv, malformed_csv, older_csv) == (
        1,
        "older",
    )
    assert "ragged.csv" in caplog.text
    assert run_and_get_status("run", malformed_csv, newer_csv) == (
        cli.EXIT_INVALID_EXPORTS,
        "newer",
    )
    assert warehouse.report("top_caregivers").isEmpty()


def test_check_command_reports_invalid_exports(spark, tmp_path):
    full_header = ",".join(CARELOGS.fields)
    renamed_header = full_header.replace("split", "Split")
    malformed_text = full_header + "\nx"
    files = {"1.csv": full_header, "2.csv": renamed_header, "3.csv": malformed_text}
    input_dir = write_files(tmp_path / "in", files)
    output_dir = f"{tmp_path}/found"
    assert cli.main(["check", "carelogs", f"{input_dir}/1.csv"]) == cli.EXIT_SUCCESS
    assert (
        cli.main(["check", "carelogs", input_dir, "--output", output_dir])
        == cli.EXIT_INVALID_EXPORTS
    )
    invalid_df = spark.read.parquet(output_dir).select(
        "export_id", "loaded", "missing_columns"
    )
    assert_rows(invalid_df, [(2, True, "split"), (3, False, "")])


@pytest.mark.usefixtures("spark")
def test_lists_and_runs_builtin_queries(capsys):
    assert cli.main(["list"]) == cli.EXIT_SUCCESS
    assert "The busiest caregivers" in capsys.readouterr().out
    assert (
        cli.main(["query", "table_row_counts", sample_folder("sf0.001")])
        == cli.EXIT_SUCCESS
    )
    assert "model_carevisit" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[policy]\novertime_minutes = 1", "overtime_minutes"),
        ("[polcy]\nlate_mins = 1", "polcy"),
        ("[policy]\ntypical_range = [0.9, 0.1]", "ascending"),
    ],
)
def test_rejects_invalid_settings(tmp_path, capsys, text, complaint):
    with pytest.raises(SystemExit):
        cli.main(
            ["--settings", write_files(tmp_path, {"s.toml": text}) + "/s.toml", "list"]
        )
    assert complaint in capsys.readouterr().err
