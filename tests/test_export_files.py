"""Tests for reading CSV records across file naming schemes, input splits and part files.

All files are synthetic, including the deliberately malformed ones.
"""

import gzip
import re
from itertools import accumulate
from random import Random

import pytest

from hearthlog.queries import ingest, publishing, streams
from hearthlog.schemas import CSV_RECORDS
from hearthlog.sources import export_files
from hearthlog.sources.export_names import natural_sort_key
from tests.support import (
    assert_rows,
    utc_timestamp,
    evaluate_expression,
    create_df,
    physical_plan,
    settings,
    work_done,
    write_data_folder,
    write_files,
)


def read_records(spark, paths):
    return export_files.read_export_files(spark, paths).records.drop("received_at")


def generate_edge_case_records(num_records):
    rng = Random(5)
    fields = [
        "a",
        "é",
        '"b"',
        '"x\ny"',
        '"\n\n"',
        '"1\n2,""3""\n4"',
        '"looks,\nlike,a\nrecord"',
    ]
    return ["h1,h2", *(",".join(rng.choices(fields, k=2)) for _ in range(num_records))]


def start_line_numbers(records):
    return accumulate([record.count("\n") + 1 for record in records], initial=1)


@pytest.mark.parametrize(
    ("block_bytes", "code"),
    [("23", "FALLBACK"), ("1m", "FALLBACK"), ("300", "NO_CODEGEN")],
)
def test_reads_multiline_records_across_input_splits(
    spark, tmp_path, block_bytes, code
):
    files = {1: generate_edge_case_records(40), 2: generate_edge_case_records(4)}
    input_dir = write_files(
        tmp_path, {f"{n}.csv": "\n".join(records) for n, records in files.items()}
    )
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.codegen.factoryMode": code,
    }
    with settings(spark, conf_overrides):
        records_df = read_records(spark, input_dir)
    expected = [
        (n, *record)
        for n, records in files.items()
        for record in zip(start_line_numbers(records), records)
    ]
    assert_rows(records_df, expected)


def test_handles_crlf_bom_and_gzip(spark, tmp_path):
    write_files(
        tmp_path, {"1.csv": '\ufeffh\r\n"a\r\nb"\r\nc\r\n', "2.csv": "h\nstray\r\n"}
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"h\nz"))
    records_df = read_records(spark, str(tmp_path)).filter("csv_text != 'h'")
    assert_rows(
        records_df, [(1, 2, '"a\r\nb"'), (1, 4, "c"), (2, 2, "stray\r"), (3, 2, "z")]
    )


def test_malformed_quoting_does_not_merge_lines_or_affect_other_files(spark, tmp_path):
    files = {
        "1.csv": 'h\n"a\nb\nc\nd\ne',
        "2.csv": "h\nx",
        "3.csv": 'h\nstr"ay\nb\nc"\nsound',
    }
    records_df = read_records(spark, write_files(tmp_path, files)).filter(
        "record_no > 1"
    )
    assert_rows(
        records_df, [(1, 2, '"a'), (2, 2, "x"), (3, 2, 'str"ay'), (3, 5, "sound")]
    )


def test_valid_multiline_record_has_no_line_limit(spark, tmp_path):
    record = '"' + "\n" * 1_000_001 + '"'
    records_df = read_records(
        spark, write_files(tmp_path, {"long.csv": f"h\n{record}\nnext"})
    )
    assert_rows(records_df, [(1, 1, "h"), (1, 2, record), (1, 1_000_004, "next")])


@pytest.mark.usefixtures("as_if_huge")
def test_single_line_records_are_not_shuffled(spark, tmp_path):
    rng = Random(6)
    text = "\n".join(
        ["h", '"two\nlines"', *(rng.randbytes(100).hex() for _ in range(10_000))]
    )
    input_dir = write_files(tmp_path, {"logs.csv": text})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400k"}), work_done(
        spark
    ) as metrics:
        records_df = read_records(spark, input_dir)
        assert not re.search(r"\) (Exchange|Sort|Window)", physical_plan(records_df))
        assert len(records_df.collect()) == 10_002
    assert metrics["Shuffle Bytes Written"] < len(text) / 100


def test_file_names_sort_in_natural_order(spark):
    names = ["7.csv", "10.csv", "a/logs_2.csv", "east_2025-04-16.csv", "export_id=-3"]
    names += ["export_id=2", "export_id=10", "logs.csv", "logs_2025-04-15.csv.gz"]
    names += ["logs_2025-04-15T10-30-00.123456.csv", "logs_2025-04-15_v2.csv"]
    names += [
        "logs_2025-04-16.csv",
        f"logs_{10**30}.csv",
        "west_2025-04-16.csv",
        "é.csv",
    ]
    sort_keys = evaluate_expression(spark, natural_sort_key("x"), [*names, "07.csv"])
    assert sorted(sort_keys[:-1]) == sort_keys[:-1] and len(
        set(map(tuple, sort_keys))
    ) == len(sort_keys)


def test_input_path_order_takes_precedence_over_file_names(spark, tmp_path):
    names = ["z [1]+ 100%.csv", "in/east_7.csv", "in/west_7.csv", "a.csv"]
    input_dir = write_files(tmp_path, dict.fromkeys(names, "h"))
    paths = [f"{input_dir}/{name}" for name in ("a.csv", names[0], "in", "a.csv")]
    expected = [(n, f"file:{input_dir}/{name}") for n, name in enumerate(names, 1)]
    exports_df = export_files.read_export_files(spark, paths).exports
    assert_rows(
        exports_df,
        [(*export, list_no) for export, list_no in zip(expected, (2, 3, 3, 4))],
    )
    with pytest.raises(ValueError, match="passes over"):
        read_records(spark, write_files(tmp_path, {"_a.csv": "h"}) + "/_a.csv")


@pytest.mark.usefixtures("many_partitions")
def test_large_export_round_trips_through_multiple_part_files(spark, tmp_path):
    exports = {1: generate_edge_case_records(200), 2: generate_edge_case_records(3)}
    archive_rows = [
        (export_id, 2 * n, utc_timestamp("2025-03-04", n), text)
        for export_id, records in exports.items()
        for n, text in enumerate(records)
    ]
    archive_df = create_df(spark, reversed(archive_rows), CSV_RECORDS)
    landing_dir = tmp_path / "landing"
    export_files.write_export_files(archive_df, str(landing_dir), records_per_piece=50)
    assert len(list(landing_dir.glob("export_id=1/part*"))) > 3
    assert len(list(landing_dir.glob("export_id=2/part*"))) == 1

    records_df = read_records(spark, str(landing_dir)).selectExpr(
        "*", "'export_id=' || export_id AS name"
    )
    joined_df = records_df.join(
        export_files.get_receipt_times(archive_df), ["name", "record_no"]
    )
    sorted_df = joined_df.orderBy("export_id", "record_no")[
        "export_id", "received_at", "csv_text"
    ]
    assert_rows(
        sorted_df,
        [(export_id, ts, text) for export_id, _, ts, text in archive_rows],
        ordered=True,
    )


def test_malformed_records_are_not_made_valid_by_merging_or_splitting(spark, tmp_path):
    exports = {1: ["a,x\nb,y"], 2: ['c,"open', 'd,shut"'], 3: ["e,fine"]}
    archive_rows = [
        (export_id, n, utc_timestamp("2025-03-04"), text)
        for export_id, records in exports.items()
        for n, text in enumerate(["carelog_id,documentation", *records])
    ]
    data_dir = write_data_folder(tmp_path, carelog_csv=archive_rows)
    counts_df = ingest.initial_stage_load(spark, data_dir).filter("feed = 'carelogs'")
    assert_rows(counts_df["files_loaded", "files_rejected", "stage_rows"], [(1, 2, 1)])
    assert_rows(
        streams.stream_carelog_exports(spark, data_dir).select("carelog_id"), [("e",)]
    )
    summary_df = publishing.exports_to_reports(spark, data_dir).filter(
        "output_name = 'stage_carelogs'"
    )
    assert_rows(summary_df.select("n_rows"), [(1,)])
