"""Tests for CSV ingestion, JSON Lines export and output folder commits."""

import gzip
import json
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortscope import runtime
from cohortscope.jobs.records import export_json
from cohortscope.patients.vocabulary import PATIENT_HEADER
from cohortscope.plans.loading import queries as loading
from cohortscope.plans.steps import queries as steps
from cohortscope.sources.csv_export import ORIGIN_COLUMN, CsvExport, scan_csv
from cohortscope.sources.files import compute_fingerprint
from cohortscope.sources.output import OutputFolder
from cohortscope.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_column, rows, read_table_rows


def json_value(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_scan_csv_handles_bom_crlf_and_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\r\nn,text\r\n1,"a,""b"""\r\n\r\n2'.encode("utf-8-sig")
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("n,text\n3,não\\\nn,text\n".encode())
    )
    (tmp_path / "empty.csv").touch()
    assert rows(scan_csv(spark, str(tmp_path))) == [
        (1, 'a,"b"'),
        (2, None),
        (3, "não\\"),
    ]


def test_schema_inference_ignores_null_tokens_and_falls_back_to_string(spark, tmp_path):
    lines = [
        "whole,real,huge,text,none",
        f'"1",1,{2**63},1,',
        "NA,.5,1,tall,#N/A",
        " 3 ,nan,,2,",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    types = [data_type for _, data_type in scan_csv(spark, str(tmp_path)).dtypes]
    assert types == ["bigint", "double", "double", "string", "double"]


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # Intentionally malformed test data.
    malformed_lines = ['1,a"b', '2,"open', '3,"a" ', "4,a,b", "5,a\rb"]
    (tmp_path / "a.csv").write_text("\n".join(["n,text", *malformed_lines, "6,fine"]))
    export = CsvExport.from_files(spark, str(tmp_path))
    assert sorted(collect_column(export.malformed_lines(), "line")) == malformed_lines
    assert rows(export.records()) == [(6, "fine")]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    text = 'a,"' * 100_000
    (tmp_path / "a.csv").write_text('text\n"' + text.replace('"', '""') + '"\n')
    assert rows(scan_csv(spark, str(tmp_path))) == [(text,)]


def test_duplicate_and_empty_column_names_are_disambiguated(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,X,,"a.b"\n1,2,3,4\n')
    assert scan_csv(spark, str(tmp_path)).first().asDict() == {
        "x": 1,
        "X_2": 2,
        "_3": 3,
        "a.b": 4,
    }


@pytest.mark.parametrize("texts", [["a,b\n1,2", "b,a\n1,2"], ['a,"b\n1,2'], [" \n"]])
def test_mismatched_malformed_or_missing_headers_are_rejected(spark, tmp_path, texts):
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(ValueError, match="header"):
        scan_csv(spark, str(tmp_path))


def test_origin_column_preserves_row_order_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(["n", *map(str, range(100))]))
    (tmp_path / "b.csv").write_text("\n".join(["n", *map(str, range(100, 500))]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128")
    try:
        records_df = CsvExport.from_files(spark, str(tmp_path)).records(
            keep_origin=True
        )
        assert records_df.rdd.getNumPartitions() > 10
        assert collect_column(records_df.orderBy(ORIGIN_COLUMN), "n") == list(
            range(500)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("lines", "header"),
    [
        (["1,2", "age,id", PATIENT_HEADER], PATIENT_HEADER),
        ([" ", "pulse,age,gluc", "3,4"], "pulse,age,gluc"),
        (["1,2", "pulse,age,gluc"], PATIENT_HEADER),
        (["2,20000,active", "3,4"], PATIENT_HEADER),
        ([None, "1,2"], PATIENT_HEADER),
    ],
)
def test_from_table_detects_header_or_uses_default(spark, lines, header):
    numbered_lines = [(line_no, "a.csv", line) for line_no, line in enumerate(lines)]
    df = runtime.create_small_dataframe(
        spark, numbered_lines, "line_no bigint, file_name string, line string"
    )
    assert CsvExport.from_table(df, PATIENT_HEADER).header == header


def test_json_export_round_trips_prepared_records(spark, awkward_dir, tmp_path):
    exported = loading.export_json_records(spark, awkward_dir, str(tmp_path)).collect()
    prepared = {
        row.row_pos: row
        for row in loading.prepare_patients(spark, awkward_dir).collect()
    }
    assert sorted(row.row_pos for row in exported) == sorted(prepared)
    for row_pos, patient_id, record in exported:
        parsed = json.loads(record)
        for name in ("exam_ts", "received_ts"):
            parsed[name] = parsed[name] and datetime.fromisoformat(parsed[name])
        assert parsed == {
            key: json_value(v) for key, v in prepared[row_pos].asDict().items()
        }
        assert patient_id == parsed["id"]
    files = Path(OutputFolder(spark, tmp_path).latest_path("json")).glob("part-*")
    texts = (gzip.decompress(file.read_bytes()).decode("utf-8") for file in files)
    output_lines = [line for text in texts for line in text.splitlines()]
    assert sorted(output_lines) == sorted(row.record for row in exported)


def test_json_export_is_compressed_by_default(spark, small_dir, tmp_path):
    records_df = read_table(spark, small_dir, "patient_records").coalesce(1)
    export_json(records_df, tmp_path / "default")
    export_json(records_df, tmp_path / "plain", compression="none")
    (gzip_file,), (plain_file,) = (
        tmp_path.glob(f"{name}/**/part-*") for name in ("default", "plain")
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 5


def test_json_records_preserve_all_source_values(spark, awkward_dir):
    records = collect_column(steps.json_records(spark, awkward_dir), "record")
    source_rows = read_table_rows(awkward_dir, "coded_records")
    assert_same_rows(
        (json.loads(record).values() for record in records),
        (map(json_value, row.values()) for row in source_rows),
    )


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.publish("first: a/b %", numbers=spark.range(2))
    with pytest.raises(ConnectionError), output.commit("second") as commit:
        commit.write("numbers", spark.range(10, 20))
        raise ConnectionError
    reopened = OutputFolder(spark, tmp_path)
    assert [commit.key for commit in reopened.commits()] == ["first: a/b %"]
    reopened.publish("second", numbers=spark.range(2, 3))
    assert rows(reopened.latest("numbers")) == [(2,)]
    assert rows(reopened.accumulated("numbers")) == [(0,), (1,), (2,)]


def test_commit_order_is_preserved_after_old_commits_expire(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    for key in "abc":
        output.publish(key)
    for marker in (tmp_path / "_commits").glob("*@[ab]"):
        marker.unlink()
    output.publish("d")
    assert [commit.key for commit in output.commits()] == ["c", "d"]


def test_output_folder_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.latest("numbers")
    output.publish(numbers=spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\n")
    original_fingerprint = compute_fingerprint(spark, str(tmp_path))
    assert compute_fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a.csv").write_text("n\n12\n")
    assert compute_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir(spark):
    output_dir = OutputFolder(spark).folder
    assert output_dir.startswith(spark.sparkContext.getCheckpointDir())
    assert output_dir != OutputFolder(spark).folder


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
