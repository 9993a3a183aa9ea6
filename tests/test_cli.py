"""Test CLI job dispatch and error reporting."""

import os
import time
from pathlib import Path

import pytest

from cohortscope.cli import main
from cohortscope.plans.catalog import get_queries
from tests.edge_cases import CARDIO_RATES, rates_by_gender
from tests.helpers import rows


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("cli") / "result")
        main(["--save", output_path, *map(str, args)])
        return spark.read.parquet(output_path)

    return run_cli


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(get_queries())
    assert all(line.endswith(".") for line in lines)


def test_builds_charts_from_csv(run, edge_csv, capsys):
    assert rates_by_gender(run("cardio-rate", edge_csv), "n_status") == CARDIO_RATES
    assert "Com cardiopatia" in capsys.readouterr().out
    assert (
        run("by-age", edge_csv, "smoke", "--value", 0).first().cohort == "Não fumantes"
    )
    assert run("by-age", edge_csv, "bp").first().value == "Normal"
    assert run("by-gender", edge_csv, "chol").count() == 6


def test_show_reads_job_output_tables(run, awkward_dir, tmp_path):
    cube_df = run("query", "cohort_cube", awkward_dir, "--output-dir", tmp_path)
    assert rows(run("show", tmp_path, "cube")) == rows(cube_df)


def test_ingest_is_idempotent(run, edge_csv, tmp_path):
    for _ in range(2):
        ledger_df = run("ingest", Path(edge_csv).parent, tmp_path)
    assert rows(ledger_df.drop("file_name")) == [(13, 1, 0, 12, 4, 8)]
    assert run("show", tmp_path, "records", "--accumulated").count() == 12


def test_ingest_uses_per_file_headers_regardless_of_file_age(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    csv_files = {
        "turned [1].csv": "ap_lo,ap_hi,gluc,cholesterol,gender,age,pulse\n80,120,1,1,2,9,70",
        "100% lacking.csv": "age,gender\n5,1",
    }
    assert run("ingest", input_dir, tmp_path / "lines").isEmpty()
    for file_age_years, (name, text) in enumerate(csv_files.items()):
        (input_dir / name).write_text(text)
        os.utime(input_dir / name, (0, time.time() - file_age_years * 365 * 86_400))
        ledger_df = run("ingest", input_dir, tmp_path / "lines")
        uploaded_df = run("ingest-uploads", input_dir, tmp_path / "files")
    assert rows(ledger_df.drop("file_name")) == [(2, 1, 0, 1, 0, 0), (2, 1, 1, 0, 0, 0)]
    records_df = run("show", tmp_path / "lines", "records", "--accumulated")
    assert rows(records_df, "ap_hi", "ap_lo", "age", "cardio") == [(120, 80, 9, None)]
    assert rows(uploaded_df, "ap_hi", "extras") == [(120, "pulse=70")]
    assert (
        run("show", tmp_path / "files", "rejected").first().reason
        == "lacks cholesterol,gluc"
    )


def test_file_exploration_commands(run, edge_csv):
    columns = ("position", "column_name", "data_type", "non_null", "missing")
    file_profile_df = run("inspect", edge_csv, "profile")
    assert rows(run("profile", edge_csv), *columns) == rows(file_profile_df, *columns)
    assert run("preview", edge_csv, "--standard").count() == 12
    assert run("options", edge_csv, "bp").filter("is_default").first().value == "Normal"
    assert run("chart", edge_csv, "by_gender", "chol").first().share_label.endswith("%")


def test_validates_and_merges_files_with_different_schemas(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    standard_csv = "age,gender,cholesterol,gluc\n100,1,1,1"
    reordered_csv = "gluc,cholesterol,gender,age\n1,1,2,9"
    for name, text in zip(
        "abcd", [standard_csv, standard_csv, reordered_csv, "age;gender\n5;1"]
    ):
        (input_dir / f"{name}.csv").write_text(text)
    validation_results = rows(run("check", input_dir), "upload_id", "accepted")
    assert [accepted for _, accepted in validation_results] == [True, True, True, False]
    assert rows(run("merge", input_dir, tmp_path / "out"), "age", "gender") == [
        (9, 2),
        (100, 1),
    ]


def test_invalid_input_prints_single_line_error(run, edge_csv, capsys):
    with pytest.raises(SystemExit):
        run("by-gender", edge_csv, "pulse")
    assert (
        capsys.readouterr().err
        == "cohortscope: input lacks required column(s): pulse\n"
    )
