"""Tests comparing standard CSV parsing with a reference parser and pandas on synthetic files."""

import io
import random

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from cohortscope.jobs.dashboard import publish_dashboard_from_files
from cohortscope.jobs.uploads import load_standard, load_standard_files
from cohortscope.plans.uploads import queries
from cohortscope.runtime import create_small_dataframe
from cohortscope.sources.csv_documents import parse_standard_csv
from cohortscope.sources.csv_export import MalformedCsvWarning, scan_csv
from cohortscope.sources.output import OutputFolder
from tests.helpers import assert_same_rows, rows, stop_after_writing, read_table_rows

UPLOADS_SCHEMA = "upload_id bigint, csv_text string"


def read_plainly(text):
    """Parse CSV text into a field list per record, or None for a record with an unclosed quote."""
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for char in text + "\n":
        if state != "quoted" and char in "\r\n":
            records += [fields] if raw_record.strip(" \t") else []
            fields, raw_record, state = [""], "", "start"
            continue
        raw_record += char
        if char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    return records + [None] * (state == "quoted")


def test_parse_standard_csv_matches_reference_parser_on_random_input(spark):
    rng = random.Random(0)
    tokens = ['"', '"', ",", ",", "\n", "\r\n", "\r", " ", "\t", "x", "é\\"]
    headers = ["a,b\n", '\n \t\r"b","a",a\r', "b\r\n", 'a,"b']
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=25)) for _ in range(400)
    ]
    texts.append('a\n"' + 'long,""\n' * 50_000 + '"')
    expected = []
    for upload_id, (header, *body) in enumerate(map(read_plainly, texts)):
        for record_no, fields in enumerate(body, 1):
            malformed = fields is None or len(fields) > len(header)
            record = {} if malformed else dict(reversed(list(zip(header, fields))))
            expected.append(
                (
                    upload_id,
                    record_no,
                    malformed,
                    *(record.get(name) or None for name in "ab"),
                )
            )
    uploads_df = create_small_dataframe(
        spark, [*enumerate(texts), (-1, None), (-2, "")], UPLOADS_SCHEMA
    )
    records_df = parse_standard_csv(
        uploads_df, "csv_text", StructType.fromDDL("a string, b string")
    )
    assert_same_rows(records_df.drop("record").collect(), expected)


def test_standard_scan_matches_pandas_on_multiline_fields_and_unescaped_quotes(
    spark, tmp_path
):
    text = 'id,note\n1,"a\nb,c"\n2,5" tall\n3,"x"y\n'
    (tmp_path / "a.csv").write_text(text, encoding="utf-8-sig")
    expected = list(pd.read_csv(io.StringIO(text)).itertuples(index=False, name=None))
    assert rows(scan_csv(spark, str(tmp_path), standard=True)) == expected
    with pytest.warns(MalformedCsvWarning, match="4 malformed"):
        scan_csv(spark, str(tmp_path))


def test_load_reports_every_file_and_quarantines_malformed_records(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text('note,age\n"a\nb",7\n1,2,3\nNA,x\n"open\n1,2\n')
    (input_dir / "b.csv").write_text('"age\n1\n')
    loaded_df = load_standard_files(spark, str(input_dir), output_dir)
    expected = [(1, False, 7), (2, True, None), (3, False, None), (4, True, None)]
    assert rows(loaded_df, "record_no", "malformed", "age") == expected
    output = OutputFolder(spark, output_dir)
    assert rows(output.latest("quarantine"), "record") == [
        ('"open\n1,2\n',),
        ("1,2,3",),
    ]
    assert rows(output.latest("report"), "n_loaded", "n_malformed") == [(0, 0), (2, 2)]
    assert load_standard(create_small_dataframe(spark, [], UPLOADS_SCHEMA)).isEmpty()


def test_dashboard_does_not_resume_after_csv_dialect_change(spark, tmp_path):
    path = tmp_path / "a.csv"
    output_dir = str(tmp_path / "out")
    header = "age,gender,cholesterol,gluc,cardio,note"
    path.write_text(f'{header}\n20000,1,1,1,1,plain\n20000,2,1,1,0,5" tall\n')
    with pytest.warns(MalformedCsvWarning), stop_after_writing("preview"):
        publish_dashboard_from_files(spark, str(path), output_dir)
    panels_df = publish_dashboard_from_files(
        spark, str(path), output_dir, standard=True
    )
    assert sum(row.n for row in panels_df.where("panel = 'status'").collect()) == 2


def test_csv_dialects_match_on_files_without_quotes(spark, small_dir):
    uploads = read_table_rows(small_dir, "site_uploads")
    unquoted_ids = {
        upload["upload_id"]
        for upload in uploads
        if '"' not in (upload["csv_text"] or "")
    }
    strict_rows = queries.merge_uploads(spark, small_dir).drop("record_no").collect()
    common_ids = unquoted_ids & {row.upload_id for row in strict_rows}
    lenient_df = queries.load_standard_csv(spark, small_dir).where("NOT malformed")
    results = (strict_rows, lenient_df.drop("record_no", "malformed").collect())
    assert common_ids
    assert_same_rows(
        *([row for row in result if row.upload_id in common_ids] for result in results)
    )
