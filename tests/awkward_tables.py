"""Small tables with the standard schemas and a high density of edge-case values.

All data is synthetic, including the deliberately malformed CSV text.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortscope.patients.vocabulary import PATIENT_COLUMNS, PATIENT_HEADER
from cohortscope.sources.csv_dialect import NULL_TOKENS

LONG_MAX, INT_MAX = 2**63 - 1, 2**31 - 1
EDGE_CASE_FLOATS = [math.nan, math.inf, -math.inf, -0.0]
EDGE_CASE_NUMERIC_STRINGS = [
    *(
        "1.0",
        "1e0",
        " 1",
        "0 ",
        "+1",
        "-0",
        ".5",
        "1.",
        "0.7",
        "2",
        "-1",
        "007",
        "1E+2",
    ),
    *(
        "",
        " ",
        "x",
        "1d",
        "1f",
        "1,0",
        "inf",
        "NaN",
        "1e999",
        "0x1",
        "1\t",
        "1 1",
        ".",
        "e1",
        "１",
    ),
    *(str(LONG_MAX), str(LONG_MAX + 1), str(INT_MAX + 1)),
]
EDGE_CASE_LABELS = [
    *(
        "normal",
        "NORMAL",
        " Elevated ",
        "\tStage 1",
        "htn stage 2\xa0",
        "Crisis\x85",
        "",
        "  ",
    ),
    *(
        "Hypertension  Stage 1",
        "Alta, repetir",
        'Ver "ficha"',
        '"',
        "a\\b",
        "$1",
        "2",
        "10",
        "NA ",
    ),
    *(
        "Ótima",
        "O\N{COMBINING ACUTE ACCENT}tima",
        "\N{IDEOGRAPHIC SPACE}crisis",
        "🩺",
        "ﬁ",
    ),
]
# (typical values, edge cases) for each column; any column may also be null.
PATIENT_VALUES = {
    "age": (
        range(9000, 30000),
        [-1, 0, 52, 10949, 10950, 14600, 43799, 43800, LONG_MAX],
    ),
    "gender": ([1, 2], [0, 3, -INT_MAX]),
    "height": (range(150, 195), [0, 119, 120, 220, 221, 1750, -LONG_MAX]),
    "weight": (
        [w / 2 for w in range(90, 220)],
        [29.9, 30.0, 200.0, 200.5, 1e15, *EDGE_CASE_FLOATS],
    ),
    "ap_hi": (range(100, 190, 10), [-120, 79, 80, 181, 250, 251, LONG_MAX]),
    "ap_lo": (range(60, 110, 10), [0, 39, 40, 121, 150, 151, 1000]),
    "cholesterol": ([1, 2, 3], [0, 4]),
    "gluc": ([1, 3], [0, INT_MAX]),
    "smoke": (["0", "1"], [*EDGE_CASE_NUMERIC_STRINGS, "1\n"]),
    "alco": ([0.0, 1.0], [-1.0, 0.5, 2.0, *EDGE_CASE_FLOATS]),
    "active": ([0, 1], [-1, 9]),
    "cardio": ([0, 1], [-1, 2]),
    "bp_category_encoded": (
        ["Normal", "Elevated", "Stage 2"],
        [*EDGE_CASE_LABELS, "Normal\r\n"],
    ),
}
EDGE_CASE_NOTES = [
    'a "b" \\ c',
    "two\nlines\r",
    " 🩺 ",
    "\N{LINE SEPARATOR}\x85\x00",
    "long " * 5000,
    "",
]
# In New York, DST skips an hour on the first date and repeats an hour on the second.
DST_TRANSITIONS = [datetime(2024, 3, 10, 1, 30), datetime(2024, 11, 3, 0, 30)]


def write(output_dir, template_dir, n_rows, seed=0):
    """Write each table as three Parquet files, with about `n_rows` rows and the template schema."""
    for name, table_rows in RowGenerator(seed).tables(n_rows, template_dir).items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        table_dir = Path(output_dir, f"{name}.parquet")
        table_dir.mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(table_rows[part::3], schema)
            pq.write_table(table, table_dir / f"{part}.parquet")
    return str(output_dir)


class RowGenerator:
    """Generates random rows, deterministically for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def tables(self, n, template_dir):
        updates = [{**self.update(), "update_id": i} for i in range(n)]
        tables = {
            "patient_records": [
                {**record, "row_pos": 3 * i - 7, "received_ts": self.arrival(record)}
                for i, record in enumerate(self.with_repeats(self.exam, n))
            ],
            "coded_records": self.with_repeats(self.coded_patient, n),
            "survey_records": self.with_repeats(self.answers, n),
            "patient_updates": updates + updates[: n // 5],
            "patient_lines": [
                {"line_no": 2 * i, "file_name": f"{i % 3}.csv", "line": line}
                for i, line in enumerate(self.with_repeats(self.export_line, n))
            ],
            "site_uploads": [
                {
                    **upload,
                    "upload_id": i,
                    "file_name": "a.csv",
                    "received_ts": self.time(),
                }
                for i, upload in enumerate(self.with_repeats(self.upload, n // 3))
            ],
            "sites": [
                {
                    "site_id": i,
                    "site_name": "Posto",
                    "district": self.pick("AB", [None]),
                }
                for i in range(min(n, 3), min(n, 12))
            ],
            "range_rules": [{**self.rule(), "rule_id": i} for i in range(n // 10)],
        }
        for name in ("customer", "orders", "lineitem", "events", "documents"):
            template_rows = (
                pq.read_table(f"{template_dir}/{name}.parquet").slice(0, 20).to_pylist()
            )
            tables[name] = self.with_repeats(
                lambda: self.spoiled(self.random.choice(template_rows)), n
            )
        for table_rows in tables.values():
            self.random.shuffle(table_rows)
        return tables

    def pick(self, typical, edge_cases, edge_case_rate=0.15):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical
        )

    def with_repeats(self, make_row, n):
        rows = []
        for _ in range(n):
            rows.append(
                self.random.choice(rows)
                if rows and self.random.random() < 0.2
                else make_row()
            )
        return rows

    def time(self):
        if self.random.random() < 0.3:
            return self.random.choice(DST_TRANSITIONS) + timedelta(
                minutes=self.random.randrange(150)
            )
        microseconds = self.random.randrange(730 * 86400 * 10**6)
        return datetime(2024, 1, 1) + timedelta(microseconds=microseconds)

    def arrival(self, record):
        delay_hours = self.pick([0, 1], [-5, 167.5, 168, 168.0001, 168.5, 2000], 0.5)
        return (record["exam_ts"] or self.time()) + timedelta(hours=delay_hours)

    def patient(self):
        values = {
            name: self.pick(typical, [*edge_cases, None])
            for name, (typical, edge_cases) in PATIENT_VALUES.items()
        }
        hot_or_edge_case_ids = [999999] * 12 + [None, -5, LONG_MAX, LONG_MAX - 1]
        return {"id": self.pick(range(150), hot_or_edge_case_ids, 0.45), **values}

    def exam(self):
        exam = {
            **self.patient(),
            "site_id": self.pick(range(9), [None]),
            "exam_ts": self.pick([self.time()], [None]),
            "note": self.pick([None], EDGE_CASE_NOTES),
        }
        if self.random.random() < 0.2:
            exam.update(site_id=1, exam_ts=DST_TRANSITIONS[0], gender=1)
            exam["age"] = 20000 + self.random.randrange(70)
        return exam

    def coded_patient(self):
        code = self.pick(range(5), [None, -1, 10, 21, LONG_MAX, -LONG_MAX - 1])
        return {**self.patient(), "bp_category_encoded": code}

    def answers(self):
        coded_columns = ("gender", "gluc", "smoke", "alco", "active")
        return {
            **self.patient(),
            **{name: self.pick([1, 2], [None, 0, 9]) for name in coded_columns},
            "id": self.pick(range(100, 200), [None, 999999]),
            "age": self.pick(range(18, 80), [None, -1, 0, 119, 120, 1968]),
            "ap_hi": 120,
            "bmi": self.pick([22.5], EDGE_CASE_FLOATS),
        }

    def update(self):
        changed_ts = datetime(2026, 1, 1) + timedelta(days=self.random.randrange(4))
        return {
            **self.patient(),
            "op": self.pick(["upsert", "upsert", "delete"], [None, "UPSERT", "ping"]),
            "changed_ts": self.pick([changed_ts], [None], 0.3),
        }

    def rule(self):
        def pick_bound():
            return self.pick(
                [0.0, 1.0, 2.5, 90.0, 170.0], [None, *EDGE_CASE_FLOATS], 0.4
            )

        return {
            "checked_column": self.pick(PATIENT_COLUMNS, [None, "Height", "pulse"]),
            "gender": self.pick([None, 1, 2], [0, 7]),
            "min_value": pick_bound(),
            "max_value": pick_bound(),
        }

    def spoiled(self, row):
        edge_cases = {float: EDGE_CASE_FLOATS, str: ["", " R", "NA", "\tx\xa0", "é"]}
        return {
            name: self.pick([v], [None, *edge_cases.get(type(v), [])])
            for name, v in row.items()
        }

    def line(self, columns, bp_categories=None):
        record = self.patient()
        if bp_categories:
            record["bp_category_encoded"] = self.random.choice(bp_categories)
        fields = []
        for name in columns:
            edge_cases = (
                NULL_TOKENS
                if name in ("id", "bp_category_encoded")
                else [*EDGE_CASE_NUMERIC_STRINGS, "N/A"]
            )
            text = self.pick([str(record.get(name, "extra"))], edge_cases, 0.05)
            needs_quotes = "," in text or '"' in text or self.random.random() < 0.03
            fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
        line = ",".join(fields)
        truncated = ",".join(fields[: self.random.randrange(len(fields))])
        malformed = [
            truncated,
            truncated + ",",
            line + ",",
            line + '"',
            '"' + line,
            line + "\r",
        ]
        return self.pick(
            [line], [*malformed, ' "1"', '"a"b', "", "  ", "\t", ",,,", '""'], 0.2
        )

    def export_line(self):
        return self.pick([self.line(PATIENT_COLUMNS)], [None, PATIENT_HEADER], 0.03)

    def upload(self):
        columns = [name for name in PATIENT_COLUMNS if self.random.random() > 0.05]
        columns += self.pick(
            [[]], [["weight"], ["Height", " id"], ["", ""], ['"a,b"', '"age"']], 0.3
        )
        if self.random.random() < 0.3:
            self.random.shuffle(columns)
        bp_categories = self.random.choice(
            [
                None,
                None,
                ["1", "1.0", "10", "2", "-0", "0"],
                ["1", "0.5"],
                ["3", "1e15"],
                ["NA"],
            ]
        )
        body = self.with_repeats(
            lambda: self.line(columns, bp_categories), self.random.randrange(9)
        )
        header = ",".join(columns)
        header = self.pick([header], [";".join(columns), 'id,"age', "\n \n" + header])
        text = self.random.choice(["\n", "\r\n"]).join([header, *body])
        text += self.random.choice(["\n", ""])
        text = self.pick(
            [text], ["\N{ZERO WIDTH NO-BREAK SPACE}" + text] * 4 + [None, "", " \r\n"]
        )
        return {"site_id": self.pick([1, 2], [None]), "csv_text": text}
