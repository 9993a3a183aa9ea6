"""Line-based reader for CSV exports, which consist of any number of files with the same header."""

import csv
import io
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortscope.functions.expressions import (
    all_of,
    array_of,
    with_pushdown_barrier,
    alias_columns,
)
from cohortscope.functions.numbers import parse_integer, parse_number
from cohortscope.functions.predicates import null_to_false
from cohortscope.operators.columns import require_columns
from cohortscope.operators.grids import fill_declared_groups
from cohortscope.runtime import session_settings, create_small_dataframe
from cohortscope.sources import standard_csv
from cohortscope.sources.csv_dialect import (
    parse_header,
    is_blank,
    null_if_token,
    split_fields,
    select_typed_fields,
)
from cohortscope.sources.output import TABLE_COLUMN

# A line's source location: a struct that includes `file_name` and sorts in file order.
ORIGIN_COLUMN = "_origin"
FILE_NAME_COLUMN = f"{ORIGIN_COLUMN}.file_name"

# Candidate types for schema inference and their ranks, from narrowest to widest.
INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
_BIGINT, _DOUBLE, _STRING = 1, 2, 3

_ONE_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2**50,
    "spark.sql.files.openCostInBytes": 2**50,
    # Adaptive query execution would prune an empty result's plan, including its observation.
    "spark.sql.adaptive.enabled": "false",
}


class MalformedCsvWarning(UserWarning):
    """Warning issued when malformed CSV lines are dropped."""


class SchemaInferenceResult(NamedTuple):
    """The inferred schema and malformed line count from a single pass over an export."""

    schema: StructType
    n_malformed: int

    def malformed(self, spark: SparkSession) -> DataFrame:
        """Return the count of malformed lines as a table to store with results that omit them."""
        return create_small_dataframe(spark, [(self.n_malformed,)], "n_lines bigint")


def to_numbered_lines(df: DataFrame) -> DataFrame:
    """Select `line` and an origin struct of `line_no` and `file_name` from a table or stream."""
    return df.select(F.struct("line_no", "file_name").alias(ORIGIN_COLUMN), "line")


def read_file_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines and their origins from UTF-8 text files with LF or CRLF line endings."""
    origin = {
        "file_name": F.col("_metadata.file_path"),
        "split_start": F.col("_metadata.file_block_start"),
        "sequence": F.monotonically_increasing_id(),
    }
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    raw_lines = spark.read.text(path, lineSep="\n")
    return raw_lines.select(
        F.struct(*alias_columns(origin)).alias(ORIGIN_COLUMN), line.alias("line")
    )


def read_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_file_lines`, but each `line` is a standard CSV record, which may be multiline."""
    records = F.posexplode(standard_csv.split_records(F.col("value"))).alias(
        "sequence", "line"
    )
    files = spark.read.text(path, wholetext=True)
    exploded = files.select(F.col("_metadata.file_path").alias("file_name"), records)
    return exploded.select(
        F.struct("file_name", "sequence").alias(ORIGIN_COLUMN), "line"
    )


def collect_first_lines(
    spark: SparkSession, path: str | list[str], *columns: str
) -> list[Row]:
    """Collect distinct values of `read_file_lines` columns from each file's first non-blank line.

    Executors read only the start of each file: there is one task per file, the limit stops each
    task after one line, and an observation captures that line. A no-op write is used because,
    unlike `first`, it forces every task to run.
    """
    observation = Observation()
    non_blank_lines = read_file_lines(spark, path).filter(~is_blank(F.col("line")))
    observed_lines = non_blank_lines.observe(
        observation, F.collect_set(F.struct(*columns)).alias("openings")
    )
    with session_settings(spark, _ONE_TASK_PER_FILE_SETTINGS):
        observed_lines.limit(1).write.format("noop").mode("append").save()
    return observation.get["openings"]


def header_layout(
    header: Column, names: Sequence[str], required: Sequence[str]
) -> Column:
    """Build the `layout` struct that `route_lines` uses to map `names` to header positions.

    If the header is malformed or lacks a `required` column, all of its data lines are quarantined.
    """
    header_names = split_fields(header)
    has_required_columns = all_of(
        F.array_contains(header_names, name) for name in required
    )
    indexes = (F.array_position(header_names, name).cast("int") - 1 for name in names)
    return _layout_struct(
        header,
        F.when(has_required_columns, F.array_size(header_names)),
        F.array(*indexes),
    )


def route_lines(
    lines: DataFrame,
    schema: StructType,
    records_table: str = "records",
    split_line: Callable[[Column], Column] = split_fields,
) -> DataFrame:
    """Parse each line once using its `layout`, and set `TABLE_COLUMN` to its destination table.

    The destination is `records_table`, "quarantine" or "skipped". Every row has the origin columns.
    Valid records also have the schema's columns, and quarantined rows have their raw text in `line`.
    """
    line, layout = F.col("line"), F.col("layout")
    destination = (
        F.when(is_blank(line) | (line == layout["header"]), "skipped")
        .when(F.array_size("fields") <= layout["width"], records_table)
        .otherwise("quarantine")
    )
    routed = lines.withColumn(
        "fields", with_pushdown_barrier(split_line(line))
    ).withColumn(TABLE_COLUMN, destination)
    routed = routed.withColumn(
        "fields", F.when(F.col(TABLE_COLUMN) == records_table, F.col("fields"))
    )
    metadata_columns = [
        TABLE_COLUMN,
        f"{ORIGIN_COLUMN}.*",
        F.when(F.col(TABLE_COLUMN) == "quarantine", line).alias("line"),
    ]
    return select_typed_fields(
        routed, metadata_columns, F.col("fields"), layout["indexes"], schema
    )


@dataclass(frozen=True)
class CsvExport:
    """CSV lines with their origins and a shared header.

    Blank lines and lines equal to the header are skipped at any position. A line with invalid
    quoting or more fields than the header is malformed. Every other line is a record, with missing
    trailing fields set to null. Lines are parsed independently, so large files are splittable.
    If `standard` is set, lines are parsed as records of the more lenient `standard_csv` dialect.
    """

    lines: DataFrame
    header: str
    standard: bool = False

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        path: str,
        header: str | None = None,
        standard: bool = False,
    ) -> Self:
        """Create an export from a file, directory or glob pattern.

        If `header` is omitted, it is read from the files, which must all have the same header.
        """
        lines = (
            read_file_records(spark, path) if standard else read_file_lines(spark, path)
        )
        if header is not None:
            return cls(lines, header, standard)
        if standard:
            header_rows = (
                lines.filter(F.col(f"{ORIGIN_COLUMN}.sequence") == 0)
                .select("line")
                .distinct()
                .take(2)
            )
        else:
            header_rows = collect_first_lines(spark, path, "line")[:2]
        headers = [row.line for row in header_rows]
        if len(headers) != 1:
            raise ValueError(
                f"expected one header in the CSV files at {path}, found {headers}"
            )
        return cls(lines, headers[0], standard)

    @classmethod
    def from_table(cls, df: DataFrame, expected_header: str) -> Self:
        """Create an export from numbered lines whose headers may be misplaced or missing.

        Use `expected_header` if any line equals it. Otherwise, check the first non-blank line of
        each file and use the earliest in which most fields are distinct expected column names.
        Fall back to `expected_header` if none qualifies.
        """
        lines, line = to_numbered_lines(df), F.col("line")
        if not lines.filter(line == expected_header).isEmpty():
            return cls(lines, expected_header)
        first_line = F.min(F.struct(ORIGIN_COLUMN, "line")).alias("opening")
        first_lines = (
            lines.filter(~is_blank(line))
            .groupBy(FILE_NAME_COLUMN)
            .agg(first_line)
            .select("opening.*")
        )
        fields = split_fields(line)
        matched_names = F.array_intersect(
            fields, array_of(parse_header(expected_header))
        )
        header_candidates = first_lines.filter(
            2 * F.array_size(matched_names) > F.array_size(fields)
        )
        header_row = header_candidates.orderBy(ORIGIN_COLUMN).first()
        return cls(lines, expected_header if header_row is None else header_row.line)

    @property
    def names(self) -> list[str]:
        """The column names. Empty or duplicate (case-insensitive) names get a position suffix."""
        lenient_reader = csv.reader(io.StringIO(self.header, newline=""))
        raw_names = next(lenient_reader) if self.standard else parse_header(self.header)
        names: list[str] = []
        for position, name in enumerate(raw_names, 1):
            while not name or name.lower() in map(str.lower, names):
                name = f"{name}_{position}"
            names.append(name)
        return names

    @property
    def quarantine_columns(self) -> list[str]:
        """The columns reported for a malformed line: its origin fields and `line`."""
        return [*self.lines.schema[ORIGIN_COLUMN].dataType.names, "line"]

    def is_skipped(self) -> Column:
        """Return whether a line is blank or equals the header."""
        line = F.col("line")
        return is_blank(line) | (line == self.header)

    def malformed_lines(self) -> DataFrame:
        """Return the origin and raw text of each malformed line."""
        return (
            self._split_lines()
            .filter(~self._fits())
            .select(f"{ORIGIN_COLUMN}.*", "line")
        )

    def records(
        self,
        schema: StructType | None = None,
        keep_origin: bool = False,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Return the valid records cast to `schema`, matching columns by name.

        Unparseable values become null. If `schema` is omitted, it is inferred in an extra pass.
        If an `observation` is given, it collects the `n_malformed` metric during the read.
        """
        if schema is None:
            schema = self.infer().schema
        require_columns(self.names, schema.names)
        parsed = self._split_lines()
        indexes = array_of(map(self.names.index, schema.names))
        if observation is not None:
            parsed = parsed.observe(
                observation, F.count_if(~self._fits()).alias("n_malformed")
            )
        origin_columns = [ORIGIN_COLUMN] if keep_origin else []
        return select_typed_fields(
            parsed.filter(self._fits()),
            origin_columns,
            F.col("fields"),
            indexes,
            schema,
        )

    def routed(self, schema: StructType, records_table: str) -> DataFrame:
        """Apply `route_lines` with the schema's columns, followed by any extra columns as strings.

        Missing schema columns are null. Extra columns whose names collide with an output column
        are prefixed with `source_`.
        """
        reserved_names = {
            TABLE_COLUMN,
            *self.quarantine_columns,
            *map(str.lower, schema.names),
        }
        names = [
            (
                f"source_{name}"
                if name.lower() in reserved_names and name not in schema.names
                else name
            )
            for name in self.names
        ]
        extra_fields = (
            StructField(name, StringType())
            for name in names
            if name not in schema.names
        )
        full_schema = StructType([*schema, *extra_fields])
        indexes = array_of(
            names.index(name) if name in names else -1 for name in full_schema.names
        )
        layout = _layout_struct(F.lit(self.header), F.lit(len(names)), indexes)
        return route_lines(
            self.lines.withColumn("layout", layout),
            full_schema,
            records_table,
            self._split,
        )

    def column_types(self) -> DataFrame:
        """Return each column's inferred `data_type` with its non-null and non-numeric counts.

        A column with any non-numeric value is `string`. It is `bigint` if it has values and all are
        64-bit integers, and `double` otherwise. Null tokens are ignored.
        """
        name = F.element_at(array_of(self.names), F.col("position")).alias(
            "column_name"
        )
        column_stats = self._field_counts().filter(F.col("position") > 0)
        return column_stats.select(
            "position", name, "data_type", "non_null", "non_numeric"
        )

    def infer(self) -> SchemaInferenceResult:
        """Infer the schema (see `column_types`) and count malformed lines, warning if any exist."""
        malformed_stats, *column_stats = sorted(self._field_counts().collect())
        warn_malformed_lines(malformed_stats.non_null)
        types = (INFERRED_TYPES[row.data_type] for row in column_stats)
        return SchemaInferenceResult(
            StructType(list(map(StructField, self.names, types))),
            malformed_stats.non_null,
        )

    def _field_counts(self) -> DataFrame:
        """Return the type and value counts per `position`. Position 0 counts malformed lines."""
        fields = F.when(self._fits(), F.col("fields")).otherwise(
            array_of(["malformed"])
        )
        parsed = self._split_lines().withColumn("first", self._fits().cast("int"))
        exploded = parsed.select("first", F.posexplode(fields).alias("index", "text"))
        text = F.col("text")
        # Check for integers first so that the most common case short-circuits.
        type_rank = (
            F.when(parse_integer(text).isNotNull(), _BIGINT)
            .when(parse_number(text).isNotNull(), _DOUBLE)
            .when(null_if_token(text).isNotNull(), _STRING)
        )
        counts = (
            exploded.select(
                (F.col("first") + F.col("index")).alias("position"),
                type_rank.alias("fits"),
            )
            .groupBy("position")
            .agg(
                F.max("fits").alias("widest"),
                F.count("fits").alias("non_null"),
                F.count_if(F.col("fits") == _STRING).alias("non_numeric"),
            )
        )
        data_type = array_of(["double", *INFERRED_TYPES])[F.col("widest")]
        positions = {"position": range(len(self.names) + 1)}
        return fill_declared_groups(counts, positions).withColumn(
            "data_type", data_type
        )

    def _split(self, line: Column) -> Column:
        return standard_csv.split_fields(line) if self.standard else split_fields(line)

    def _split_lines(self) -> DataFrame:
        fields = with_pushdown_barrier(self._split(F.col("line")))
        return self.lines.filter(~self.is_skipped()).withColumn("fields", fields)

    def _fits(self) -> Column:
        return null_to_false(F.array_size("fields") <= len(self.names))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    standard: bool = False,
) -> DataFrame:
    """Read the CSV files at `path` with an explicit or inferred schema.

    An initial pass infers the schema if needed and warns about malformed lines, which `CsvExport`
    can list. Set `standard` for files with multiline quoted fields or unescaped quotes.
    """
    export = CsvExport.from_files(spark, path, standard=standard)
    if schema is not None:
        warn_malformed_lines(export.malformed_lines().count())
    return export.records(schema)


def warn_malformed_lines(n_lines: int) -> None:
    """Issue a `MalformedCsvWarning` with the number of dropped lines, if there are any."""
    if n_lines:
        message = f"{n_lines} malformed CSV line(s) left out"
        warnings.warn(message, MalformedCsvWarning, stacklevel=2)


def _layout_struct(header: Column, width: Column, indexes: Column) -> Column:
    return F.struct(
        header.alias("header"), width.alias("width"), indexes.alias("indexes")
    )
