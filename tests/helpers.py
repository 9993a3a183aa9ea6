"""Helpers for reading tables without Spark and comparing results."""

import math
import os
import random
import time
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest

from cohortscope.sources.output import Commit


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    # Parquet statistics exclude NaN, so DuckDB must not use them for constant folding.
    settings = {"threads": 2, "disabled_optimizers": "statistics_propagation"}
    connection = duckdb.connect(config=settings)
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def read_table_rows(data_dir, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def deliver_in_batches(data_dir, table, landing_dir, n_batches):
    """Shuffle the rows and write one batch per iteration, each with an mtime a year earlier."""
    source_table = pq.read_table(f"{data_dir}/{table}.parquet")
    indices = random.Random(4).sample(range(len(source_table)), len(source_table))
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True)
    for batch in range(n_batches):
        pq.write_table(
            source_table.take(indices[batch::n_batches]), table_dir / f"{batch}.parquet"
        )
        os.utime(
            table_dir / f"{batch}.parquet", (0, time.time() - batch * 365 * 86_400)
        )
        yield batch


def age_band(years):
    """Return the age band label for an age in years, or None if it is out of range."""
    if not 0 <= years < 120:
        return None
    decade = int(years // 10 * 10)
    return "<30" if decade < 30 else "70+" if decade >= 70 else f"{decade}–{decade + 9}"


def rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_column(df, column):
    """Collect one column or expression as a list, preserving row order."""
    return [value for (value,) in df.select(column).collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_same_rows(df.collect(), expected.fetchall())


@contextmanager
def stop_after_writing(table):
    """Inject a failure into the enclosed job after it writes `table` but before it commits."""

    def inject_failure(write):
        def write_then_fail(commit, first_arg, *args, **routes):
            result = write(commit, first_arg, *args, **routes)
            if table in (routes or [first_arg]):
                raise ConnectionError("stopped by the test")
            return result

        return write_then_fail

    patches = {
        name: inject_failure(getattr(Commit, name))
        for name in ("write", "write_routed")
    }
    with mock.patch.multiple(Commit, **patches):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_bytes_read(spark):
    """Return the cumulative number of bytes Spark has read from local files."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(entry.getBytesRead() for entry in statistics)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [
        (is_null, type(value).__name__, value) for is_null, value in non_floats
    ], floats
