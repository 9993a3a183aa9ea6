"""Materialized monthly aggregates that can be queried without the source records."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import month_start, alias_columns
from cohortscope.functions.numbers import safe_ratio
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.counts import group_totals
from cohortscope.operators.cube import ALL
from cohortscope.operators.sketches import distinct_sketch
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.variables import age_bin, status
from cohortscope.runtime import create_small_dataframe
from cohortscope.sources.files import is_file, escape_glob
from cohortscope.sources.output import OutputFolder

_GROUP_KEYS = ("exam_month", "age_bin", "gender_label")
_COUNT_COLUMNS = ("n_total", "n_status", "n_late")


class MonthlyRates:
    """Heart-disease counts per exam month and cohort, updated with late-arriving records.

    Each batch is merged into the stored counts in a commit keyed by the batch name, so merges are
    atomic and idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.output = OutputFolder(spark, output_dir)

    def merge(self, batch: DataFrame, batch_name: str) -> None:
        """Merge a batch of raw records, unless `batch_name` has already been committed."""
        if not self.output.has(batch_name):
            self._add(_count_cases(batch), batch_name)

    def catch_up(self, path: str, n_deliveries: int = 1) -> None:
        """Merge the records from a Parquet table's unprocessed files.

        New files are processed regardless of when their records were received; processed files are
        never reread. One scan splits the new records into `n_deliveries` batches by arrival time
        and stages their counts and file list under `arrivals`. The batches are then merged one at
        a time. The table must be append-only: if a processed file is missing or has changed size,
        its records could be double-counted, so a ValueError is raised.
        """
        arrivals = OutputFolder(self.output.spark, f"{self.output.folder}/arrivals")
        is_first_run = arrivals.newest() is None
        if not is_first_run:
            self._add_deliveries(arrivals)
        new_files, records = _find_unprocessed_files(arrivals, path)
        if new_files or is_first_run:
            arrivals.publish(
                files=create_small_dataframe(
                    self.output.spark, new_files, "path string, length bigint"
                ),
                counts=_count_cases(records, _delivery_number(records, n_deliveries)),
            )
            self._add_deliveries(arrivals)

    def rates(self) -> DataFrame:
        """Return the stored counts with a `proportion` column."""
        counts = self.output.latest("counts")
        return counts.withColumn("proportion", safe_ratio("n_status", "n_total"))

    def _add_deliveries(self, arrivals: OutputFolder) -> None:
        counts = arrivals.latest("counts")
        committed_keys = {commit.key for commit in self.output.commits()}
        batch_ids = sorted(
            batch_id for (batch_id,) in counts.select("delivery").distinct().collect()
        )
        for batch_id in batch_ids or [1]:
            batch_name = f"arrival {arrivals.last().number}, delivery {batch_id}"
            if batch_name not in committed_keys:
                self._add(
                    counts.filter(F.col("delivery") == batch_id).drop("delivery"),
                    batch_name,
                )

    def _add(self, counts: DataFrame, batch_name: str) -> None:
        if self.output.newest() is not None:
            combined = counts.unionByName(self.output.latest("counts"))
            counts = group_totals(
                combined, _GROUP_KEYS, **dict(zip(_COUNT_COLUMNS, _COUNT_COLUMNS))
            )
        self.output.publish(batch_name, counts=counts)


def write_patient_sketches(
    records: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Commit and return `sketches`: a record count and HLL sketch of IDs per month and age band."""
    sketches = (
        drop_missing(_with_month_and_band(records), ["id", "exam_month", "age_bin"])
        .groupBy("exam_month", "age_bin")
        .agg(F.count("*").alias("n_records"), distinct_sketch(F.col("id")).alias("ids"))
    )
    with OutputFolder(records.sparkSession, output_dir).commit() as commit:
        return commit.write("sketches", sketches)


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct patient counts, by age band and overall.

    The input may contain multiple sketches per month and band, for example one per batch.
    """
    merged = (
        sketches.withColumn("age_bin", F.explode(F.array("age_bin", F.lit(ALL))))
        .groupBy("exam_month", "age_bin")
        .agg(F.sum("n_records").alias("n_records"), F.hll_union_agg("ids").alias("ids"))
    )
    cumulative_sketch = F.hll_union_agg("ids").over(
        Window.partitionBy("age_bin").orderBy("exam_month")
    )
    return merged.select(
        "exam_month",
        "age_bin",
        "n_records",
        F.least(F.hll_sketch_estimate("ids"), "n_records").alias("patients"),
        F.hll_sketch_estimate(cumulative_sketch).alias("patients_to_date"),
    )


def _with_month_and_band(records: DataFrame) -> DataFrame:
    month = month_start(F.col("exam_ts"))
    return prepare_patients(records).withColumns(
        {"exam_month": month, "age_bin": age_bin()}
    )


def _count_cases(records: DataFrame, *extra_keys: Column) -> DataFrame:
    is_late = month_start(F.col("received_ts")) > F.col("exam_month")
    aggregates = dict(
        zip(
            _COUNT_COLUMNS, [F.count("*"), F.sum(status("cardio")), F.count_if(is_late)]
        )
    )
    valid_records = drop_missing(
        _with_month_and_band(records), [*_GROUP_KEYS, "cardio"]
    )
    return valid_records.groupBy(*extra_keys, *_GROUP_KEYS).agg(
        *alias_columns(aggregates)
    )


def _find_unprocessed_files(
    arrivals: OutputFolder, path: str
) -> tuple[list[Row], DataFrame]:
    """Return the (path, length) rows and the records of files not yet tracked in `arrivals`."""
    spark = arrivals.spark
    current_files = set(
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    )
    processed_files = set(
        arrivals.accumulated("files").collect() if arrivals.newest() else []
    )
    if changed_or_missing := processed_files - current_files:
        raise ValueError(
            f"counted files have changed or left the table, such as {min(changed_or_missing).path}"
        )
    new_files = sorted(current_files - processed_files)
    reader = spark.read.schema(spark.read.parquet(path).schema)
    if not is_file(spark, path):
        reader = reader.option("basePath", path)
    return new_files, reader.parquet(*(escape_glob(file.path) for file in new_files))


def _delivery_number(records: DataFrame, n_deliveries: int) -> Column:
    """Assign each record to one of `n_deliveries` equal-width arrival-date buckets (1-based)."""
    day = F.unix_date(F.col("received_ts").cast("date"))
    min_day, max_day = records.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day))
    ).first()
    return F.width_bucket(day, F.lit(min_day), F.lit(max_day + 1), n_deliveries).alias(
        "delivery"
    )
