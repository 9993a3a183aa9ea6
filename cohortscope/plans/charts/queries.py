"""Chart data for all selections at once. Use `Charts` directly for a single selection."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.patients.chart_report import build_chart_report
from cohortscope.patients.charts import Charts, CategorySelector
from cohortscope.patients.vocabulary import FLAG_COLUMNS, STATUS_CODES
from cohortscope.plans.inputs import read_prepared_coded_records, read_prepared_records


def status_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positives and negatives of each flag by gender."""
    return _load_labelled_charts(spark, data_dir).status_by_gender(FLAG_COLUMNS)


def status_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of each flag status by age band and gender."""
    return _load_labelled_charts(spark, data_dir).status_rate_by_age(
        FLAG_COLUMNS, STATUS_CODES
    )


def cholesterol_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by cholesterol level and gender."""
    return _load_labelled_charts(spark, data_dir).category_by_gender("chol")


def glucose_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coded registry records by glucose level and gender."""
    return _load_coded_charts(spark, data_dir).category_by_gender("gluc")


def bp_label_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by blood-pressure label and gender, in ascending order of severity."""
    return _load_labelled_charts(spark, data_dir).category_by_gender("bp")


def bp_code_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by blood-pressure code and gender, in ascending order of code."""
    return _load_coded_charts(spark, data_dir).category_by_gender("bp")


def level_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cholesterol and glucose levels available in the coded registry, with defaults."""
    return _load_coded_charts(spark, data_dir).level_options()


def bp_label_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available blood-pressure labels; the least severe is the default."""
    return _load_labelled_charts(spark, data_dir).options("bp")


def bp_code_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available blood-pressure codes; the lowest is the default."""
    return _load_coded_charts(spark, data_dir).options("bp")


def cholesterol_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cholesterol level's proportion by age band and gender."""
    return _load_labelled_charts(spark, data_dir).category_rate_by_age(
        "chol", CategorySelector.EVERY
    )


def glucose_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each glucose level's proportion by age band and gender in the coded registry."""
    return _load_coded_charts(spark, data_dir).category_rate_by_age(
        "gluc", CategorySelector.EVERY
    )


def bp_label_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each blood-pressure label's proportion of labelled records by age band and gender."""
    return _load_labelled_charts(spark, data_dir).category_rate_by_age(
        "bp", CategorySelector.EVERY
    )


def bp_code_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each blood-pressure code's proportion of all records by age band and gender."""
    return _load_coded_charts(spark, data_dir).category_rate_by_age(
        "bp", CategorySelector.EVERY
    )


def labelled_chart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all category and rate charts in one table, with formatted totals and proportions."""
    return build_chart_report(read_prepared_records(spark, data_dir))


def _load_labelled_charts(spark: SparkSession, data_dir: str) -> Charts:
    return Charts(read_prepared_records(spark, data_dir))


def _load_coded_charts(spark: SparkSession, data_dir: str) -> Charts:
    return Charts(read_prepared_coded_records(spark, data_dir))
