"""Generic operators applied to non-patient tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.bands import Bands
from cohortscope.functions.labels import strip_label
from cohortscope.operators import cohorts, duplicates, profile
from cohortscope.sources.tables import read_table, repartition_if_needed

PROFILED_TABLES = ("customer", "orders", "lineitem", "events", "documents")
AUDITED_KEYS = {
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "events": ["event_id"],
    "documents": ["text"],
}
ORDER_STATUSES = ("F", "O", "P")
QUANTITY_BANDS = Bands(
    (0, 5, 10, 25, 50, 100), ("0-5", "5-10", "10-25", "25-50", "50-100")
)


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile five unrelated tables at once: shape, missing and distinct values per column."""
    tables = {
        name: repartition_if_needed(read_table(spark, data_dir, name))
        for name in PROFILED_TABLES
    }
    return profile.catalog_profile(tables)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys in four tables, including composite and text keys."""
    audits = (
        duplicates.audit_keys(read_table(spark, data_dir, name), key_columns).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(key_columns)).alias("key_columns"),
            "*",
        )
        for name, key_columns in AUDITED_KEYS.items()
    )
    return reduce(DataFrame.union, audits)


def order_priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by priority and declared status, zero-filling missing combinations."""
    orders = read_table(spark, data_dir, "orders").select(
        strip_label(F.col("o_orderpriority")).alias("cat"),
        F.col("o_orderstatus").alias("order_status"),
    )
    return cohorts.observed_distribution(orders, "cat", "order_status", ORDER_STATUSES)


def return_rate_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line item return rate by quantity band and line status."""
    line_items = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_linestatus", "line_status"
    )
    is_returned = (F.col("l_returnflag") == "R").cast("int")
    quantity = F.col("l_quantity")
    return cohorts.rate_by_band(
        line_items, quantity, QUANTITY_BANDS, ["line_status"], is_returned
    )
