"""Streaming aggregations over patient records.

State is one row per cohort or calendar day. It stays small without a watermark, so late-arriving
records are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.cohorts import count_by_band, band_rates
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.quality import SANITY_RULES, is_incomplete
from cohortscope.patients.variables import status
from cohortscope.patients.vocabulary import AGE_BANDS
from cohortscope.sources.output import Commit
from cohortscope.streaming.base import StreamJob

LATE_AFTER_HOURS = 168
VIOLATION_COLUMNS = (
    "pressure_swapped",
    "bad_ap_hi",
    "bad_ap_lo",
    "bad_height",
    "bad_weight",
)


class RateByAgeMonitor(StreamJob):
    """Publishes `rates` after each batch: the heart-disease proportion by age band and gender."""

    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Count diagnosed records and cases per cohort."""
        age_years = F.col("age_years")
        is_case = status("cardio")
        return count_by_band(
            prepare_patients(stream_df), age_years, AGE_BANDS, ["gender_label"], is_case
        )

    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write rates for all cohorts, including empty age bands."""
        rates_df = band_rates(batch_df, AGE_BANDS, ["gender_label"])
        commit.write(
            "rates",
            rates_df.withColumnsRenamed({"band": "age_bin", "n_sel": "n_status"}),
        )

    def result(self) -> DataFrame:
        """Return the latest published rates."""
        return self.output.latest("rates")


class DailyQualityMonitor(StreamJob):
    """Publishes `days` after each batch: late, incomplete and implausible records per exam day.

    Records without an exam timestamp are counted on the day they were received.
    """

    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Count records and data quality violations per day."""
        deadline = F.col("exam_ts") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
        violations = {
            "n_late": F.col("received_ts") > deadline,
            "n_incomplete": is_incomplete(stream_df),
            **{
                name: rule.broken(stream_df)
                for name, rule in zip(VIOLATION_COLUMNS, SANITY_RULES)
            },
        }
        exam_day = F.coalesce("exam_ts", "received_ts").cast("date")
        return stream_df.groupBy(exam_day.alias("exam_day")).agg(
            F.count("*").alias("n_records"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )

    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write all days so that late records update previously published counts."""
        commit.write("days", batch_df)

    def result(self) -> DataFrame:
        """Return the latest published daily counts."""
        return self.output.latest("days")
