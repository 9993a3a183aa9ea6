"""Harmonize and compare sources that encode age, gender and flags differently."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of, alias_columns, zip_rows
from cohortscope.functions.labels import decode
from cohortscope.functions.numbers import safe_ratio
from cohortscope.operators.columns import clip_flags, drop_missing, numeric
from cohortscope.operators.counts import group_count_and_sum, tally
from cohortscope.operators.grids import fill_declared_groups
from cohortscope.operators.raking import compute_raking_weights
from cohortscope.patients.prepare import decode_gender
from cohortscope.patients.variables import COHORT_DOMAINS, status
from cohortscope.patients.vocabulary import (
    AGE_BANDS,
    DAYS_PER_YEAR,
    FLAG_COLUMNS,
    GENDER_LABELS,
    GENDERS,
    LEVEL_LABELS,
)

POOLED_SOURCE = "all"
RAKING_ITERATIONS = 50


@dataclass(frozen=True)
class SourceEncoding:
    """The age units and code mappings used by a source.

    `flag_codes` maps each flag's codes to the statuses 1 and 0. Unlisted flags are read as
    numbers, with values of 1 or more treated as positive.
    """

    age_units_per_year: int
    genders: Mapping[int, str]
    flag_codes: Mapping[str, Mapping[int, int]] = field(default_factory=dict)


REGISTRY_ENCODING = SourceEncoding(DAYS_PER_YEAR, GENDER_LABELS)
QUESTIONNAIRE_ENCODING = SourceEncoding(
    age_units_per_year=1,
    genders={1: "Masculino", 2: "Feminino"},
    flag_codes=dict.fromkeys(("smoke", "alco", "active"), {1: 0, 2: 1}),
)


def harmonize(df: DataFrame, encoding: SourceEncoding) -> DataFrame:
    """Return `id`, `age_bin`, `gender_label`, `cholesterol` and 0/1 flags (null if unknown)."""
    clipped_df = clip_flags(
        df, [name for name in FLAG_COLUMNS if name not in encoding.flag_codes]
    )
    flags = {name: status(name) for name in FLAG_COLUMNS}
    for name, codes in encoding.flag_codes.items():
        flags[name] = decode(numeric(df, name), codes)
    return clipped_df.select(
        "id",
        AGE_BANDS.label(numeric(df, "age") / encoding.age_units_per_year).alias(
            "age_bin"
        ),
        decode_gender(numeric(df, "gender"), encoding.genders).alias("gender_label"),
        "cholesterol",
        *alias_columns(flags),
    )


def compute_pooled_rate_by_age(
    sources: Mapping[str, tuple[DataFrame, SourceEncoding]],
) -> DataFrame:
    """Compute each flag's positive rate by age band and gender, both per source and pooled."""
    source_counts = [
        tally(harmonize(df, encoding), [*COHORT_DOMAINS, *FLAG_COLUMNS]).withColumn(
            "source", F.explode(array_of([name, POOLED_SOURCE]))
        )
        for name, (df, encoding) in sources.items()
    ]
    unpivoted_df = reduce(DataFrame.unionByName, source_counts).unpivot(
        ["source", *COHORT_DOMAINS, "count"], list(FLAG_COLUMNS), "metric", "status"
    )
    domains = {
        "source": [*sources, POOLED_SOURCE],
        "metric": FLAG_COLUMNS,
        **COHORT_DOMAINS,
    }
    counts_df = group_count_and_sum(
        unpivoted_df, list(domains), F.col("status"), "count"
    )
    cells_df = fill_declared_groups(counts_df, domains).withColumnRenamed(
        "n_sel", "n_status"
    )
    return cells_df.withColumn("proportion", safe_ratio("n_status", "n_total"))


def reconcile_sources(registry: DataFrame, questionnaire: DataFrame) -> DataFrame:
    """Cross-tabulate patient values from two harmonized sources, field by field.

    Each patient's values are encoded as a 3-bit mask per field and source, so a single aggregation
    by id replaces a join, regardless of how many rows an id has on either side.
    """
    field_labels = {"gender": GENDERS, **dict.fromkeys(FLAG_COLUMNS, ("no", "yes"))}
    # Bit 0 marks the id as present in the source; bits 1 and 2 mark the first and second label.
    bitmasks = {
        name: decode(F.col(name), {0: 0b011, 1: 0b101}) for name in FLAG_COLUMNS
    }
    bitmasks["gender"] = decode(
        F.col("gender_label"), dict(zip(GENDERS, (0b011, 0b101)))
    )

    def encode_bitmasks(source_df: DataFrame, side: str) -> DataFrame:
        side_masks = {
            f"{side}_{name}": F.ifnull(bitmasks[name], F.lit(0b001))
            for name in field_labels
        }
        return drop_missing(source_df, ["id"]).select("id", *alias_columns(side_masks))

    def decode_bitmasks(side: str) -> list[Column]:
        return [
            F.ifnull(
                F.get(
                    array_of(["unknown", *labels, "mixed"]),
                    F.shiftright(f"{side}_{name}", 1),
                ),
                F.lit("absent"),
            )
            for name, labels in field_labels.items()
        ]

    combined_df = encode_bitmasks(registry, "left").unionByName(
        encode_bitmasks(questionnaire, "right"), True
    )
    mask_cols = combined_df.columns[1:]
    patient_masks_df = combined_df.groupBy("id").agg(
        *(F.bit_or(name).alias(name) for name in mask_cols)
    )
    crosstab_cols = {
        "field": field_labels,
        "registry_value": decode_bitmasks("left"),
        "survey_value": decode_bitmasks("right"),
    }
    unpivoted_df = tally(patient_masks_df, mask_cols).select(
        "count", zip_rows(**crosstab_cols)
    )
    return tally(unpivoted_df, list(crosstab_cols), "count").withColumnRenamed(
        "count", "n_patients"
    )


def compute_questionnaire_weights(
    questionnaire: DataFrame,
    registry: DataFrame,
    num_iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Rake a harmonized sample to the registry's age, gender and cholesterol margins."""
    margins = {**COHORT_DOMAINS, "cholesterol": list(LEVEL_LABELS)}
    sample_df = (
        drop_missing(questionnaire, ["cardio"])
        .groupBy(*margins)
        .agg(F.count("*").alias("count"), F.sum("cardio").alias("cases"))
    )
    return compute_raking_weights(
        sample_df, tally(registry, list(margins)), margins, num_iterations
    ).select(
        *margins,
        F.col("count").alias("n"),
        "row_weight",
        (F.col("row_weight") * F.col("cases")).alias("weighted_cases"),
    )
