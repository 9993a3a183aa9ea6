"""Schema, codes, Portuguese report labels and plausible ranges for the screening data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortscope.functions.bands import Bands, Interval

BP_CLASS_COLUMN = "bp_category_encoded"

# Patient columns in table order, with the types they are cast to when loaded from text.
PATIENT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("age", LongType()),
        StructField("gender", IntegerType()),
        StructField("height", LongType()),
        StructField("weight", DoubleType()),
        StructField("ap_hi", LongType()),
        StructField("ap_lo", LongType()),
        StructField("cholesterol", IntegerType()),
        StructField("gluc", IntegerType()),
        StructField("smoke", DoubleType()),
        StructField("alco", DoubleType()),
        StructField("active", DoubleType()),
        StructField("cardio", DoubleType()),
        StructField(BP_CLASS_COLUMN, StringType()),
    ]
)
PATIENT_COLUMNS = tuple(PATIENT_SCHEMA.names)
PATIENT_HEADER = ",".join(PATIENT_COLUMNS)

REQUIRED_COLUMNS = ("age", "gender", "cholesterol", "gluc")
FLAG_COLUMNS = ("smoke", "alco", "active", "cardio")
MEASUREMENT_COLUMNS = ("height", "weight", "ap_hi", "ap_lo")
DERIVED_COLUMNS = ("age_years", "gender_label", "chol_label", "gluc_label")
PREPARED_COLUMNS = (*PATIENT_COLUMNS, *DERIVED_COLUMNS)
# Ingestion metadata. These columns are not part of the record and differ between duplicates.
LOADER_COLUMNS = ("row_pos", "received_ts")

DAYS_PER_YEAR = 365

# Age bands used by all reports, in years. The labels use en dashes.
AGE_BANDS = Bands(
    edges=(0, 30, 40, 50, 60, 70, 120),
    labels=("<30", "30–39", "40–49", "50–59", "60–69", "70+"),
)

# Labels for the gender, level (cholesterol and glucose) and status codes, in report order.
GENDER_LABELS = {1: "Feminino", 2: "Masculino"}
LEVEL_LABELS = {1: "Normal", 2: "Acima do normal", 3: "Muito acima do normal"}
STATUS_LABELS = {1: "Positivo (1)", 0: "Negativo (0)"}

GENDERS = tuple(GENDER_LABELS.values())
LEVELS = tuple(LEVEL_LABELS.values())
STATUS_CODES = tuple(STATUS_LABELS)

# Cohort display labels by flag and status.
COHORT_LABELS = {
    "smoke": {1: "Fumantes", 0: "Não fumantes"},
    "alco": {1: "Quem consome álcool", 0: "Quem não consome álcool"},
    "active": {1: "Ativos fisicamente", 0: "Não ativos"},
    "cardio": {1: "Com cardiopatia", 0: "Sem cardiopatia"},
}
DEFAULT_COHORT_LABELS = {1: "Positivos", 0: "Negativos"}

# Report label prefixes for numeric class codes and totals.
CODE_PREFIX = "Código "
TOTAL_PREFIX = "Total: "
COHORT_TOTAL_PREFIX = "Total na faixa/gênero: "

# Severity rank of each blood-pressure class, keyed by its lowercase spelling variants.
SEVERITY_RANKS = {
    "normal": 0,
    "elevated": 1,
    "hypertension stage 1": 2,
    "stage 1": 2,
    "htn stage 1": 2,
    "hypertension stage 2": 3,
    "stage 2": 3,
    "htn stage 2": 3,
    "hypertensive crisis": 4,
    "crisis": 4,
}
UNKNOWN_SEVERITY_RANK = 99
SEVERITIES = (*sorted(set(SEVERITY_RANKS.values())), UNKNOWN_SEVERITY_RANK)

# Plausible range of each measure, in years, cm, kg and mmHg.
PLAUSIBLE_RANGES = {
    "age_years": Interval(AGE_BANDS.edges[0], AGE_BANDS.edges[-1], closed=False),
    "height": Interval(120, 220),
    "weight": Interval(30, 200),
    "ap_hi": Interval(80, 250),
    "ap_lo": Interval(40, 150),
}
