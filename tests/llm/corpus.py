"""Small synthetic corpora and reference implementations of word tokenization."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.runtime import create_small_dataframe

SYLLABLES = ("ba", "do", "ki", "lu", "mer", "na", "pé", "ros", "ti", "vu", "wen", "zo")
# Synthetic edge cases: null, blank, short, non-ASCII and very long texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two words",
    "nul\x00inside \x00",
    "ÉCOLE école İstanbul 漢字 🙂 no-break line",
    "x" * 70_000,
    "again and " * 9_000,
)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_prose(rng: random.Random, n_lines: int = 8) -> str:
    """Generate random text with one ten-word sentence per line."""
    return "\n".join(
        " ".join(random_words(rng, 10)).capitalize() + "." for _ in range(n_lines)
    )


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "record", "a.b")})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
