"""Line-level text quality filtering using only built-in Spark SQL functions.

Each line is checked against navigation, boilerplate and punctuation rules. Failing lines are
removed, and documents that lose too much text are rejected. Runs in one scan without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import any_of, alias_columns
from cohortscope.llm.frames import let, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISE_PATTERN = r"[#*$%&|<>]|[!?][!?]+"
MENU_SEPARATOR_PATTERN = r"[|»›•·>]"
SENTENCE_END_PATTERN = r"[。！？]|[.!?…؟।][\"'”’»)\]]*+(?:\s|$)"
# Common website boilerplate phrases, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "our newsletter",
    "privacy policy",
    "skip to content",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RULE_NAMES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Line- and document-level quality thresholds. A value equal to a threshold passes.

    A line is navigation if separators split it into three or more entries averaging fewer than
    `menu_entry_chars` characters. It is boilerplate if it is shorter than `boilerplate_chars` and
    contains a `boilerplate` phrase. It fails the punctuation rule if it has no sentence terminator,
    or if symbols and runs of `!` and `?` make up more than one character and more than
    `max_noise_percent` of the line.
    """

    menu_entry_chars: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 200
    max_noise_percent: int = 15
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it passes or is blank."""
        length = F.length(line)
        is_menu = let(
            F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1,
            lambda n_entries: (n_entries >= 3)
            & (length / n_entries < self.menu_entry_chars),
        )
        is_boilerplate = (length < self.boilerplate_chars) & let(
            F.lower(line), lambda lower: any_of(map(lower.contains, self.boilerplate))
        )
        is_noisy = let(
            length - F.length(F.regexp_replace(line, NOISE_PATTERN, "")),
            lambda noise: (noise > 1)
            & _exceeds_percent(noise, self.max_noise_percent, length),
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add cleaned text, quality metrics and pass/fail flags to each document.

    - `clean_text` is the text with failing lines removed. `n_<rule>_lines` counts those lines per
      rule, and `lost_chars` is their total length.
    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank duplicates of an earlier line)
      and `n_repeat_words` (words in a repeated trigram) are computed on the original text.
    - `base_failed` is true if the document is too short or too repetitive. `kept` is true if it is
      neither and lost at most `max_lost_percent` of its characters.

    Null text stays null; like empty text, it gets zero counts and fails as too short. Texts are
    never truncated, and duplicate rows get identical results. Existing columns with these names
    are overwritten. Empty input returns no rows.
    """
    text = F.ifnull(F.col("text").cast("string"), F.lit(""))
    line_results = let(
        F.split(text, "\n"), lambda lines: _apply_line_rules(lines, rules)
    )
    word_metrics = let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics
    )
    n_words = F.col("n_words")
    is_repetitive = _exceeds_percent(
        F.col("n_repeat_words"), rules.max_repeat_percent, n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_max_loss = _exceeds_percent(
        F.col("lost_chars"), rules.max_lost_percent, F.length(text)
    )
    return with_struct_fields(
        with_struct_fields(docs, word_metrics), line_results
    ).withColumns(
        {
            "clean_text": F.when(F.col("text").isNotNull(), F.col("clean_text")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint"),
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_max_loss,
        }
    )


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("bigint") > percent * total.cast("bigint")


def _apply_line_rules(lines: Column, rules: QualityRules) -> Column:
    def summarize(violations: Column) -> Column:
        passing = F.filter(lines, lambda _, index: violations[index].isNull())
        failing = F.filter(lines, lambda _, index: violations[index].isNotNull())
        counts = {
            f"n_{rule}_lines": F.size(violations)
            - F.size(F.array_remove(violations, rule))
            for rule in RULE_NAMES
        }
        counts["lost_chars"] = F.length(F.array_join(failing, ""))
        counts["n_dup_lines"] = let(
            F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
            lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank)),
        )
        return F.struct(
            F.array_join(passing, "\n").alias("clean_text"), *_cast_to_longs(counts)
        )

    return let(F.transform(lines, rules.broken_by), summarize)


def _word_metrics(words: Column) -> Column:
    repeat_spans = F.transform(
        _repeated_window_starts(words), lambda i: F.sequence(i, i + REPEAT_WINDOW - 1)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeat_spans))),
    }
    return F.struct(*_cast_to_longs(counts))


def _repeated_window_starts(words: Column) -> Column:
    """Return the start positions of repeated word n-grams, found by sorting.

    Integers sort much faster than strings, so each n-gram is first packed into a long with its hash
    in the high bits and its position in the low bits. Only n-grams with a duplicate hash are then
    compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + shift] for shift in range(1, REPEAT_WINDOW)),
        ]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.xxhash64(*ngram_at(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _filter_duplicates_by_key(
        F.transform(start_words, pack_ngram), lambda n: n.bitwiseAND(~_POSITION_MASK)
    )
    return _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )["start"]


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose `key` occurs more than once. They must sort by that key first."""

    def find_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + step)) for step in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), find_duplicates)


def _cast_to_longs(counts: dict[str, Column]) -> list[Column]:
    return alias_columns({name: count.cast("bigint") for name, count in counts.items()})
