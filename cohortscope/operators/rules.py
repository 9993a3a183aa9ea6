"""Data quality rules and their violation counts."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import zip_rows
from cohortscope.functions.predicates import null_to_false, outside_range
from cohortscope.operators.columns import (
    drop_missing,
    nan_as_null,
    numeric,
    stack_values,
)
from cohortscope.operators.counts import count_and_sum, tally
from cohortscope.runtime import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """A named check. `test` takes the columns as numeric values and is true for a violation."""

    name: str
    columns: tuple[str, ...]
    test: Callable[..., Column]

    def broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for the rows of `df` that violate the rule."""
        return self.test(*(numeric(df, name) for name in self.columns))


@dataclass(frozen=True)
class RuleGroup:
    """Rules evaluated together. If a column is missing, `notice` is reported instead."""

    rules: tuple[Rule, ...]
    notice: str

    @property
    def columns(self) -> list[str]:
        """The distinct columns required by the rules."""
        return list(dict.fromkeys(name for rule in self.rules for name in rule.columns))


def enumerate_rules(
    groups: Sequence[RuleGroup],
) -> Iterator[tuple[int, RuleGroup, Rule]]:
    """Yield `(position, group, rule)` for each rule, numbered from 1 across all groups."""
    pairs = ((group, rule) for group in groups for rule in group.rules)
    for position, (group, rule) in enumerate(pairs, 1):
        yield position, group, rule


def build_report_entries(
    df: DataFrame, groups: Sequence[RuleGroup]
) -> list[tuple[int, str, Column | None]]:
    """Return `(position, label, violation)` entries; `violation` is None for a skipped group."""
    entries = []
    for position, group, rule in enumerate_rules(groups):
        if set(group.columns) <= set(df.columns):
            entries.append((position, rule.name, rule.broken(df)))
        elif rule is group.rules[0]:
            entries.append((position, group.notice, None))
    return entries


def count_violations(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Count the rows that match each named predicate in a single pass."""
    return df.agg(
        zip_rows(rule=predicates, violations=map(F.count_if, predicates.values()))
    )


def build_rule_report(df: DataFrame, groups: Sequence[RuleGroup]) -> DataFrame:
    """Count violations per rule. A group with missing columns yields one row with a null count."""
    positions, labels, predicates = zip(*build_report_entries(df, groups))
    skipped_placeholder = F.max(F.lit(None).cast("bigint"))
    return df.agg(
        zip_rows(
            position=positions,
            rule=labels,
            violations=[
                skipped_placeholder if predicate is None else F.count_if(predicate)
                for predicate in predicates
            ],
            columns_missing=[predicate is None for predicate in predicates],
        )
    )


def count_range_violations(
    df: DataFrame, rules_df: DataFrame, checkable_cols: Sequence[str], scope: str
) -> DataFrame:
    """Apply table-driven range checks and return `n_checked` and `violations` per rule.

    `rules_df` has `rule_id`, `checked_column`, `min_value`, `max_value` and the `scope` column. A
    non-null scope restricts a rule to the rows with that value. Missing bounds are not enforced.
    A rule on a column outside `checkable_cols` is marked `column_missing` and has null counts.

    Rules are joined to distinct value counts rather than raw records, so more rules add no
    work per record.
    """
    values = {name: numeric(df, name) for name in checkable_cols if name in df.columns}
    scoped_df = df.withColumn("_scope", F.col(scope))
    unpivoted_df = stack_values(
        scoped_df, ["_scope"], values, "checked_column", "_value"
    )
    counts_df = tally(drop_missing(unpivoted_df, ["_value"]), unpivoted_df.columns)
    is_violation = outside_range(
        F.col("_value"), F.col("min_value"), F.col("max_value")
    )
    rule_counts_df = (
        counts_df.join(broadcast_if_small(nan_as_null(rules_df)), "checked_column")
        .filter(F.col(scope).isNull() | (F.col(scope) == F.col("_scope")))
        .groupBy("rule_id")
        .agg(*count_and_sum(is_violation.cast("int"), "count"))
    )
    has_column = null_to_false(F.col("checked_column").isin(list(values)))
    return rules_df.join(rule_counts_df, "rule_id", "left").select(
        "rule_id",
        (~has_column).alias("column_missing"),
        F.when(has_column, F.zeroifnull("n_total")).alias("n_checked"),
        F.when(has_column, F.zeroifnull("n_sel")).alias("violations"),
    )
