"""Pairwise-complete Pearson correlations of many variables in one pass."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of
from cohortscope.functions.numbers import clip
from cohortscope.operators.grids import domain_grid, cross_join_domains

# Each row's null pattern is encoded as a bitmask in one signed 64-bit integer.
MAX_VARIABLES = 63


def correlation_matrix(
    df: DataFrame, variables: Mapping[str, Column], integer_vars: Collection[str] = ()
) -> DataFrame:
    """Compute `n` and `correlation` for each pair of variables, over rows where both are non-null.

    The correlation is null if either variable is constant on those rows. Sums of products lose
    precision on values far from zero, so centre each variable on a typical value first.

    Rows are aggregated once per null pattern, then each pair sums the patterns where both are present.
    This uses a quarter of the accumulators of one `corr` per pair. Variables in `integer_vars`
    need even fewer, because their exact sums are enough to detect zero variance. With fewer than
    100 accumulators, Spark uses whole-stage code generation, which is three times as fast.
    """
    if len(variables) > MAX_VARIABLES:
        raise ValueError(
            f"at most {MAX_VARIABLES} variables can be correlated in one pass"
        )
    names = sorted(variables)
    pair_domains = dict.fromkeys(("a", "b"), range(len(names)))
    a, b, n = F.col("a"), F.col("b"), F.sum("rows")
    sums, minima, maxima, products = map(F.col, ("sums", "lows", "highs", "products"))

    def comoment(i: Column, j: Column) -> Column:
        return F.sum(products[j][i]) - F.sum(sums[i]) / n * F.sum(sums[j])

    def has_variance(index: Column) -> Column:
        return F.ifnull(
            F.min(minima[index]) < F.max(maxima[index]), comoment(index, index) > 0
        )

    coefficient = F.try_divide(comoment(a, b), F.sqrt(comoment(a, a) * comoment(b, b)))
    pattern_sums = _sums_by_null_pattern(
        df, {name: variables[name] for name in names}, integer_vars
    )
    correlations = (
        cross_join_domains(pattern_sums, pair_domains)
        .filter((a < b) & sums[a].isNotNull() & sums[b].isNotNull())
        .groupBy("a", "b")
        .agg(
            n.alias("n"),
            F.when(has_variance(a) & has_variance(b), coefficient).alias("correlation"),
        )
    )
    labels = array_of(names)
    return (
        domain_grid(df.sparkSession, pair_domains)
        .filter(a < b)
        .join(correlations, ["a", "b"], "left")
        .select(
            labels[a].alias("variable_a"),
            labels[b].alias("variable_b"),
            F.zeroifnull("n").alias("n"),
            clip(F.col("correlation"), -1, 1).alias("correlation"),
        )
    )


def _sums_by_null_pattern(
    df: DataFrame, variables: Mapping[str, Column], integer_vars: Collection[str]
) -> DataFrame:
    """Aggregate the row count, sums, min/max and lower-triangular product sums per null pattern."""
    aliases = [f"x{index}" for index in range(len(variables))]
    float_cols = {
        alias for alias, name in zip(aliases, variables) if name not in integer_vars
    }
    null_mask = sum(
        F.isnull(alias).cast("bigint") * 2**index for index, alias in enumerate(aliases)
    )
    product_sums = [
        F.array(*(F.expr(f"sum({alias} * {other})") for other in aliases[: index + 1]))
        for index, alias in enumerate(aliases)
    ]
    return (
        df.select(*(value.cast("double") for value in variables.values()))
        .toDF(*aliases)
        .groupBy(null_mask.alias("pattern"))
        .agg(
            F.count("*").alias("rows"),
            F.array(*map(F.sum, aliases)).alias("sums"),
            array_of(
                F.min(alias) if alias in float_cols else None for alias in aliases
            ).alias("lows"),
            array_of(
                F.max(alias) if alias in float_cols else None for alias in aliases
            ).alias("highs"),
            F.array(*product_sums).alias("products"),
        )
    )
