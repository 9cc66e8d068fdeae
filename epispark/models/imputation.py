"""Imputation of case counts when age group or sex is missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    col,
    expr,
    flatten,
    lit,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from epispark.definitions import AGE_GROUPS, SERIES_KEYS
from epispark.functions.columns import alias_columns

KNOWN_SEXES = ("M", "F")

# Estimates below this threshold are reported as 0.
_NEGLIGIBLE = 1e-9


def estimate_age_sex_counts(cases: DataFrame, iterations: int = 25) -> DataFrame:
    """Return observed and estimated case counts by age group and sex for each jurisdiction and disease.

    Uses expectation-maximization (EM): each iteration allocates every case across the cells consistent with
    its known values, in proportion to the previous estimates. Only a small contingency table is needed per
    series, so all iterations run within a single row.
    """
    age_groups = list(AGE_GROUPS)
    sexes = list(KNOWN_SEXES)
    age_code, sex_code = (
        zeroifnull(array_position(lit(levels), col(field)))
        for field, levels in (("age_group", age_groups), ("sex", sexes))
    )
    # Element [a][s] is the count for age group a and sex s. Codes start at 1, with 0 for unknown.
    contingency_table = array(
        *(
            array(
                *(
                    expr(f"count_if(age = {a} AND sex = {s})")
                    for s in range(len(sexes) + 1)
                )
            )
            for a in range(len(age_groups) + 1)
        )
    )
    initial_estimates = array_repeat(
        array_repeat(lit(1.0), len(sexes)), len(age_groups)
    )
    estimates = aggregate(
        array_repeat(lit(0), iterations),
        initial_estimates,
        lambda acc, _: _update_estimates(acc),
    )
    age_idx = col("a")
    sex_idx = col("s")
    estimate = col("estimate")
    return (
        cases.select(*SERIES_KEYS, *alias_columns(age=age_code, sex=sex_code))
        .groupBy(*SERIES_KEYS)
        .agg(contingency_table.alias("cases"))
        .select("*", posexplode(estimates).alias("a", "by_sex"))
        .select("*", posexplode("by_sex").alias("s", "estimate"))
        .select(
            *SERIES_KEYS,
            *alias_columns(
                age_group=lit(age_groups)[age_idx],
                sex=lit(sexes)[sex_idx],
                observed_cases=col("cases")[age_idx + 1][sex_idx + 1],
                estimated_cases=when(estimate < _NEGLIGIBLE, 0.0).otherwise(estimate),
            ),
        )
    )


def _update_estimates(previous: Column) -> Column:
    """Run one EM iteration and return the estimates as a nested array indexed by age group, then sex."""
    counts = col("cases")

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def update_cell(estimate: Column, age_idx: Column, sex_idx: Column) -> Column:
        def allocate(count: Column, candidates: Column) -> Column:
            return when(count > 0, count * estimate / array_sum(candidates)).otherwise(
                0.0
            )

        return (
            counts[age_idx + 1][sex_idx + 1]
            + allocate(counts[age_idx + 1][0], previous[age_idx])
            + allocate(
                counts[0][sex_idx + 1],
                transform(previous, lambda by_sex: by_sex[sex_idx]),
            )
            + allocate(counts[0][0], flatten(previous))
        )

    return transform(
        previous,
        lambda by_sex, a: transform(
            by_sex, lambda estimate, s: update_cell(estimate, a, s)
        ),
    )
