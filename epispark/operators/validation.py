"""Data quality checks that report violations in raw tables without modifying the data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct, when

from epispark.definitions import (
    ICU_NOT_HOSPITALIZED,
    ORDERED_DATES,
    PARENT_FEEDS,
    VALID_CODES,
)
from epispark.functions.columns import (
    Condition,
    any_of,
    column,
    counts,
    holds,
    indicator,
    alias_columns,
    is_not_in,
    present,
    row_count,
)
from epispark.functions.dates import strict_date
from epispark.functions.rates import percent
from epispark.operators.cleaning import applicable_flags
from epispark.operators.completeness import data_fields
from epispark.operators.keys import FILE_ORDER
from epispark.operators.shapes import count_conditions, literal_table
from epispark.operators.skew import lookup_join, running_totals
from epispark.schemas import CONTACTS, Feed
from epispark.sources.workspace import checkpoint

CodeLists = Mapping[str, Iterable[str]]


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each value of ``key`` that occurs more than once, with its ``row_count``."""
    return df.groupBy(key).agg(row_count("row_count")).where("row_count > 1")


def find_duplicate_rows(raw_df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, along with the number of ``copies``. Null keys are treated as equal.

    Duplicate keys are computed first to avoid shuffling wide rows when there are few such keys.
    """
    return _rows_with_keys(raw_df, duplicate_keys(raw_df, key), key, count="copies")


def rank_duplicate_rows(raw_df: DataFrame, key: str) -> DataFrame:
    """Like ``find_duplicate_rows``, but number each ``occurrence`` in file order. Cleaning keeps the first."""
    ranked_df = running_totals(raw_df, [key], FILE_ORDER, {"occurrence": lit(1)})
    return ranked_df.withColumnRenamed("occurrence_total", "copies").where("copies > 1")


def orphan_keys(
    df: DataFrame,
    parent_df: DataFrame,
    key: str,
    parent_key: str | None = None,
    *,
    null_matches: bool = False,
) -> DataFrame:
    """Return each value of ``key`` that is missing from the parent table, with its ``row_count``.

    A null key is an orphan unless ``null_matches`` is set and a parent also has a null key. Both tables may
    contain any number of duplicate keys, so this uses a union and an aggregation instead of a join.
    """
    parent_keys = parent_df.select(
        column(parent_key or key).alias(key), lit(True).alias("_known")
    )
    return (
        df.select(key, lit(False).alias("_known"))
        .unionByName(parent_keys if null_matches else parent_keys.where(present(key)))
        .groupBy(key)
        .agg(row_count("row_count"), F.max("_known").alias("_known"))
        .where("NOT _known")
        .drop("_known")
    )


def orphan_rows(
    raw_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    parent_key: str | None = None,
    *,
    null_matches: bool = False,
) -> DataFrame:
    """Return the rows whose key is in ``orphan_keys``, each with the number of rows that share its key."""
    orphans = orphan_keys(raw_df, parent_df, key, parent_key, null_matches=null_matches)
    return _rows_with_keys(raw_df, orphans, key, count="rows_with_key")


def code_violations(df: DataFrame, valid_codes: CodeLists) -> dict[str, Column]:
    """Map each coded field in the table to a condition that is true for invalid codes."""
    return {
        field: is_not_in(field, codes)
        for field, codes in valid_codes.items()
        if field in df.columns
    }


def invalid_code_counts(df: DataFrame, valid_codes: CodeLists) -> DataFrame:
    """Count the rows with an invalid code for each coded field in the table, in a single scan."""
    conditions = {
        (field,): is_invalid
        for field, is_invalid in code_violations(df, valid_codes).items()
    }
    return count_conditions(df, ["field"], conditions).withColumnRenamed(
        "matching_rows", "invalid_rows"
    )


def invalid_code_rows(df: DataFrame, valid_codes: CodeLists) -> DataFrame:
    """Return the rows with at least one invalid code."""
    return df.where(any_of(code_violations(df, valid_codes).values()))


def invalid_values(raw_df: DataFrame, valid_codes: CodeLists) -> DataFrame:
    """Return each field's invalid codes, with their row counts and first and last received timestamps."""
    violations = code_violations(raw_df, valid_codes)
    invalid_value_cols = {
        field: when(is_invalid, column(field))
        for field, is_invalid in violations.items()
    }
    return (
        raw_df.where(any_of(violations.values()))
        .withColumns(invalid_value_cols)
        .unpivot("received_at", list(violations), "field", "invalid_value")
        .where("invalid_value IS NOT NULL")
        .groupBy("field", "invalid_value")
        .agg(
            row_count("row_count"),
            *alias_columns(
                first_received=F.min("received_at"), last_received=F.max("received_at")
            ),
        )
    )


def out_of_order(start_col: str, end_col: str) -> Column:
    """Return a condition that is true if both dates are valid and ``start_col`` is after ``end_col``."""
    # Valid dates sort lexicographically, so comparing the strings first avoids parsing most rows.
    return (column(start_col) > column(end_col)) & (
        strict_date(start_col) > strict_date(end_col)
    )


def date_order_errors(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the rows whose dates are ``out_of_order``, with ``start_date``, ``end_date`` and ``days_reversed``."""
    return (
        df.where(out_of_order(start_col, end_col))
        .withColumns(
            {"start_date": strict_date(start_col), "end_date": strict_date(end_col)}
        )
        .withColumn("days_reversed", datediff("start_date", "end_date"))
    )


def flag_date_order(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add ``_date_logic_error`` to all rows: 1 where the dates are ``out_of_order``, else 0."""
    return df.withColumn(
        "_date_logic_error", indicator(out_of_order(start_col, end_col))
    )


def violates_dependency(
    field: str, value: str, required_field: str, required_value: str
) -> Column:
    """Return a condition for rows where ``field`` is ``value`` but ``required_field`` is null or not as required."""
    return (column(field) == value) & ~column(required_field).eqNullSafe(required_value)


def icu_without_admission(raw_df: DataFrame) -> DataFrame:
    """Return ICU cases not marked as hospitalized. ``narrow_rule`` is true if ``hospitalized`` is 'N' or missing."""
    violations_df = raw_df.where(
        violates_dependency("icu_admission", "Y", "hospitalized", "Y")
    )
    return violations_df.withColumn("narrow_rule", holds(ICU_NOT_HOSPITALIZED))


def flags_by_sender(deduplicated_df: DataFrame) -> DataFrame:
    """Count the cases with each quality flag per jurisdiction and source system."""
    sender_keys = ["jurisdiction_id", "data_source"]
    flags = applicable_flags(deduplicated_df)
    return (
        deduplicated_df.groupBy(*sender_keys)
        .agg(row_count("total_cases"), *counts(**flags))
        .unpivot([*sender_keys, "total_cases"], list(flags), "flag", "flagged_cases")
        .where("flagged_cases > 0")
        .select(*sender_keys, "flag", "flagged_cases", "total_cases")
        .withColumn("pct_flagged", percent("flagged_cases", "total_cases"))
    )


def count_row_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count violations of each row-level check in a single scan, including nulls per field as the 'null' check."""
    null_checks = {
        ("null", field): column(field).isNull() for field in data_fields(raw_df)
    }
    return count_conditions(
        raw_df, ["check_name", "field"], null_checks | _row_checks(raw_df, feed)
    )


def validate_table(
    raw_df: DataFrame,
    feed: Feed,
    row_violations_df: DataFrame,
    duplicates_df: DataFrame,
    parent_df: DataFrame | None,
) -> DataFrame:
    """Return one violation count per check for a table.

    ``row_violations_df`` comes from ``count_row_violations`` and ``duplicates_df`` from ``find_duplicate_rows``.
    A check is skipped if a required column or table is missing.
    """
    count_rows = row_violations_df.collect()
    results = {
        (row.check_name, row.field): row.matching_rows
        for row in count_rows
        if row.check_name != "null"
    }
    results["duplicate", feed.id_column] = duplicates_df.count()
    parent_key = PARENT_FEEDS[feed].id_column
    if parent_df is not None and parent_key in raw_df.columns:
        results["orphan", parent_key] = (
            orphan_keys(raw_df, parent_df, parent_key)
            .agg(F.sum("row_count"))
            .first()[0]
            or 0
        )
    checks = (
        (check, feed.name, field, n, count_rows[0].total_rows)
        for (check, field), n in results.items()
    )
    schema = "check_name string, table_name string, field string, violations bigint, total_rows bigint"
    return literal_table(raw_df.sparkSession, checks, schema)


def _row_checks(raw_df: DataFrame, feed: Feed) -> dict[tuple[str, str], Condition]:
    if feed is CONTACTS:
        return {}
    checks = {
        ("code", field): is_invalid
        for field, is_invalid in code_violations(raw_df, VALID_CODES[feed]).items()
    }
    start_col, end_col = ORDERED_DATES[feed]
    if {start_col, end_col} <= set(raw_df.columns):
        checks["date_order", start_col] = out_of_order(start_col, end_col)
    if icu_rule := applicable_flags(raw_df).get("ICU_WITHOUT_HOSP"):
        checks["conditional", "icu_admission"] = icu_rule
    return checks


def _rows_with_keys(
    raw_df: DataFrame, key_counts: DataFrame, key: str, count: str
) -> DataFrame:
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct(key).alias("_key")
    lookup_df = checkpoint(key_counts.select(join_key, col("row_count").alias(count)))
    return lookup_join(
        raw_df.select("*", join_key), lookup_df, "_key", spread_by="row_no"
    ).drop("_key")
