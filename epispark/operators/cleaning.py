"""Cleaning steps for the case, laboratory and contact tables. A step is a no-op if its columns are absent."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from epispark.definitions import AGE_GROUPS, QUALITY_FLAGS, UNKNOWN_CODES, VALID_CODES
from epispark.functions.columns import (
    Condition,
    any_of,
    column,
    first_match,
    holds,
    count_true,
    indicator,
    alias_columns,
    is_not_in,
    row_count,
)
from epispark.functions.dates import (
    YearBasis,
    epi_week,
    lenient_date,
    strict_date,
    matches_iso_format,
)
from epispark.operators.keys import keep_first, prefixed_key
from epispark.schemas import CASES, Feed

DateParser = Callable[[str], Column]

_COPY_SUFFIXES = r"(?:-DUP)++\z"


def base_id(col_name: str) -> Column:
    """Normalise an id by stripping the surrounding spaces and ``-DUP`` suffixes added on resubmission."""
    return regexp_replace(trim(col_name), _COPY_SUFFIXES, "")


def deduplicate(raw: DataFrame, feed: Feed) -> DataFrame:
    """Keep the first delivered row for each record id."""
    return keep_first(raw, [feed.id_column])


def clean(
    raw: DataFrame, feed: Feed, date_parser: DateParser = strict_date
) -> DataFrame:
    """Deduplicate and standardise a raw table. Columns that are unused downstream are pruned.

    Dates are parsed before the deduplication shuffle, because dates are smaller than their string form.
    """
    return standardize_values(
        deduplicate(standardize_dates(raw, feed.date_fields, date_parser), feed), feed
    )


def standardize_values(rows: DataFrame, feed: Feed) -> DataFrame:
    """Replace invalid codes. For cases, also fill age groups and add epi week columns and data quality flags."""
    rows = standardize_codes(rows, VALID_CODES[feed], UNKNOWN_CODES[feed])
    if feed is CASES:
        return (
            rows.transform(fill_age_group)
            .transform(add_epi_week)
            .transform(flag_doubtful_records)
        )
    return rows


def standardize_dates(
    rows: DataFrame, fields: Iterable[str], date_parser: DateParser = strict_date
) -> DataFrame:
    """Parse date strings. Unparseable values become null and set the row's ``date_parse_errors`` to 1."""
    parsed_dates = {
        field: date_parser(field) for field in fields if field in rows.columns
    }
    parse_failed = any_of(
        _is_unparseable(field, parsed_date)
        for field, parsed_date in parsed_dates.items()
    )
    return rows.withColumns(
        {**parsed_dates, "date_parse_errors": indicator(parse_failed)}
    )


def standardize_codes(
    rows: DataFrame,
    valid_codes: Mapping[str, Iterable[str]],
    replacements: Mapping[str, str],
) -> DataFrame:
    """Replace the invalid codes of each field in ``replacements``. Nulls are preserved."""
    return rows.withColumns(
        {
            field: when(is_not_in(field, valid_codes[field]), replacement).otherwise(
                column(field)
            )
            for field, replacement in replacements.items()
            if field in rows.columns
        }
    )


def fill_age_group(rows: DataFrame) -> DataFrame:
    """Fill a null ``age_group`` from ``age_years``. Existing values are preserved."""
    if not {"age_group", "age_years"} <= set(rows.columns):
        return rows
    youngest_group, *older_groups = AGE_GROUPS
    age_conditions = {
        group: f"age_years >= {AGE_GROUPS[group]}" for group in reversed(older_groups)
    }
    derived_group = first_match(
        {**age_conditions, youngest_group: "age_years IS NOT NULL"}
    )
    return rows.withColumn("age_group", coalesce("age_group", derived_group))


def add_epi_week(
    rows: DataFrame, day: str = "report_date", year_basis: YearBasis = "iso"
) -> DataFrame:
    """Add ``epi_year``, ``epi_week_num`` and ``epi_week_label`` from the date or string column ``day``."""
    if day not in rows.columns:
        return rows
    is_string = dict(rows.dtypes)[day] == "string"
    return rows.withColumns(
        epi_week(strict_date(day) if is_string else day, year_basis)
    )


def flag_doubtful_records(cases: DataFrame) -> DataFrame:
    """Add ``dq_flags``: the record's pipe-delimited data quality flags, or an empty string if it has none."""
    flag_exprs = (
        when(holds(condition), flag)
        for flag, condition in applicable_flags(cases).items()
    )
    return cases.withColumn("dq_flags", concat_ws("|", *flag_exprs))


def applicable_flags(cases: DataFrame) -> dict[str, Condition]:
    """Return the condition for each data quality flag whose required columns are present."""
    available = set(cases.columns)
    return {
        flag: condition
        for flag, (fields, condition) in QUALITY_FLAGS.items()
        if fields <= available
    }


def cleaning_effects(deduplicated: DataFrame, feed: Feed) -> dict[str, Condition]:
    """Map each cleaning effect to a condition matching the deduplicated rows it applies to."""
    effects: dict[str, Condition] = {}
    for field in deduplicated.columns:
        if field in feed.date_fields:
            effects[f"{field}_nulled"] = _is_unparseable(field, strict_date(field))
        elif field in UNKNOWN_CODES[feed]:
            effects[f"{field}_replaced"] = is_not_in(field, VALID_CODES[feed][field])
        elif field == "age_group" and "age_years" in deduplicated.columns:
            effects["age_group_derived"] = "age_group IS NULL AND age_years IS NOT NULL"
    if flags := applicable_flags(deduplicated):
        effects["rows_flagged"] = any_of(flags.values())
    return effects


def harmonize_dates(rows: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse dates in any supported format, counting recovered (non-ISO) and unparseable values per row."""
    temp_cols = {field: f"_day_{field}" for field in fields}
    n_recovered = count_true(
        col(temp_col).isNotNull() & ~matches_iso_format(field)
        for field, temp_col in temp_cols.items()
    )
    n_unparseable = count_true(
        _is_unparseable(field, col(temp_col)) for field, temp_col in temp_cols.items()
    )
    return (
        rows.withColumns(
            {temp_col: lenient_date(field) for field, temp_col in temp_cols.items()}
        )
        .withColumns({"n_recovered": n_recovered, "n_unreadable": n_unparseable})
        .withColumns({field: col(temp_col) for field, temp_col in temp_cols.items()})
        .drop(*temp_cols.values())
    )


def collapse_resubmissions(raw: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Deduplicate cases by normalised id (see ``base_id``), keeping ``fields`` from the first row.

    Nearly all rows already have a normalised id. Only the rest are pre-aggregated by id variant, so that
    counting distinct variants does not shuffle the whole table twice.
    """
    rows = raw.select(
        "case_id",
        "row_no",
        *alias_columns(
            base_id=base_id("case_id"),
            first=struct(
                *alias_columns(kept_row_no="row_no", kept_case_id="case_id"), *fields
            ),
        ),
    )
    is_base_id = col("case_id") == col("base_id")
    first_record = min_by("first", "row_no").alias("first")
    id_variants = (
        rows.where(~is_base_id)
        .groupBy("case_id", "base_id")
        .agg(first_record, F.min("row_no").alias("row_no"), row_count("n_rows"))
    )
    return (
        rows.where(is_base_id)
        .withColumn("n_rows", lit(1))
        .unionByName(id_variants)
        .groupBy(*prefixed_key(rows, ["base_id"]))
        .agg(
            first_record,
            *alias_columns(
                n_rows=F.sum("n_rows"),
                n_ids=count_if(~is_base_id) + F.max(indicator(is_base_id)),
            ),
        )
        .select("base_id", "first.*", "n_rows", "n_ids")
    )


def _is_unparseable(field: str, parsed_date: Column) -> Column:
    return column(field).isNotNull() & parsed_date.isNull()
