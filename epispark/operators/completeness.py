"""Data completeness metrics by table, field, source and week."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    length,
    lit,
    year,
)

from epispark.definitions import MISSING_ALERT_PCT, MISSING_WARNING_PCT, NO_ALERT
from epispark.functions.columns import (
    column,
    counts,
    first_match,
    count_true,
    alias_columns,
    present,
    row_count,
    explode_rows,
)
from epispark.functions.rates import percent, rounded_mean
from epispark.operators.cleaning import (
    deduplicate,
    standardize_dates,
    standardize_values,
)
from epispark.operators.shapes import count_conditions, with_share_of_total
from epispark.schemas import DELIVERY_COLUMNS, Feed

# These fields contribute equally to a case's completeness score.
SCORED_FIELDS = (
    "disease_code",
    "report_date",
    "onset_date",
    "age_years",
    "sex",
    "hospitalized",
    "investigation_status",
    "close_date",
)

# Fields in the single-row overview, keyed by the suffix of their output column.
OVERVIEW_FIELDS = {
    "report_date": "report_date",
    "onset_date": "onset_date",
    "age": "age_years",
    "sex": "sex",
    "race": "race_ethnicity",
    "hosp": "hospitalized",
    "died": "died",
}

_METADATA_COLUMNS = {*DELIVERY_COLUMNS, "date_parse_errors", "dq_flags"}


def data_fields(df: DataFrame) -> list[str]:
    """Return the data column names, excluding delivery, load and cleaning metadata."""
    return [
        name
        for name in df.columns
        if name not in _METADATA_COLUMNS and not name.startswith("_")
    ]


def missingness(
    df: DataFrame,
    fields: Sequence[str] | None = None,
    warn_threshold: float = MISSING_WARNING_PCT,
    alert_threshold: float = MISSING_ALERT_PCT,
) -> DataFrame:
    """Return each field's null count, completeness and a status based on the rounded missing percentage."""
    null_conditions = {
        (field,): column(field).isNull() for field in fields or data_fields(df)
    }
    return build_missingness_report(
        count_conditions(df, ["field"], null_conditions),
        warn_threshold,
        alert_threshold,
    )


def build_missingness_report(
    null_counts: DataFrame,
    warn_threshold: float = MISSING_WARNING_PCT,
    alert_threshold: float = MISSING_ALERT_PCT,
) -> DataFrame:
    """Build the ``missingness`` report from the per-field null counts returned by ``count_conditions``."""
    status_conditions = {
        f"ALERT — >{alert_threshold:g}% missing": col("pct_missing") > alert_threshold,
        f"WARNING — >{warn_threshold:g}% missing": col("pct_missing") > warn_threshold,
    }
    metrics = alias_columns(
        total_records="total_rows",
        missing_count="matching_rows",
        pct_missing=percent("matching_rows", "total_rows", 1),
        completeness_pct=percent(
            col("total_rows") - col("matching_rows"), "total_rows", 1
        ),
    )
    return null_counts.select("field", *metrics).withColumn(
        "status", first_match(status_conditions, otherwise="OK")
    )


def cleaned_null_indicators(
    raw: DataFrame, feed: Feed, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned table with each field reduced to true or null, except the id and ``passthrough_cols``.

    This is all ``missingness`` needs, so the fields are packed into a bitmask for the deduplication shuffle.
    """
    df = standardize_values(standardize_dates(raw, feed.date_fields), feed)
    field_bits = list(
        enumerate(
            name
            for name in data_fields(df)
            if name not in (feed.id_column, *passthrough_cols)
        )
    )
    non_null_mask = expr(
        " | ".join(f"if(`{name}` IS NULL, 0L, {1 << bit}L)" for bit, name in field_bits)
    )
    deduplicated = deduplicate(
        df.select(
            "row_no", feed.id_column, *passthrough_cols, non_null_mask.alias("_filled")
        ),
        feed,
    )
    indicators = {
        name: expr(f"if(bit_get(_filled, {bit}) = 1, true, NULL)")
        for bit, name in field_bits
    }
    return deduplicated.select(
        feed.id_column, *passthrough_cols, *alias_columns(**indicators)
    )


def key_field_completeness(raw: DataFrame) -> DataFrame:
    """Count nulls in the scored fields expected in the initial report, flagging those above the warning threshold."""
    report = missingness(
        raw, [field for field in SCORED_FIELDS if field != "close_date"]
    )
    needs_attention = col("status") != "OK"
    return report.select(
        "field",
        "missing_count",
        "pct_missing",
        needs_attention.alias("needs_attention"),
    )


def missingness_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare per-field null counts between two stages of a table. Metrics are null where a stage lacks the field."""

    def compute_stage_metrics(df: DataFrame, stage: str) -> DataFrame:
        metrics = missingness(df).select("field", "missing_count", "pct_missing")
        return metrics.toDF("field", f"missing_{stage}", f"pct_missing_{stage}")

    return (
        compute_stage_metrics(before, "before")
        .join(compute_stage_metrics(after, "after"), "field", "full")
        .select(
            "field",
            "missing_before",
            "missing_after",
            "pct_missing_before",
            "pct_missing_after",
        )
        .withColumn(
            "pct_change",
            F.round(col("pct_missing_after") - col("pct_missing_before"), 1),
        )
    )


def top_missing_fields(report: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` fields with the highest missing percentage in a ``missingness`` report."""
    return report.orderBy(desc("pct_missing"), "field").limit(n).drop("status")


def incomplete_fields(report: DataFrame) -> DataFrame:
    """Return the completeness of fields in a ``missingness`` report whose rounded missing percentage is above 0."""
    return report.where("pct_missing > 0").select("field", "completeness_pct")


def missingness_overview(
    df: DataFrame, fields: Mapping[str, str] = OVERVIEW_FIELDS
) -> DataFrame:
    """Return one row with the record count and the missing percentage of each field."""
    missing_pcts = {
        f"pct_missing_{short_name}": _pct_missing(field)
        for short_name, field in fields.items()
    }
    return df.agg(row_count("total_records"), *alias_columns(**missing_pcts))


def completeness_ratings(
    raw: DataFrame, green_threshold: float = 95, yellow_threshold: float = 85
) -> DataFrame:
    """Compute completeness per jurisdiction, with a green/yellow/red status based on the unrounded mean score."""
    mean = avg("completeness_score")
    return raw.groupBy("jurisdiction_id").agg(
        row_count("total_records"),
        *alias_columns(
            avg_completeness_score=rounded_mean("completeness_score"),
            pct_missing_onset=_pct_missing("onset_date"),
            pct_missing_race=_pct_missing("race_ethnicity"),
            completeness_status=first_match(
                {"GREEN": mean >= green_threshold, "YELLOW": mean >= yellow_threshold},
                "RED",
            ),
        ),
    )


def missing_date_summary(deduplicated: DataFrame) -> DataFrame:
    """Compute the mean completeness score and counts of missing report and onset dates per jurisdiction."""
    return deduplicated.groupBy("jurisdiction_id").agg(
        row_count("total_records"),
        rounded_mean("completeness_score").alias("avg_completeness_score"),
        *counts(
            missing_report_date="report_date IS NULL",
            missing_onset_date="onset_date IS NULL",
        ),
    )


def audit_completeness_scores(deduplicated: DataFrame) -> DataFrame:
    """Compare reported and recomputed completeness scores per jurisdiction and data source."""
    n_populated = count_true(map(present, SCORED_FIELDS))
    return (
        deduplicated.withColumn("recomputed", n_populated * (100 / len(SCORED_FIELDS)))
        .groupBy("jurisdiction_id", "data_source")
        .agg(
            row_count("case_count"),
            *counts(
                unscored="completeness_score IS NULL",
                overstated="completeness_score > recomputed",
                understated="completeness_score < recomputed",
            ),
            *alias_columns(
                avg_reported=avg("completeness_score"), avg_recomputed=avg("recomputed")
            ),
        )
    )


def weekly_trend(cases: DataFrame, max_drop: float = 5) -> DataFrame:
    """Compute mean completeness per calendar year and week, alerting on drops of more than ``max_drop`` points.

    Rows are ordered by calendar year and week number, so early January days that belong to week 52 or 53
    sort last in their year. The window is unpartitioned because its input has only one row per week.
    """
    week_window = Window.orderBy("report_year", "epi_week_num", "epi_week_label")
    prior_score = lag("avg_completeness").over(week_window)
    exceeds_max_drop = col("completeness_change") < -max_drop
    return (
        cases.where(present("report_date"))
        .groupBy(
            year("report_date").alias("report_year"), "epi_week_num", "epi_week_label"
        )
        .agg(
            row_count("total_records"),
            rounded_mean("completeness_score").alias("avg_completeness"),
        )
        .withColumn("prior_week_completeness", prior_score)
        .withColumn(
            "completeness_change",
            expr("round(avg_completeness - prior_week_completeness, 1)"),
        )
        .withColumn(
            "quality_alert",
            first_match({"ALERT — Completeness Drop": exceeds_max_drop}, NO_ALERT),
        )
        .drop("epi_week_num")
    )


def source_mix(cases: DataFrame) -> DataFrame:
    """Compute each data source's share of cases and its completeness metrics."""
    source_metrics = cases.groupBy("data_source").agg(
        row_count("case_count"),
        rounded_mean("completeness_score").alias("avg_completeness"),
        *counts(missing_report_date="report_date IS NULL"),
    )
    return with_share_of_total(source_metrics, "case_count", "pct_of_total", 1).select(
        "data_source",
        "case_count",
        "pct_of_total",
        "avg_completeness",
        "missing_report_date",
    )


def column_profile(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's row count, null count and total string length, for reconciling data after a transfer."""
    dtypes = dict(df.dtypes)

    def build_metrics(name: str) -> dict[str, Column]:
        total_chars = coalesce(F.sum(length(column(name))), lit(0))
        return {
            "column_name": lit(name),
            "row_count": count("*"),
            "null_count": count_if(column(name).isNull()),
            "total_chars": (
                total_chars if dtypes[name] == "string" else lit(None).cast("long")
            ),
        }

    return df.agg(explode_rows(map(build_metrics, col_names)))


def _pct_missing(field: str) -> Column:
    return percent(count_if(column(field).isNull()), count("*"), 1)
